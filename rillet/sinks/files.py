"""File sinks: text lines, rolling part files, change records and CSV.

Each writer takes the target folder as an argument and writes with Spark's
own writers, so the work is spread over the tasks that produced the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Type of a change record for each change kind of a change log.

# Every value is quoted, the empty string as "".  NULL is written as this
# control-character marker and read back as NULL, so NULL and "" stay apart.
# A text that starts like the marker gets one more U+0001 in front.
CSV_NULL_MARKER = "\u0001\u0000"
CSV_ESCAPE = "\u0001"

CSV_OPTIONS = {
    "header": "false",
    "quoteAll": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "encoding": "UTF-8",
}


def render_pairs(word: str, count: str):
    """``(word,count)`` text of a tuple, as a row-encoded string sink shows it."""
    return F.concat(F.lit("("), F.col(word), F.lit(","), F.col(count).cast("string"), F.lit(")"))


def change_record(data_columns: list[str], op: str = "op"):
    """A change record ``{"data":[{...}],"type":"INSERT"|"DELETE"}``.

    ``+I`` and ``+U`` become INSERT, ``-U`` and ``-D`` DELETE.  NULL fields
    are written as ``null`` instead of being left out.
    """
    kind = F.when(F.col(op).isin("+I", "+U"), F.lit("INSERT")).otherwise(F.lit("DELETE"))
    record = F.struct(
        F.array(F.struct(*[F.col(c) for c in data_columns])).alias("data"),
        kind.alias("type"),
    )
    return F.to_json(record, {"ignoreNullFields": "false"})


def write_change_records(changes: DataFrame, data_columns: list[str], path: str) -> None:
    """Change rows as JSON change records, one per text line."""
    changes.select(change_record(data_columns).alias("value")).write.text(path)


def read_change_records(spark: SparkSession, path: str, data_schema: str) -> DataFrame:
    """Change records back as rows of ``data`` fields and ``type``."""
    schema = f"data ARRAY<STRUCT<{data_schema}>>, type STRING"
    raw = spark.read.schema(schema).option("mode", "FAILFAST").json(path)
    return raw.select(F.explode("data").alias("d"), "type").select("d.*", "type")


def _each_text(df: DataFrame, change) -> DataFrame:
    """``df`` with ``change`` applied to every string column."""
    return df.select(*[change(F.col(f"`{c}`")).alias(c) if t == "string" else F.col(f"`{c}`") for c, t in df.dtypes])


def write_csv(df: DataFrame, path: str) -> None:
    """Headerless CSV that keeps commas, quotes, white space and NULLs apart."""
    escaped = _each_text(df, lambda c: F.when(c.startswith(CSV_ESCAPE), F.concat(F.lit(CSV_ESCAPE), c)).otherwise(c))
    escaped.write.options(**CSV_OPTIONS).option("nullValue", CSV_NULL_MARKER).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV written by :func:`write_csv`, failing on malformed rows."""
    escaped = (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS)
        .option("nullValue", CSV_NULL_MARKER)
        .option("mode", "FAILFAST")
        .csv(path)
    )
    return _each_text(escaped, lambda c: F.when(c.startswith(CSV_ESCAPE), c.substr(F.lit(2), F.length(c))).otherwise(c))


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def write_rolling_files(
    df: DataFrame,
    column: str,
    path: str,
    max_records: int,
    prefix: str,
    suffix: str,
) -> list[str]:
    """Text part files of at most ``max_records`` lines named
    ``prefix...suffix``.

    Spark rolls to a new part file at the record bound; the part files of
    this write (and only those) are then renamed in the same folder.
    Returns the new file names.
    """
    spark = df.sparkSession
    df.select(F.col(column).alias("value")).write.option(
        "maxRecordsPerFile", str(max_records)
    ).text(path)
    jvm, fs, folder = _hadoop_fs(spark, path)
    names = []
    for status in fs.listStatus(folder):
        name = status.getPath().getName()
        if not name.startswith("part-"):
            continue
        stem = name[: -len(".txt")] if name.endswith(".txt") else name
        new = f"{prefix}{stem[len('part'):]}{suffix}"
        fs.rename(status.getPath(), jvm.org.apache.hadoop.fs.Path(folder, new))
        names.append(new)
    return names


def render_print(op: str, columns: list[str]):
    """A change row as a print sink shows it: ``+I[word, 3]``.

    Values are rendered as text, NULL as ``null``.  The rendering is a
    column expression, so it runs in the tasks holding the rows; only the
    caller decides how many rendered rows reach a console.
    """
    values = [F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in columns]
    return F.concat(F.col(op), F.lit("["), F.concat_ws(", ", *values), F.lit("]"))
