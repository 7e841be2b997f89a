"""Word counts and other jobs over text lines.

Lines come from files dropped into a landing folder, one row per line with
``file_path`` and 1-based ``line_no``.  Tokens are maximal runs of
non-white-space characters (:mod:`rillet.functions.tokens`).

The change-log jobs need each token's occurrence number in line order.  A
window over the word alone would give a very frequent word a single task;
:func:`occurrences` numbers occurrences per word inside blocks of lines and
adds the counts of earlier blocks (:func:`rillet.operators.running.running_totals`).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.functions.tokens import explode_tokens
from rillet.operators.running import running_totals
from rillet.session import scratch_path, ship_library
from rillet.sinks.files import (
    read_change_records,
    render_print,
    read_csv,
    write_change_records,
    write_csv,
    write_rolling_files,
)
from rillet.sources.tables import read_table, spread, table_path
from rillet.sources.text_files import read_text_files

# Lines per block when numbering a word's occurrences; bounds the rows one
# task orders for a single word.
LINES_PER_BLOCK = 50_000
# Characters of text whose tokens one task sorts; bounds its memory however large the input is.
CHARS_PER_TASK = 4_000_000
LINE_SCHEMA = "file_path STRING, line_no BIGINT, line STRING"


def count_words(lines: DataFrame, column: str = "line") -> DataFrame:
    """(word, count) over all tokens of ``column``."""
    return explode_tokens(lines, column).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Flagship batch word count; the result is written to a sink folder."""
    lines = spread(spark.read.schema("line STRING").parquet(table_path(folder, "text_lines")))
    out = scratch_path(spark, "word_count")
    count_words(lines).write.parquet(out)
    return spark.read.parquet(out)


def count_text_files(spark: SparkSession, path: str) -> DataFrame:
    """(word, count) over the text files under ``path``."""
    return count_words(read_text_files(spark, path))


def top_words_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """The three most frequent tokens of each file."""
    lines = spread(read_table(spark, folder, "text_lines").select("file_path", "line"))
    counts = (
        explode_tokens(lines, keep=["file_path"])
        .groupBy("file_path", "word")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    w = Window.partitionBy("file_path").orderBy(F.col("count").desc(), F.col("word").asc())
    return (
        counts.select("*", F.row_number().over(w).alias("place"))
        .where(F.col("place") <= 3)
        .select("file_path", F.col("place").cast("int"), "word", "count")
    )


def occurrences(lines: DataFrame) -> DataFrame:
    """One row per token with ``count``: its occurrence number for the word
    in (file_path, line_no, position) order."""
    tasks = math.ceil((lines.agg(F.sum(F.length("line"))).first()[0] or 0) / CHARS_PER_TASK)
    if tasks > lines.rdd.getNumPartitions():
        lines = lines.repartition(tasks)
    toks = explode_tokens(lines, keep=["file_path", "line_no"], with_position=True)
    block = F.struct(F.col("file_path"), F.floor(F.col("line_no") / LINES_PER_BLOCK))
    return running_totals(
        toks,
        ["word"],
        chunk=block,
        order=[F.col("line_no"), F.col("pos")],
        count_name="count",
        # Fewer tasks than usual are left to Spark, which joins small partitions by itself.
        partitions=tasks if tasks > int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")) else None,
    )


def changes_from_counts(occ: DataFrame) -> DataFrame:
    """Change log rows of a running count: ``+I`` for the first occurrence,
    ``-U`` (previous count) and ``+U`` (new count) for each later one."""
    n = F.col("count")
    kinds = F.when(
        n == 1, F.array(F.struct(F.lit("+I").alias("op"), n.alias("c")))
    ).otherwise(
        F.array(
            F.struct(F.lit("-U").alias("op"), (n - 1).alias("c")),
            F.struct(F.lit("+U").alias("op"), n.alias("c")),
        )
    )
    return occ.select("word", n.alias("seq"), F.explode(kinds).alias("k")).select(
        "word",
        F.col("k.c").cast("bigint").alias("count"),
        F.col("k.op").alias("op"),
        F.col("seq").cast("bigint").alias("seq"),
        F.when(F.col("k.op") == "-U", F.lit("DELETE")).otherwise(F.lit("INSERT")).alias("type"),
    )


def write_word_changes(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Writes the word-count change log under ``out``: the change table
    (``out/table``) and its JSON change records (``out/records``)."""
    lines = spread(read_table(spark, folder, "text_lines"))
    changes = changes_from_counts(occurrences(lines))
    changes.write.parquet(f"{out}/table")
    table = spark.read.parquet(f"{out}/table")
    write_change_records(table, ["word", "count"], f"{out}/records")
    return table


def word_count_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """Token count table kept current, emitted as its change log."""
    return write_word_changes(spark, folder, scratch_path(spark, "word_changes"))


def replay_change_records(spark: SparkSession, path: str) -> DataFrame:
    """Current (word, count) rows from change records in any order: net
    INSERT minus DELETE per distinct row, kept where positive."""
    recs = read_change_records(spark, path, "word STRING, count BIGINT")
    net = F.sum(F.when(F.col("type") == "INSERT", 1).otherwise(-1))
    return recs.groupBy("word", "count").agg(net.alias("net")).where(F.col("net") > 0).select(
        "word", "count"
    )


def canal_json_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild current word counts from the written change records."""
    out = scratch_path(spark, "word_changes")
    write_word_changes(spark, folder, out)
    return replay_change_records(spark, f"{out}/records")


def approx_top_tokens(spark: SparkSession, folder: str, max_words: int = 100,
                      share: float = 0.01, tracked: int = 10_000) -> DataFrame:
    """Frequent tokens and estimated counts from a frequent-items sketch.

    Each task keeps a sketch of at most ``tracked`` items; sketches merge,
    so memory stays bounded whatever the input size.  With 10,000 tracked
    items an estimate is within about 0.04% of all tokens N of the exact
    count.  Words whose estimate reaches ``share`` * N minus one tenth of a
    percent are kept (at most ``max_words``): every word above the share
    is among them and none lies far below it.
    """
    lines = spread(read_table(spark, folder, "text_lines").select("line"))
    top = explode_tokens(lines).agg(
        F.expr(f"approx_top_k(word, {max_words}, {tracked})").alias("top"),
        F.count(F.lit(1)).alias("n"),
    )
    return (
        top.select(F.explode("top").alias("t"), "n")
        .where(F.col("t.count") >= (share - 0.001) * F.col("n"))
        .select(F.col("t.item").alias("word"), F.col("t.count").cast("bigint").alias("est_count"))
    )


def python_udtf_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens by a Python table function called once per line."""
    from rillet.operators.udfs import SplitTokens

    ship_library(spark)
    spark.udtf.register("split_tokens", SplitTokens)
    lines = spread(read_table(spark, folder, "text_lines"))
    return spark.sql(
        "SELECT t.file_path, t.line_no, s.pos, s.word "
        "FROM {lines} t, LATERAL split_tokens(t.line) s",
        lines=lines,
    )


def csv_lines_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write lines as headerless CSV and read them back with a declared schema."""
    out = scratch_path(spark, "lines_csv")
    write_csv(read_table(spark, folder, "text_lines"), out)
    return read_csv(spark, out, LINE_SCHEMA)


def rolling_file_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export single-line texts into rolling files named prefix...ext."""
    lines = read_table(spark, folder, "text_lines").where(
        F.col("line").isNotNull() & ~F.col("line").rlike("[\\n\\r]")
    )
    out = scratch_path(spark, "rolling_export")
    write_rolling_files(lines, "line", out, 10_000, "prefix", ".ext")
    return spark.read.text(out).select(
        F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("line")
    )


def print_word_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The word-count change log rendered as a print sink shows it."""
    changes = changes_from_counts(occurrences(spread(read_table(spark, folder, "text_lines"))))
    return changes.select("word", "seq", "op", render_print("op", ["word", "count"]).alias("line"))
