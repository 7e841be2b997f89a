"""Topic records with a key and a JSON value, as a broker's writer and reader take them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.payments import TIME_FORMAT


def as_records(rows: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """``rows`` as ``key`` and ``value``: UTF-8 text, and UTF-8 JSON of one object with ``fields``.

    Times become ``yyyy-MM-dd HH:mm:ss`` in UTC; fields that are null are left out.
    """
    value = F.to_json(F.struct(*fields), {"timestampFormat": TIME_FORMAT, "timeZone": "UTC"})
    return rows.select(F.encode(key, "UTF-8").alias("key"), F.encode(value, "UTF-8").alias("value"))


def write_records(records: DataFrame, path: str) -> None:
    """Append ``key`` and ``value`` records to the topic folder ``path``."""
    records.select("key", "value").write.mode("append").parquet(path)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("key BINARY, value BINARY").parquet(path)
