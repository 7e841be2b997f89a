"""Readers for the raw tables with declared schemas.

Declaring the schema skips inference and fixes the types a job relies on;
Parquet still prunes every column a plan does not use and receives pushed
filters.  ``table_path`` accepts a folder of tables stored either as one
Parquet file or as a folder of part files per table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from rillet.session import ensure_settings

SCHEMAS: dict[str, str] = {
    "payment_messages": (
        "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
        "timestamp TIMESTAMP, timestampType INT"
    ),
    "text_lines": "file_path STRING, line_no BIGINT, line STRING",
    "app_events": (
        "event_id BIGINT, user_id STRING, event_type STRING, event_ts TIMESTAMP, "
        "ingested_at TIMESTAMP, props STRING"
    ),
    "state_transitions": "state STRING, symbol STRING, next_state STRING",
    "merchants": (
        "merchant_id BIGINT, merchant_name STRING, category STRING, "
        "country_code STRING, onboarded_at TIMESTAMP"
    ),
    "account_changes": (
        "change_id BIGINT, account_id BIGINT, seq BIGINT, op STRING, holder STRING, "
        "balance DECIMAL(14,2), currency STRING, committed_at TIMESTAMP"
    ),
    "account_snapshots": (
        "snapshot_id BIGINT, account_id BIGINT, holder STRING, balance DECIMAL(14,2), "
        "currency STRING, seq BIGINT, taken_at TIMESTAMP"
    ),
    "lineage_events": (
        "run_id STRING, event_type STRING, event_time TIMESTAMP, job_namespace STRING, "
        "job_name STRING, inputs ARRAY<STRING>, outputs ARRAY<STRING>, error_message STRING"
    ),
    "table_files": (
        "file_path STRING, table_name STRING, partition_value STRING, content STRING, "
        "record_count BIGINT, file_size_bytes BIGINT, snapshot_id BIGINT, added_at TIMESTAMP"
    ),
    "customer": (
        "c_custkey BIGINT, c_name STRING, c_nationkey INT, c_acctbal DOUBLE, c_mktsegment STRING"
    ),
    "supplier": "s_suppkey BIGINT, s_name STRING, s_nationkey INT, s_acctbal DOUBLE",
    "part": (
        "p_partkey BIGINT, p_name STRING, p_brand STRING, p_type STRING, p_size INT, "
        "p_retailprice DOUBLE"
    ),
    "orders": (
        "o_orderkey BIGINT, o_custkey BIGINT, o_orderstatus STRING, o_totalprice DOUBLE, "
        "o_orderdate TIMESTAMP_NTZ, o_orderpriority STRING"
    ),
    "lineitem": (
        "l_orderkey BIGINT, l_partkey BIGINT, l_suppkey BIGINT, l_linenumber INT, "
        "l_quantity DOUBLE, l_extendedprice DOUBLE, l_discount DOUBLE, l_tax DOUBLE, "
        "l_returnflag STRING, l_linestatus STRING, l_shipdate TIMESTAMP_NTZ"
    ),
    "nation": "n_nationkey INT, n_name STRING, n_regionkey INT",
    "region": "r_regionkey INT, r_name STRING",
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema."""
    ensure_settings(spark)
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def read_table_stream(
    spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read table ``name`` as a file stream: every Parquet file is new input.

    A table stored as a folder of part files streams that folder; a table
    stored as a single file streams its parent folder filtered to that file,
    since a file stream source needs a folder.
    """
    ensure_settings(spark)
    path = table_path(folder, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if "://" not in path and os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(
            os.path.dirname(path)
        )
    return reader.parquet(path)



def spread(df: DataFrame) -> DataFrame:
    """``df`` spread over the session's parallelism when its scan is split
    into fewer partitions than that.

    A table stored as one large row group is read by a single task, and
    every per-row step before the first shuffle (JSON parsing, tokenizing)
    would run there alone.  A round-robin repartition hands those rows to
    all cores.  Inputs already split into at least as many partitions as
    there are cores, as any large table is, are returned unchanged.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
