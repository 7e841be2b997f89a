"""Lakehouse upkeep: file statistics, compaction, profiles, partition
overwrites, schema evolution and catalog round trips.

Table files are listed by a table monitor (``table_files``); the jobs that
rewrite data write to new folders and never change files in place.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.session import scratch_path
from rillet.sources.messages import payments_once
from rillet.sources.tables import read_table, spread

SMALL_FILE_BYTES = 16_777_216
TARGET_FILE_BYTES = 134_217_728
DELETE_CONTENT = ("POSITION_DELETES", "EQUALITY_DELETES")


def table_file_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per table and partition: files by content, records, bytes, small share."""
    f = read_table(spark, folder, "table_files")
    data = F.col("content") == "DATA"
    small = data & (F.col("file_size_bytes") < SMALL_FILE_BYTES)
    s = f.groupBy("table_name", "partition_value").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(data).alias("data_files"),
        F.count_if(F.col("content").isin(*DELETE_CONTENT)).alias("delete_files"),
        F.coalesce(F.sum(F.when(data, F.col("record_count"))), F.lit(0)).cast("bigint").alias("records"),
        F.sum("file_size_bytes").cast("bigint").alias("bytes"),
        F.count_if(small).alias("small_files"),
        F.avg(F.when(data, F.col("file_size_bytes"))).cast("double").alias("avg_data_bytes"),
    )
    return s.select(
        "table_name",
        "partition_value",
        "files",
        "data_files",
        "delete_files",
        "records",
        "bytes",
        "small_files",
        F.when(F.col("data_files") > 0, F.col("small_files") / F.col("data_files")).cast("double").alias("small_share"),
        "avg_data_bytes",
    )


def compaction_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Partitions with at least 5 small data files and their rewrite plan."""
    f = read_table(spark, folder, "table_files").where(
        (F.col("content") == "DATA") & (F.col("file_size_bytes") < SMALL_FILE_BYTES)
    )
    s = f.groupBy("table_name", "partition_value").agg(
        F.count(F.lit(1)).alias("small_files"),
        F.sum("file_size_bytes").cast("bigint").alias("small_bytes"),
        F.min("added_at").alias("oldest_small"),
    )
    return s.where(F.col("small_files") >= 5).select(
        "table_name",
        "partition_value",
        "small_files",
        "small_bytes",
        F.greatest(F.ceil(F.col("small_bytes") / F.lit(TARGET_FILE_BYTES)), F.lit(1)).cast("bigint").alias("target_files"),
        "oldest_small",
    )


def table_growth_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Added bytes per layer and day, with running and 7-day totals."""
    f = read_table(spark, folder, "table_files")
    daily = f.groupBy(
        F.substring_index("table_name", ".", 1).alias("layer"), F.to_date("added_at").alias("day")
    ).agg(F.count(F.lit(1)).alias("files_added"), F.sum("file_size_bytes").cast("bigint").alias("bytes_added"))
    by_day = Window.partitionBy("layer").orderBy(F.unix_date("day"))
    return daily.select(
        "layer",
        "day",
        "files_added",
        "bytes_added",
        F.sum("bytes_added").over(by_day.rowsBetween(Window.unboundedPreceding, 0)).cast("bigint").alias("cumulative_bytes"),
        F.sum("bytes_added").over(by_day.rangeBetween(-6, 0)).cast("bigint").alias("bytes_7d"),
    )


def profile(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, NULLs, distinct values, minimum and maximum of every column.

    One aggregation pass computes every column's measures; the wide result
    row is then unpivoted into one row per column.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in df.columns:
        aggs += [
            F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"),
            F.count_distinct(F.col(c)).alias(f"{c}__distinct"),
            F.min(c).cast("string").alias(f"{c}__min"),
            F.max(c).cast("string").alias(f"{c}__max"),
        ]
    wide = df.agg(*aggs)
    per_column = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"{c}__nulls").alias("nulls"),
                F.col(f"{c}__distinct").alias("distinct_values"),
                F.col(f"{c}__min").alias("min_value"),
                F.col(f"{c}__max").alias("max_value"),
            )
            for c in df.columns
        ]
    )
    return wide.select(F.col("_rows").alias("rows"), F.explode(per_column).alias("p")).select(
        F.lit(table_name).alias("table_name"),
        "p.column_name",
        "rows",
        "p.nulls",
        "p.distinct_values",
        "p.min_value",
        "p.max_value",
    )


def profile_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Column profiles of app events and merchants."""
    return profile(read_table(spark, folder, "app_events"), "app_events").unionByName(
        profile(read_table(spark, folder, "merchants"), "merchants")
    )


def compact(spark: SparkSession, source: str, target: str, sort_by: list[str],
            target_file_bytes: int = TARGET_FILE_BYTES) -> int:
    """Rewrite the Parquet table at ``source`` into ``target`` (a new
    folder) as files of about ``target_file_bytes``, rows sorted by
    ``sort_by`` inside each file.  Returns the number of output files.

    The output file count comes from the source's total size, read from
    file metadata; rows are range-partitioned on the sort key so that each
    output file holds one sorted key range.
    """
    src = spark.read.parquet(source)
    total = src.select("_metadata.file_path", "_metadata.file_size").distinct().agg(
        F.sum("file_size")
    ).first()[0] or 0
    n_files = max(1, -(-int(total) // target_file_bytes))
    (
        src.repartitionByRange(n_files, *sort_by)
        .sortWithinPartitions(*sort_by)
        .write.parquet(target)
    )
    return n_files


def compact_table(spark: SparkSession, source: str) -> DataFrame:
    """Compact the app event table stored at ``source`` into a new folder."""
    target = scratch_path(spark, "compacted")
    compact(spark, source, target, ["user_id", "event_ts", "event_id"])
    return spark.read.parquet(target)


def read_evolved(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read Parquet files written with different schemas as one table;
    columns missing from older files read as NULL."""
    return spark.read.option("mergeSchema", "true").parquet(*paths)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions present in ``df`` under ``path``."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        *partition_by
    ).parquet(path)


def overwrite_payment_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Two loads into a date-partitioned table; the second replaces only
    the dates it contains."""
    p = payments_once(spread(read_table(spark, folder, "payment_messages"))).select(
        "transaction_id",
        F.to_date("transaction_time").alias("pay_date"),
        "amount",
        "currency",
        "record_timestamp",
    ).persist()
    cut = F.lit("2026-10-20 00:00:00").cast("timestamp")
    path = scratch_path(spark, "payments_by_date")
    first = p.where(F.col("record_timestamp") < cut).drop("record_timestamp").withColumn("load", F.lit(1))
    second = p.where(F.col("record_timestamp") >= cut).drop("record_timestamp").withColumn("load", F.lit(2))
    first.write.partitionBy("pay_date").parquet(path)
    overwrite_partitions(second, path, ["pay_date"])
    p.unpersist()
    return spark.read.parquet(path).select(
        "transaction_id", F.col("pay_date").cast("date"), "amount", "currency", F.col("load").cast("int")
    )


def _content(df: DataFrame) -> tuple:
    """Schema, row count and a checksum of the rows in any order."""
    row = F.xxhash64(*df.columns).cast("decimal(20,0)")
    return (df.schema, *df.agg(F.count(F.lit(1)), F.sum(row)).first())


#: Table property that marks tables saved by ``catalog_table_scan``.
SAVED_BY = "rillet.saved_by"


def catalog_table_scan(spark: SparkSession, folder: str, namespace: str = "monitor") -> DataFrame:
    """Save ``table_files`` as ``<namespace>.table_files`` and read it back
    from a new session by qualified name and by bare name."""
    location = scratch_path(spark, "catalog")
    name = f"{namespace}.table_files"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION '{location}/{namespace}.db'")
    if spark.catalog.tableExists(name):
        # Only an entry that an earlier run has marked is replaced; its files stay.
        if SAVED_BY not in {r.key for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}:
            raise ValueError(f"{name} exists and was not saved by this job; not replacing it")
        spark.sql(f"DROP TABLE {name}")
    read_table(spark, folder, "table_files").write.option(
        "path", f"{location}/table_files"
    ).saveAsTable(name)
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('{SAVED_BY}' = 'catalog_table_scan')")
    reader = spark.newSession()
    qualified = reader.table(f"{namespace}.table_files")
    reader.catalog.setCurrentDatabase(namespace)
    bare = reader.table("table_files")
    if _content(bare) != _content(qualified):
        raise RuntimeError("the bare name reads other rows than the qualified name")
    return qualified


def sql_table_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Create schema and table by SQL, insert by column list and by query,
    read back, then drop table (with its files) and schema."""
    schema = f"round_trip_{uuid.uuid4().hex[:10]}"
    location = scratch_path(spark, "round_trip")
    merchants = read_table(spark, folder, "merchants")
    out = scratch_path(spark, "round_trip_rows")
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION '{location}'")
    try:
        spark.sql(f"CREATE TABLE IF NOT EXISTS {schema}.items (id BIGINT, name STRING) USING parquet")
        spark.sql(f"INSERT INTO {schema}.items (id, name) VALUES (1, 'alpha'), (2, 'beta')")
        spark.sql(
            f"INSERT INTO {schema}.items SELECT merchant_id, merchant_name FROM {{m}}", m=merchants
        )
        spark.sql(f"SELECT id, name FROM {schema}.items").write.parquet(out)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {schema}.items")
        spark.sql(f"DROP SCHEMA IF EXISTS {schema}")
    return spark.read.parquet(out)
