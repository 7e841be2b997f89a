"""Erase users from stored tables: no row and no file that names them is left.

Tables are partitioned by a hash of the user, so that most of a user's rows
share a partition.  An erasure writes anew only partitions that hold traces,
and Spark removes the files that these replace.
"""

from __future__ import annotations

import re
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.session import scratch_path
from rillet.sources.tables import read_table

USERS = ("USER_00000007", "USER_00000012")
PARTS = 16


def names_user(columns: list[Column], users: tuple[str, ...]) -> Column:
    """Whether an id of ``users``, not directly followed by another digit, occurs in any of the text ``columns``."""
    pattern = F.lit(f"({'|'.join(re.escape(u) for u in users)})(?![0-9])")
    return reduce(lambda a, b: a | b, [F.coalesce(F.regexp_like(c, pattern), F.lit(False)) for c in columns])


def store(rows: DataFrame, table: str, user: str) -> None:
    """Save ``rows`` as catalog table ``table``, partitioned by a hash of column ``user``."""
    placed = rows.withColumn("part", F.pmod(F.xxhash64(F.coalesce(F.col(user).cast("binary"), F.lit(b""))), F.lit(PARTS)).cast("int"))
    # Rebalancing makes few files per partition and splits those of very active users.
    placed.hint("rebalance", "part").write.partitionBy("part").saveAsTable(table)


def erase(spark: SparkSession, table: str, trace: Column) -> int:
    """Remove the rows of ``table`` for which ``trace`` holds, with every file that holds one; returns their number.

    Rows that stay are first written to a folder of their own, so a run that
    is cut short can be repeated.
    """
    found = {r.part: r["count"] for r in spark.table(table).where(trace).groupBy("part").count().collect()}
    if not found:
        return 0
    kept = scratch_path(spark, "kept_rows")
    spark.table(table).where(F.col("part").isin(*found) & ~trace).write.partitionBy("part").parquet(kept)
    rows = spark.read.schema(spark.table(table).schema).parquet(kept)
    filled = {r.part for r in rows.select("part").distinct().collect()}
    for part in found:
        if part in filled:
            columns = ", ".join(f"`{c}`" for c in rows.columns if c != "part")
            spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (part = {part}) SELECT {columns} FROM {{rows}} WHERE part = {part}", rows=rows)
        else:
            spark.sql(f"ALTER TABLE {table} DROP PARTITION (part = {part})")
    return sum(found.values())


def erase_users(spark: SparkSession, namespace: str, users: tuple[str, ...]) -> DataFrame:
    """Erase ``users`` from the tables ``payment_messages`` and ``app_events`` of ``namespace``; one row of counts each."""
    # Every byte is one character of ISO-8859-1, so ids are found in broken text too.
    payment = [F.decode("key", "ISO-8859-1"), F.decode("value", "ISO-8859-1")]
    report = []
    for name, columns in (("payment_messages", payment), ("app_events", [F.col("user_id"), F.col("props")])):
        table = f"{namespace}.{name}"
        before = spark.table(table).count()
        erased = erase(spark, table, names_user(columns, users))
        report.append((name, before, erased, spark.table(table).count()))
    return spark.createDataFrame(report, "table_name STRING, rows_before BIGINT, rows_erased BIGINT, rows_left BIGINT")


def stored_tables(spark: SparkSession, folder: str) -> str:
    """Store payment messages and app events as they are in a new namespace, and return its name."""
    namespace = f"erasure_{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE DATABASE {namespace} LOCATION '{scratch_path(spark, namespace)}'")
    store(read_table(spark, folder, "payment_messages"), f"{namespace}.payment_messages", "key")
    store(read_table(spark, folder, "app_events"), f"{namespace}.app_events", "user_id")
    return namespace


def erase_user_data(spark: SparkSession, folder: str, users: tuple[str, ...] = USERS) -> DataFrame:
    """Store payment messages and app events, and remove every trace of ``users`` from them."""
    return erase_users(spark, stored_tables(spark, folder), users)
