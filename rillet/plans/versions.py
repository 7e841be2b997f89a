"""Reads as of an earlier snapshot, and rollback, over an ordinary catalog table.

The table is partitioned by ``snapshot_id`` and every export of the ledger
is one partition, with the time it was taken at.  Reading as of a snapshot
prunes to its partition.  Rolling back never deletes: it inserts a copy of an
older snapshot as the newest one, so every earlier state stays readable.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.session import scratch_path
from rillet.sources.tables import read_table

COLUMNS = ["account_id", "holder", "balance", "currency", "seq"]


def snapshot_at(table: DataFrame, time: datetime) -> int | None:
    """The newest snapshot taken at or before ``time``."""
    return table.where(F.col("taken_at") <= F.lit(time)).agg(F.max("snapshot_id")).first()[0]


def roll_back(spark: SparkSession, name: str, snapshot_id: int, taken_at: datetime) -> int:
    """Make an older snapshot of table ``name`` the current one, under a new id."""
    table = spark.table(name)
    current = table.agg(F.max("snapshot_id")).first()[0] + 1
    copied = table.where(F.col("snapshot_id") == snapshot_id).withColumns(
        {"taken_at": F.lit(taken_at), "snapshot_id": F.lit(current).cast("bigint")}
    )
    copied.write.insertInto(name)
    return current


def table_time_travel(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger exports read as of a time between the first and the last, and
    after a rollback to the first.

    Returns the rows of both reads with ``snapshot_id`` and ``read``:
    ``as_of_time`` or ``current`` (the rolled back table).
    """
    exports = read_table(spark, folder, "account_snapshots").dropDuplicates(["snapshot_id", "account_id"])
    name = f"ledger_snapshots_{uuid.uuid4().hex[:10]}"
    exports.select(*COLUMNS, "taken_at", "snapshot_id").write.partitionBy("snapshot_id").option(
        "path", scratch_path(spark, "ledger_snapshots")
    ).saveAsTable(name)
    ends = spark.table(name).agg(
        F.min_by("snapshot_id", "taken_at").alias("first"), F.min("taken_at").alias("t0"), F.max("taken_at").alias("t1")
    ).first()
    if ends.first is None:
        return spark.table(name).select(F.lit("current").alias("read"), "snapshot_id", *COLUMNS)
    reads = {
        "as_of_time": snapshot_at(spark.table(name), ends.t0 + (ends.t1 - ends.t0) / 2),
        "current": roll_back(spark, name, ends.first, ends.t1),
    }
    read = F.explode(F.array(*[F.when(F.col("snapshot_id") == i, F.lit(r)) for r, i in reads.items()]))
    table = spark.table(name).where(F.col("snapshot_id").isin(*reads.values()))
    return table.select(read.alias("read"), "snapshot_id", *COLUMNS).where("read IS NOT NULL")
