"""Ledger jobs: materialize, merge, diff and reconcile account tables.

The change feed carries one row per change image ``(account_id, seq, op)``
with ``op`` ``+I``, ``-U`` (old image), ``+U`` (new image) or ``-D``.  An
account's latest change is the one with the greatest ``seq``; ``-U`` rows
never decide the result.  Tables are plain DataFrames: a merge writes a new
version to a new folder instead of rewriting files in place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.session import scratch_path
from rillet.sources.tables import read_table

IMAGE = ["holder", "balance", "currency", "seq"]


def distinct_changes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "account_changes").dropDuplicates(["change_id"])


def snapshot(spark: SparkSession, folder: str, snapshot_id: int) -> DataFrame:
    return (
        read_table(spark, folder, "account_snapshots")
        .where(F.col("snapshot_id") == snapshot_id)
        .dropDuplicates(["account_id"])
    )


def latest_changes(changes: DataFrame) -> DataFrame:
    """Per account, its latest deciding change: (account_id, op, holder,
    balance, currency, seq).  ``+U`` ranks above ``-U`` at one seq, and
    ``-U`` rows are left out before ranking."""
    rank = F.struct(F.col("seq"), F.when(F.col("op") == "+U", 1).otherwise(0))
    image = F.struct("op", *IMAGE)
    return (
        changes.where(F.col("op") != "-U")
        .groupBy("account_id")
        .agg(F.max_by(image, rank).alias("c"))
        .select("account_id", "c.*")
    )


def materialize(changes: DataFrame, as_of: Column | str | None = None) -> DataFrame:
    """The account table rebuilt from its change log, optionally as of a
    commit time."""
    if as_of is not None:
        changes = changes.where(F.col("committed_at") <= F.lit(as_of).cast("timestamp"))
    return latest_changes(changes).where(F.col("op").isin("+I", "+U")).select("account_id", *IMAGE)


def materialize_accounts_from_changes(spark: SparkSession, folder: str,
                                      as_of: str | None = None) -> DataFrame:
    """Account table from the change log alone, now or as of ``as_of``."""
    return materialize(distinct_changes(spark, folder), as_of)


def check_unique_change_keys(changes: DataFrame) -> None:
    """Fail when two different change rows share (account_id, seq, op)."""
    clashes = (
        changes.groupBy("account_id", "seq", "op")
        .agg(F.count_distinct(F.struct(*[c for c in changes.columns])).alias("n"))
        .where(F.col("n") > 1)
    )
    if not clashes.isEmpty():
        raise ValueError("change feed repeats (account_id, seq, op) with different content")


def merge_changes(target: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply inserts, updates and deletes newer than each target row."""
    t = target.select("account_id", *IMAGE)
    newer = changes.join(
        t.select("account_id", F.col("seq").alias("_target_seq")), "account_id", "left"
    ).where(F.col("_target_seq").isNull() | (F.col("seq") > F.col("_target_seq")))
    latest = latest_changes(newer.drop("_target_seq"))
    merged = t.join(latest.select("account_id", F.struct("op", *IMAGE).alias("c")), "account_id", "full")
    keep_target = F.col("c").isNull()
    return merged.where(keep_target | F.col("c.op").isin("+I", "+U")).select(
        "account_id",
        *[F.when(keep_target, F.col(c)).otherwise(F.col(f"c.{c}")).alias(c) for c in IMAGE],
    )


def merge_account_changes(spark: SparkSession, folder: str) -> DataFrame:
    """First ledger export with the change feed applied, written as a new version."""
    changes = distinct_changes(spark, folder)
    check_unique_change_keys(changes)
    merged = merge_changes(snapshot(spark, folder, 1), changes)
    out = scratch_path(spark, "accounts_merged")
    merged.write.parquet(out)
    return spark.read.parquet(out)


def _same(a: Column, b: Column) -> Column:
    return a.eqNullSafe(b)


def diff_account_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Inserts, deletes and updates between the two ledger exports."""
    old = snapshot(spark, folder, 1).select("account_id", *[F.col(c).alias(f"old_{c}") for c in IMAGE], F.lit(True).alias("_o"))
    new = snapshot(spark, folder, 2).select("account_id", *[F.col(c).alias(f"new_{c}") for c in IMAGE], F.lit(True).alias("_n"))
    j = old.join(new, "account_id", "full")
    same = None
    for c in IMAGE:
        term = _same(F.col(f"old_{c}"), F.col(f"new_{c}"))
        same = term if same is None else same & term
    change = (
        F.when(F.col("_o").isNull(), "insert")
        .when(F.col("_n").isNull(), "delete")
        .when(~same, "update")
    )
    return j.select("*", change.alias("change")).where(F.col("change").isNotNull()).select(
        "account_id",
        "change",
        "old_holder",
        "new_holder",
        "old_balance",
        "new_balance",
        "old_seq",
        "new_seq",
    )


def reconcile_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Second export against the first export plus the changes before it."""
    exported = snapshot(spark, folder, 2)
    taken = exported.agg(F.min("taken_at")).first()[0]
    changes = distinct_changes(spark, folder).where(F.col("committed_at") < F.lit(taken).cast("timestamp"))
    check_unique_change_keys(changes)
    expected = merge_changes(snapshot(spark, folder, 1), changes)
    e = expected.select("account_id", F.col("holder").alias("e_holder"), F.col("balance").alias("e_balance"),
                        F.col("currency").alias("e_currency"), F.lit(True).alias("_e"))
    x = exported.select("account_id", F.col("holder").alias("x_holder"), F.col("balance").alias("x_balance"),
                        F.col("currency").alias("x_currency"), F.lit(True).alias("_x"))
    j = e.join(x, "account_id", "full")
    same = (
        _same(F.col("e_balance"), F.col("x_balance"))
        & _same(F.col("e_holder"), F.col("x_holder"))
        & _same(F.col("e_currency"), F.col("x_currency"))
    )
    kind = F.when(F.col("_x").isNull(), "missing").when(F.col("_e").isNull(), "extra").when(~same, "mismatch")
    return j.select("*", kind.alias("kind")).where(F.col("kind").isNotNull()).select(
        "account_id",
        "kind",
        F.col("e_balance").alias("expected_balance"),
        F.col("x_balance").alias("exported_balance"),
        (F.col("x_balance") - F.col("e_balance")).cast("decimal(15,2)").alias("delta"),
    )
