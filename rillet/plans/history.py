"""The ledger over time: every version of an account, and totals at each day's end.

Both start from the first export and the change feed.  A change counts where
its ``seq`` is beyond the exported one; ``seq`` alone orders an account's
changes, whenever they were committed or arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.operators.running import neighbours
from rillet.plans.ledger import distinct_changes, snapshot

IMAGE = ["holder", "balance", "currency"]
#: Changes of one account that are put in order together.
CHUNK = 10_000


def check_one_change_per_seq(changes: DataFrame) -> None:
    """Fail when two changes that decide an account's state share ``(account_id, seq)``."""
    if not changes.groupBy("account_id", "seq").count().where("count > 1").isEmpty():
        raise ValueError("change feed repeats (account_id, seq)")


def account_states(exported: DataFrame, changes: DataFrame) -> DataFrame:
    """The exported rows and all changes after them, as ``account_id``, ``seq``, ``op``, ``at`` and the image."""
    changes = changes.where("op != '-U'")
    check_one_change_per_seq(changes)
    known = exported.select("account_id", F.col("seq").alias("exported_seq"))
    newer = changes.join(known, "account_id", "left").where("exported_seq IS NULL OR seq > exported_seq")
    start = exported.select("account_id", "seq", F.lit("+I").alias("op"), F.col("taken_at").alias("at"), *IMAGE)
    return start.unionByName(newer.select("account_id", "seq", "op", F.col("committed_at").alias("at"), *IMAGE))


def account_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every account with the time span in which it held.

    A version ends when the next change is committed, a deletion included.
    The changes of an account are put in order in chunks, so an account may
    hold any share of them.
    """
    states = account_states(snapshot(spark, folder, 1), distinct_changes(spark, folder))
    chunk = F.floor(F.col("seq") / CHUNK)
    spans = neighbours(states, ["account_id"], chunk, [F.col("seq")], ["at"]).where("op != '-D'")
    return spans.select(
        "account_id", "seq", *IMAGE, F.col("at").alias("valid_from"), F.col("next_at").alias("valid_to"),
        F.col("next_at").isNull().alias("is_current"),
    )


def daily_ledger_close(spark: SparkSession, folder: str) -> DataFrame:
    """Open accounts and total balance per currency at the end of each day.

    An account's state at a day's end is its change of greatest ``seq``
    among those committed by then.  Each state adds to its currency on the
    day it takes hold and is taken off again on the day a later one does, so
    the whole period costs one pass over the changes and not one a day.
    """
    exported = snapshot(spark, folder, 1)
    changes = distinct_changes(spark, folder)
    first = F.lit(exported.agg(F.to_date(F.min("taken_at"))).first()[0]).cast("date")
    last = F.greatest(first, F.lit(changes.agg(F.to_date(F.max("committed_at"))).first()[0]).cast("date"))

    states = account_states(exported, changes)
    day = F.greatest(F.to_date("at"), first).alias("day")
    # Of an account's changes in one day only the last matters: at most one row a day is left to order.
    daily = states.groupBy("account_id", day).agg(F.max_by(F.struct("seq", "op", "balance", "currency"), "seq").alias("s"))
    later = Window.partitionBy("account_id").orderBy(F.desc("s.seq")).rowsBetween(Window.unboundedPreceding, -1)
    held = daily.select("day", F.min("day").over(later).alias("until"), "s.*")
    held = held.where("op != '-D' AND (until IS NULL OR until > day)")

    unknown, balance = F.col("balance").isNull().cast("long"), F.coalesce("balance", F.lit(0)).cast("decimal(24,2)")
    steps = F.array(
        F.struct("day", F.lit(1).cast("long").alias("accounts"), unknown.alias("unknown"), balance.alias("total")),
        F.struct(F.col("until").alias("day"), F.lit(-1).cast("long").alias("accounts"), (-unknown).alias("unknown"), (-balance).alias("total")),
    )
    moved = (
        held.select("currency", F.explode(steps).alias("step")).select("currency", "step.*").where("day IS NOT NULL")
        .groupBy("currency", "day").agg(*[F.sum(c).alias(c) for c in ("accounts", "unknown", "total")])
    )
    days = moved.select("currency").distinct().select("currency", F.explode(F.sequence(first, last)).alias("day"))
    until_now = Window.partitionBy("currency").orderBy("day")
    running = days.join(moved, ["currency", "day"], "left").select(
        "day", "currency", *[F.coalesce(F.sum(c).over(until_now), F.lit(0)).alias(c) for c in ("accounts", "unknown", "total")]
    )
    return running.where("accounts > 0").select(
        "day", "currency", "accounts", F.col("unknown").alias("unknown_balances"),
        F.col("total").cast("decimal(24,2)").alias("total_balance"),
    )
