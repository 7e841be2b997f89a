"""Join helpers: size-checked broadcast and a skew-tolerant as-of join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest dimension broadcast to every task; beyond it the join shuffles.
BROADCAST_MAX_ROWS = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast when a count proves it has at most
    ``max_rows`` rows; otherwise unchanged, so the join shuffles both sides
    (and adaptive execution may still pick a broadcast at run time)."""
    limited = df.limit(max_rows + 1).count()
    return F.broadcast(df) if limited <= max_rows else df


def asof_join(
    left: DataFrame,
    right: DataFrame,
    by: list[str],
    left_time: str,
    right_time: str,
    right_tiebreak: str,
    right_columns: list[str],
    bucket_seconds: int = 3600,
) -> DataFrame:
    """For each left row, the latest right row with the same ``by`` keys and
    ``right_time`` at or before ``left_time`` (ties: greatest
    ``right_tiebreak``).  Right columns are NULL when there is none.

    A window over ``by`` alone would put a hot key's whole history into one
    task.  Rows are instead split into time buckets: the match inside a
    left row's own bucket comes from a window over ``(by, bucket)``; when
    the bucket has none, the match is the latest right row of any earlier
    bucket, taken from one summary row per ``(by, bucket)``.
    """
    def bucket(c: str) -> Column:
        return F.floor(F.unix_seconds(F.col(c)) / F.lit(bucket_seconds))

    payload = F.struct(
        F.col(right_time).alias("_t"),
        F.col(right_tiebreak).alias("_tb"),
        *[F.col(c) for c in right_columns],
    )
    left_cols = left.columns
    l = left.select(
        *[F.col(c) for c in left_cols],
        *[F.col(k).alias(f"_k_{k}") for k in by],
        bucket(left_time).alias("_bucket"),
        F.col(left_time).alias("_time"),
        F.lit(1).alias("_side"),
        F.lit(None).cast(right.select(payload.alias("p")).schema["p"].dataType).alias("_p"),
    )
    r = right.select(
        *[F.lit(None).cast(left.schema[c].dataType).alias(c) for c in left_cols],
        *[F.col(k).alias(f"_k_{k}") for k in by],
        bucket(right_time).alias("_bucket"),
        F.col(right_time).alias("_time"),
        F.lit(0).alias("_side"),
        payload.alias("_p"),
    )
    keys = [f"_k_{k}" for k in by]
    # Right rows sort before left rows at the same instant, and among
    # themselves by tie-breaker, so the last right row seen is the match.
    w = (
        Window.partitionBy(*keys, "_bucket")
        .orderBy("_time", "_side", F.col("_p._tb"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    both = l.unionByName(r)
    in_bucket = both.select(
        "*", F.last("_p", ignorenulls=True).over(w).alias("_match")
    ).where(F.col("_side") == 1)

    last_per_bucket = (
        r.groupBy(*keys, "_bucket")
        .agg(F.max_by("_p", F.struct(F.col("_p._t"), F.col("_p._tb"))).alias("_last"))
    )
    w_prev = (
        Window.partitionBy(*keys)
        .orderBy("_bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Every bucket that holds left rows needs the carry from earlier buckets.
    left_buckets = l.select(*keys, "_bucket").distinct()
    carry = (
        left_buckets.join(last_per_bucket, keys + ["_bucket"], "full")
        .select(*keys, "_bucket", F.last("_last", ignorenulls=True).over(w_prev).alias("_carry"))
    )
    matched = in_bucket.join(carry, keys + ["_bucket"], "left").select(
        *[F.col(c) for c in left_cols],
        F.coalesce(F.col("_match"), F.col("_carry")).alias("_m"),
    )
    return matched.select(
        *left_cols, *[F.col(f"_m.{c}").alias(c) for c in right_columns]
    )
