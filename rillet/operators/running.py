"""Running (per-record) aggregates and neighbour lookups, safe for hot keys.

A plain window ``partitionBy(key).orderBy(order)`` sends all rows of a key
to one task; one hot key holding a third of the data would then run alone.
These operators split each key's rows into ordered *chunks* (for example
hours, or blocks of lines of a file) whose ordering agrees with ``order``:

1. a small aggregate per ``(key, chunk)`` gives each chunk's count and sums,
2. a window over those summaries (one row per chunk, not per record) gives
   the totals of all earlier chunks,
3. a window over ``(key, chunk)`` gives the running values inside the chunk,
   to which the earlier chunks' totals are added.

The result equals the plain window exactly, and no task holds more than one
chunk of one key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_totals(
    df: DataFrame,
    keys: list[str],
    chunk: Column,
    order: list[Column],
    sums: dict[str, Column] | None = None,
    count_name: str = "running_count",
    partitions: int | None = None,
) -> DataFrame:
    """Adds ``count_name`` (1..n per key in ``order``) and, for each entry
    of ``sums``, the running sum of that expression under its name.

    ``chunk`` must not decrease along the wanted order within a key;
    ``order`` only has to put the rows of one chunk in order.  The rows are
    sorted in as many tasks as the session shuffles to, or in ``partitions``.
    """
    sums = sums or {}
    base = df.select("*", chunk.alias("_chunk"), *[e.alias(f"_v_{n}") for n, e in sums.items()])
    dealt = base.repartition(partitions, *keys, "_chunk") if partitions else base
    per_chunk = dealt.groupBy(*keys, "_chunk").agg(
        F.count(F.lit(1)).alias("_c_cnt"),
        *[F.sum(f"_v_{n}").alias(f"_c_{n}") for n in sums],
    )
    if partitions:
        per_chunk = per_chunk.repartition(partitions, *keys)
    earlier = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prefix = per_chunk.select(
        *keys,
        "_chunk",
        F.coalesce(F.sum("_c_cnt").over(earlier), F.lit(0)).alias("_p_cnt"),
        *[F.sum(f"_c_{n}").over(earlier).alias(f"_p_{n}") for n in sums],
    )
    inside = Window.partitionBy(*keys, "_chunk").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, 0
    )
    # Numbered before the join, which takes the rows as the window has sorted them: a task sorts them once.
    numbered = dealt.select(
        *df.columns,
        "_chunk",
        F.row_number().over(inside).alias("_i_cnt"),
        *[F.sum(f"_v_{n}").over(inside).alias(f"_i_{n}") for n in sums],
    )
    return numbered.join(prefix, keys + ["_chunk"], "inner").select(
        *df.columns,
        (F.col("_p_cnt") + F.col("_i_cnt")).cast("bigint").alias(count_name),
        *[(F.coalesce(F.col(f"_p_{n}"), F.lit(0)) + F.col(f"_i_{n}")).alias(n) for n in sums],
    )


def neighbours(
    df: DataFrame,
    keys: list[str],
    chunk: Column,
    order: list[Column],
    columns: list[str],
) -> DataFrame:
    """Adds, per key in ``order``: ``prev_<c>`` and ``next_<c>`` of the rows
    before and after, ``first_<c>`` of the key's first row, and ``nth``
    (position from 1), for each ``c`` in ``columns``.

    ``chunk`` must not decrease along ``order`` within a key.
    """
    base = df.select("*", chunk.alias("_chunk"))
    row = F.struct(*[F.col(c) for c in columns])
    order_key = F.struct(*order)
    per_chunk = base.groupBy(*keys, "_chunk").agg(
        F.count(F.lit(1)).alias("_cnt"),
        F.min_by(row, order_key).alias("_first"),
        F.max_by(row, order_key).alias("_last"),
    )
    by_chunk = Window.partitionBy(*keys).orderBy("_chunk")
    summary = per_chunk.select(
        *keys,
        "_chunk",
        F.coalesce(
            F.sum("_cnt").over(by_chunk.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_before"),
        F.lag("_last").over(by_chunk).alias("_prev_chunk_last"),
        F.lead("_first").over(by_chunk).alias("_next_chunk_first"),
        F.first("_first").over(by_chunk.rowsBetween(Window.unboundedPreceding, 0)).alias(
            "_key_first"
        ),
    )
    inside = Window.partitionBy(*keys, "_chunk").orderBy(*order)
    joined = base.join(summary, keys + ["_chunk"], "inner").select(
        "*",
        F.lag(row).over(inside).alias("_prev"),
        F.lead(row).over(inside).alias("_next"),
        F.row_number().over(inside).alias("_rn"),
    )
    out = joined.select(
        *df.columns,
        *[
            F.coalesce(F.col("_prev"), F.col("_prev_chunk_last"))[c].alias(f"prev_{c}")
            for c in columns
        ],
        *[
            F.coalesce(F.col("_next"), F.col("_next_chunk_first"))[c].alias(f"next_{c}")
            for c in columns
        ],
        *[F.col("_key_first")[c].alias(f"first_{c}") for c in columns],
        (F.col("_before") + F.col("_rn")).cast("int").alias("nth"),
    )
    return out


def moving_range_sum(
    df: DataFrame,
    keys: list[str],
    time: str,
    width_seconds: int,
    value: Column,
    sum_name: str,
    count_name: str,
    parts: int = 24,
) -> DataFrame:
    """Sum and count of ``value`` over rows of the same key with time in
    ``[t - width, t]`` (both ends included, same-instant rows included).

    Time is cut into buckets of ``width / parts``.  A row's frame is the
    start of its own bucket, the ``parts - 1`` whole buckets before it, taken
    from one summary row each, and the end of the bucket before those.  Only
    that last bucket's values are copied, so a task holds two buckets of a
    key and not the whole frame.
    """
    width = width_seconds * 1_000_000
    if width % parts:
        raise ValueError("width_seconds must divide into equal parts")
    base = df.select("*", F.unix_micros(time).alias("_at"), value.alias("_v"))
    base = base.withColumn("_b", F.floor(F.col("_at") / F.lit(width // parts)))
    before = Window.partitionBy(*keys).orderBy("_b").rangeBetween(1 - parts, -1)
    whole = (
        base.groupBy(*keys, "_b").agg(F.sum("_v").alias("_s"), F.count(F.lit(1)).alias("_n"))
        .select(
            *[F.col(k).alias(f"_k_{k}") for k in keys], F.col("_b").alias("_k__b"),
            F.sum("_s").over(before).alias("_whole_s"), F.sum("_n").over(before).alias("_whole_n"),
        )
    )
    leaving = base.select(*keys, (F.col("_b") + parts).alias("_b"), (F.col("_at") + width).alias("_at"), F.col("_v").alias("_old"))
    both = base.withColumn("_own", F.lit(True)).unionByName(leaving, allowMissingColumns=True)
    bucket = Window.partitionBy(*keys, "_b").orderBy("_at")
    until, since = bucket.rangeBetween(Window.unboundedPreceding, 0), bucket.rangeBetween(0, Window.unboundedFollowing)
    framed = both.select(
        *df.columns, "_b", "_own",
        F.sum("_v").over(until).alias("_own_s"), F.count("_own").over(until).alias("_own_n"),
        F.sum("_old").over(since).alias("_old_s"), F.count_if(F.col("_own").isNull()).over(since).alias("_old_n"),
    ).where("_own")
    same = [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in [*keys, "_b"]]
    sums = ["_own_s", "_whole_s", "_old_s"]
    total = sum((F.coalesce(c, F.lit(0)) for c in sums[1:]), F.coalesce(sums[0], F.lit(0)))
    return framed.join(whole, same).select(
        *df.columns,
        F.when(F.coalesce(*sums).isNotNull(), total).alias(sum_name),
        (F.col("_own_n") + F.coalesce("_whole_n", F.lit(0)) + F.col("_old_n")).alias(count_name),
    )
