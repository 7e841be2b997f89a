"""Ranks and exact percentiles from value histograms.

Ranking a key's rows with a window needs the key's rows in one task.  When
the ranked value has a bounded set of distinct values (payment amounts are
two-decimal numbers from 1 to 300, so at most 29,901 of them), the ranks
follow from a histogram of ``(key, value) -> count`` instead: a window over
the histogram (bounded by the number of distinct values per key) gives how
many rows rank before each value.  Only rows that tie on the same value
are ordered row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_family(
    df: DataFrame,
    keys: list[str],
    value: str,
    tiebreak: str,
    descending: bool = True,
) -> DataFrame:
    """Adds ``row_num``, ``rnk``, ``dense_rnk``, ``pct_rank``, ``cume`` and
    ``quartile`` (ntile 4) for rows ordered by ``value`` (descending by
    default), then ``tiebreak`` ascending, within ``keys``.  ``cume`` is the
    share of rows ranking at or before the row's value."""
    hist = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    v_order = F.col(value).desc() if descending else F.col(value).asc()
    by_value = Window.partitionBy(*keys).orderBy(v_order)
    stats = hist.select(
        *keys,
        value,
        "_c",
        F.coalesce(
            F.sum("_c").over(by_value.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_before"),
        F.row_number().over(by_value).alias("_dense"),
        F.sum("_c").over(Window.partitionBy(*keys)).alias("_n"),
    )
    ties = Window.partitionBy(*keys, value).orderBy(F.col(tiebreak).asc())
    joined = df.join(stats, keys + [value], "inner").select(
        "*", F.row_number().over(ties).alias("_in_tie")
    )
    n = F.col("_n")
    r = F.col("_before") + F.col("_in_tie")
    quartile = ntile_bucket(r, n, 4)
    rnk = F.col("_before") + 1
    return joined.select(
        *df.columns,
        r.cast("int").alias("row_num"),
        rnk.cast("int").alias("rnk"),
        F.col("_dense").cast("int").alias("dense_rnk"),
        F.when(n == 1, F.lit(0.0)).otherwise((rnk - 1) / (n - 1)).cast("double").alias("pct_rank"),
        ((F.col("_before") + F.col("_c")) / n).cast("double").alias("cume"),
        quartile.cast("int").alias("quartile"),
    )


def exact_percentiles(
    df: DataFrame, keys: list[str], value: str, fractions: dict[str, float]
) -> DataFrame:
    """Exact continuous percentiles per key, as DOUBLE.

    For fraction f with n sorted values, the result sits at position
    f*(n-1) from 0, interpolated linearly between its two neighbours.  Each
    position is found in the cumulative histogram, so no key's values are
    ever gathered in one place.
    """
    hist = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(
        F.count(F.lit(1)).alias("_c")
    )
    w = Window.partitionBy(*keys).orderBy(F.col(value).asc())
    cum = hist.select(
        *keys,
        F.col(value).cast("double").alias("_v"),
        (F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, 0)) - F.col("_c")).alias("_lo"),
        F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_hi"),
        F.sum("_c").over(Window.partitionBy(*keys)).alias("_n"),
    )
    aggs = []
    for name, f in fractions.items():
        pos = F.lit(f) * (F.col("_n") - 1)
        lower_i = F.floor(pos)
        upper_i = F.ceil(pos)
        # value whose rows cover 0-based index i: _lo <= i < _hi
        at_lower = F.max(F.when((F.col("_lo") <= lower_i) & (lower_i < F.col("_hi")), F.col("_v")))
        at_upper = F.max(F.when((F.col("_lo") <= upper_i) & (upper_i < F.col("_hi")), F.col("_v")))
        frac = F.max(pos - lower_i)
        aggs.append((name, at_lower, at_upper, frac))
    grouped = cum.groupBy(*keys).agg(
        *[a.alias(f"_{n}_lo") for n, a, _, _ in aggs],
        *[b.alias(f"_{n}_hi") for n, _, b, _ in aggs],
        *[fr.alias(f"_{n}_f") for n, _, _, fr in aggs],
    )
    return grouped.select(
        *keys,
        *[
            (F.col(f"_{n}_lo") + (F.col(f"_{n}_hi") - F.col(f"_{n}_lo")) * F.col(f"_{n}_f")).alias(n)
            for n in fractions
        ],
    )


def ntile_bucket(position: Column, n: Column, buckets: int) -> Column:
    """Bucket (1..buckets) of 1-based ``position`` among ``n`` rows, with
    earlier buckets one larger when ``n`` is not divisible."""
    q = F.floor(n / buckets)
    rem = n % buckets
    big = rem * (q + 1)
    return F.when(position <= big, F.floor((position - 1) / (q + 1)) + 1).otherwise(
        rem + F.floor((position - big - 1) / q) + 1
    )
