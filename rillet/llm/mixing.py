"""Mix sources to target weights with exact word budgets.

Each source gets a word target.  Whole passes over the source fill most of
it; the rest is a subset-sum problem over the histogram of text lengths,
solved per source by filling most of the budget in proportion and the last
stretch with a bounded-knapsack dynamic programme.  Which documents of a
length are taken is decided by a seeded hash, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillet.llm.frames import cut, fresh, python_ready

WORD = r"[^\x20\x09-\x0D]+"
ROWS_PER_BLOCK = 500_000
#: The dynamic programme fills this many words, and one text more at most.
WINDOW_WORDS = 1 << 14


def share_targets(sizes: Sequence[int], weights: Sequence[float], budget: float, most: float) -> list[float]:
    """Split ``budget`` by weight; none gets over ``most`` times its size.

    What a full source cannot take goes to the others by weight, again and
    again, until no target is above its bound.
    """
    targets, open_, left = [0.0] * len(sizes), list(range(len(sizes))), float(budget)
    while open_:
        total = sum(weights[i] for i in open_)
        full = [i for i in open_ if total <= 0 or weights[i] * left / total >= most * sizes[i]]
        if not full:
            for i in open_:
                targets[i] = weights[i] * left / total
            break
        for i in full:
            targets[i] = most * sizes[i] if weights[i] > 0 else 0.0
        left = max(0.0, left - sum(targets[i] for i in full))
        open_ = [i for i in open_ if i not in full]
    return targets


def fill_exactly(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many texts of each length to take so that their words come nearest to
    ``budget`` (bounded knapsack by binary splitting)."""
    taken = np.zeros(len(lengths), dtype=np.int64)
    if budget <= 0:
        return taken
    most = 2 * budget
    items, reached = [], np.zeros(most + 1, dtype=bool)
    reached[0] = True
    first = np.full(most + 1, -1, dtype=np.int64)
    for i, (length, count) in enumerate(zip(lengths.tolist(), counts.tolist())):
        lot, count = 1, min(count, most // length)
        while count > 0 and not reached[budget]:
            lot = min(lot, count)
            weight = lot * length
            new = np.flatnonzero(reached[: most + 1 - weight] & ~reached[weight:]) + weight
            first[new] = len(items)
            reached[new] = True
            items.append((i, lot, weight))
            count -= lot
            lot *= 2
        if reached[budget]:
            break
    sums = np.flatnonzero(reached)
    at = int(sums[np.abs(sums - budget).argmin()])
    while at:
        i, lot, weight = items[first[at]]
        taken[i] += lot
        at -= weight
    return taken


def choose_counts(lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int) -> np.ndarray:
    """Take about ``budget`` words: the same share of every length for all but the
    last stretch of the budget, and an exact fill for that."""
    total = int((lengths * counts).sum())
    if budget <= 0 or total == 0:
        return np.zeros(len(lengths), dtype=np.int64)
    if budget >= total:
        return counts.copy()
    taken = (counts * (max(0, budget - WINDOW_WORDS) / total)).astype(np.int64)
    left = budget - int((taken * lengths).sum())
    # Shares round down.  One more text of random lengths makes up for that.
    order = np.random.default_rng(seed).permutation(len(lengths))
    order = order[taken[order] < counts[order]]
    more = order[np.cumsum(lengths[order]) <= left - WINDOW_WORDS]
    taken[more] += 1
    left -= int(lengths[more].sum())
    usable = order[(counts[order] > taken[order]) & (lengths[order] < 2 * left)]
    taken[usable] += fill_exactly(lengths[usable], counts[usable] - taken[usable], left)
    return taken


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    budget: float | None = None,
    most: int = 3,
    seed: int = 0,
    text: str = "text",
    source: str = "source",
    key: str = "doc_id",
    rows_per_block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Add to each document how often the mix takes it.

    ``weights`` maps sources to weights (a source it lacks weighs 0), or is
    a sequence dealt to the sources in code-point order, the null source
    last, repeating.  ``budget`` is the mix's size in words, by default all
    words there are.  No source is repeated more than ``most`` times.

    New columns: ``size`` (words of the text, 0 for null), ``source_size``,
    ``target`` (the source's), ``repeats`` (times the mix takes the
    document) and ``taken`` (``repeats * size``).  Columns of these names
    are replaced.  Texts without words are taken as often as their source is
    passed over whole.  Repeated rows count as documents of their own, and
    an empty table stays empty.  The driver sees one row per source.
    """
    python_ready(docs.sparkSession)
    block, draw, name = fresh("block"), fresh("draw"), fresh("source")
    blocks = 1 + docs.count() // rows_per_block
    sized = (
        docs.withColumn("size", F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long"))
        .withColumn(draw, F.xxhash64(F.lit(seed), F.col(key)))
        .withColumn(block, F.pmod(F.col(draw), F.lit(blocks)).cast("int"))
    )
    histogram = cut(sized.groupBy(F.col(source).alias(name), "size", block).count())
    totals = histogram.groupBy(name).agg(F.sum(F.col("size") * F.col("count"))).collect()
    totals.sort(key=lambda row: (row[0] is None, row[0] or ""))
    given = (
        [weights.get(s, 0.0) for s, _ in totals]
        if isinstance(weights, Mapping)
        else [weights[i % len(weights)] for i in range(len(totals))]
    )
    sizes = [n for _, n in totals]
    targets = share_targets(sizes, given, sum(sizes) if budget is None else budget, most)
    goal = {s: (n, t) for (s, n), t in zip(totals, targets)}

    def plan(rows: pd.DataFrame) -> pd.DataFrame:
        own = rows[name].iloc[0]
        total, target = goal[own if isinstance(own, str) else None]
        passes = int(target // total) if total else 0
        by_size = rows.groupby("size")["count"].sum()
        by_size = by_size[by_size.index > 0]
        chosen = pd.Series(
            choose_counts(
                by_size.index.to_numpy(np.int64), by_size.to_numpy(np.int64), round(target) - passes * total, seed
            ),
            index=by_size.index,
        )
        rows = rows.sort_values(["size", block])
        before = rows.groupby("size")["count"].cumsum() - rows["count"]
        extra = (rows["size"].map(chosen).fillna(0) - before).clip(0, rows["count"])
        return rows.assign(source_size=total, target=target, passes=passes, extra=extra.astype("int64"))

    planned = histogram.groupBy(name).applyInPandas(
        plan,
        f"{name} string, size long, {block} int, count long, source_size long, target double, "
        "passes int, extra long",
    )
    picks = planned.select(
        name, F.col("size").alias(f"{name}_size"), F.col(block).alias(f"{block}_"),
        F.struct("source_size", "target", "passes", "extra").alias(f"{name}_plan"),
    )
    rank = F.row_number().over(Window.partitionBy(source, "size", block).orderBy(draw, key))
    step = F.col(f"{name}_plan")
    return (
        sized.withColumn(draw, rank)
        .join(
            picks,
            F.col(source).eqNullSafe(F.col(name))
            & (F.col("size") == F.col(f"{name}_size"))
            & (F.col(block) == F.col(f"{block}_")),
        )
        .withColumn("source_size", step["source_size"])
        .withColumn("target", step["target"])
        .withColumn("repeats", step["passes"] + F.when(F.col(draw) <= step["extra"], 1).otherwise(0))
        .withColumn("taken", F.col("repeats") * F.col("size"))
        .drop(block, draw, name, f"{name}_size", f"{block}_", f"{name}_plan")
    )
