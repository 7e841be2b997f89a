"""Exact top-k by inner product with a Voronoi join.

Queries are grouped by their nearest pivot.  From a group's pivot and radius
follow bounds on the score that any of its queries can reach with a
candidate.  The best lower bounds give every group a score that its queries
are sure to reach k times; only candidates whose upper bound comes up to it
are copied to the group, where blocks of queries meet blocks of candidates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.llm.arrow import arrow_schema, as_batch
from rillet.llm.frames import cut, fresh, python_ready
from rillet.llm.linking import runs
from rillet.llm.vectors import as_matrix, widest

QUERIES_PER_GROUP = 2000
FEWEST_PIVOTS = 8
BLOCK_CANDIDATES = 8000


def nearest_pivots(x: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's nearest pivot and the distance to it."""
    apart = (x * x).sum(axis=1)[:, None] - 2 * (x @ pivots.T) + (pivots * pivots).sum(axis=1)
    best = apart.argmin(axis=1)
    return best, np.sqrt(((x - pivots[best]) ** 2).sum(axis=1))


def score_bounds(x: np.ndarray, pivots: np.ndarray, radii: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest inner product of each row with any point of each group.

    A query q of a group is its pivot p plus at most the radius r, so
    q.x lies within r * |x| of p.x.  A little slack covers rounding.
    """
    middle = x @ pivots.T
    reach = np.sqrt((x * x).sum(axis=1))[:, None] * radii * (1 + 1e-9) + 1e-6
    return middle - reach, middle + reach


def best_of_block(queries: np.ndarray, candidates: np.ndarray, q_keys: np.ndarray, c_keys: np.ndarray, k: int):
    """The ``k`` best candidates of each query, ties to smaller keys: (query rows,
    candidate rows, scores).  Candidates stand in order of their keys."""
    scores = queries @ candidates.T
    scores[q_keys[:, None] == c_keys] = -np.inf
    least = np.full(len(queries), -np.inf)
    if len(c_keys) > k:
        least = np.partition(scores, len(c_keys) - k, axis=1)[:, len(c_keys) - k]
    rows, columns = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
    found = scores[rows, columns]
    order = np.lexsort((columns, -found, rows))
    rows, columns, found = rows[order], columns[order], found[order]
    place = np.arange(len(rows)) - np.searchsorted(rows, rows)
    return rows[place < k], columns[place < k], found[place < k]


def top_inner_products(
    vectors: DataFrame, is_query: Column, k: int = 20, vector: str = "embedding", key: str = "vec_id"
) -> DataFrame:
    """The ``k`` other vectors with the greatest inner product for each query.

    Queries are the rows where ``is_query`` holds; candidates are all rows.
    Returns ``query_id``, ``rank`` (from 1), the candidate's key under its own
    name, and ``score`` (double); equal scores rank by smaller key.  With fewer than
    ``k`` candidates a query gets them all.  Components must be finite
    numbers, and scores below 2**53 of whole-numbered vectors are exact.
    Rows with a null key or vector take no part, repeated keys count once,
    and shorter vectors count as padded with zeros.
    """
    spark = vectors.sparkSession
    python_ready(spark)
    groups_of, place = fresh("groups"), fresh("place")
    rows = cut(
        vectors.where(F.col(key).isNotNull() & F.col(vector).isNotNull())
        .select(
            F.col(key).alias("member"), F.col(vector).cast("array<double>").alias("vector"),
            F.coalesce(is_query, F.lit(False)).alias("asks"),
        )
        .dropDuplicates(["member"])
    )
    width, queries = widest(rows, "vector"), rows.where("asks")
    n_rows, n_queries = rows.count(), queries.count()
    wanted = max(FEWEST_PIVOTS, -(-n_queries // QUERIES_PER_GROUP))
    sample = queries.orderBy(F.xxhash64("member"), "member").limit(wanted).select("vector").toArrow()
    pivots = as_matrix(sample["vector"].combine_chunks(), width) if n_queries else np.zeros((1, width))

    @F.arrow_udf("struct<pivot: int, apart: double>")
    def placed(column: pa.Array) -> pa.Array:
        best, apart = nearest_pivots(as_matrix(column, width), pivots)
        return pa.StructArray.from_arrays([pa.array(best.astype(np.int32)), pa.array(apart)], ["pivot", "apart"])

    asked = queries.withColumn(place, placed("vector")).select("member", "vector", f"{place}.*")
    # One row per pivot.
    summary = asked.groupBy("pivot").agg(F.count("*"), F.max("apart")).collect()
    radii, parts = np.zeros(len(pivots)), np.zeros(len(pivots), dtype=np.int64)
    for pivot, count, apart in summary:
        radii[pivot], parts[pivot] = apart, -(-count // QUERIES_PER_GROUP)
    step = max(1, 2_000_000 // len(pivots))

    def surest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.zeros((0, len(pivots)))
        for batch in batches:
            x = as_matrix(batch.column(0), width)
            for start in range(0, len(x), step):
                best = np.vstack([best, score_bounds(x[start : start + step], pivots, radii)[0]])
                # One more than k, as a query may be among its own candidates.
                best = -np.sort(-best, axis=0)[: k + 1]
        yield as_batch([(g, float(low)) for g in range(len(pivots)) for low in best[:, g]], lows)

    lows = arrow_schema("pivot int, low double")
    ranked = rows.select("vector").mapInArrow(surest, "pivot int, low double").withColumn(
        "nth", F.row_number().over(Window.partitionBy("pivot").orderBy(F.desc("low")))
    )
    least = np.full(len(pivots), -np.inf)
    for pivot, low in ranked.where(F.col("nth") == k + 1).select("pivot", "low").collect():
        least[pivot] = low

    @F.arrow_udf("array<int>")
    def needed(column: pa.Array) -> pa.Array:
        x, found = as_matrix(column, width), []
        for start in range(0, len(x), step):
            use = (score_bounds(x[start : start + step], pivots, radii)[1] >= least) & (parts > 0)
            found += [np.flatnonzero(row).astype(np.int32) for row in use]
        return pa.array(found, pa.list_(pa.int32()))

    # A block is a part of a group's queries and a part of the candidates.
    cuts = F.lit(1 + n_rows // BLOCK_CANDIDATES)
    part_count = F.element_at(F.lit(parts.tolist()), F.col("pivot") + 1)
    candidates = (
        rows.withColumn(groups_of, needed("vector"))
        .select("member", "vector", F.explode(groups_of).alias("pivot"))
        .withColumn("c", F.pmod(F.xxhash64("member"), cuts))
        .withColumn("q", F.explode(F.sequence(F.lit(0).cast("long"), part_count - 1)))
        .withColumn("asks", F.lit(False))
    )
    asking = (
        asked.withColumn("q", F.pmod(F.xxhash64("member"), part_count))
        .withColumn("c", F.explode(F.sequence(F.lit(0).cast("long"), cuts.cast("long") - 1)))
        .withColumn("asks", F.lit(True))
    )
    columns = [F.xxhash64("pivot", "q", "c").alias("block"), "member", "asks", "vector"]

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in runs(batches):
            x, keys = as_matrix(block.column(3), width), block.column(1).to_numpy()
            asks = block.column(2).to_numpy(zero_copy_only=False)
            asking, given = np.flatnonzero(asks), np.flatnonzero(~asks)
            if len(asking) and len(given):
                given = given[np.argsort(keys[given])]
                a, b, scores = best_of_block(x[asking], x[given], keys[asking], keys[given], k)
                yield pa.record_batch([keys[asking][a], keys[given][b], scores], schema=best)

    best = arrow_schema("query_id long, member long, score double")
    found = (
        candidates.select(*columns).union(asking.select(*columns))
        .repartition("block").sortWithinPartitions("block")
        .mapInArrow(solve, "query_id long, member long, score double")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "member")
    return (
        found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        .select("query_id", "rank", F.col("member").alias(key), "score")
    )
