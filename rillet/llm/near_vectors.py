"""Near-duplicate embeddings by E8 lattice hashing.

Unit vectors are projected at random to a few blocks of eight dimensions,
and each block is decoded to its nearest point of the E8 lattice.  The points
together name a cell of a hash table; a vector also visits the neighbouring
cells it lies closest to.  Vectors that meet in a cell of any table are
compared by their cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.arrow import arrow_schema, as_batch
from rillet.llm.frames import cut, fresh, python_ready
from rillet.llm.lattice import shared_cells
from rillet.llm.linking import comparison_blocks, connected, hold_together, join_dealt, runs
from rillet.llm.vectors import as_matrix, usable, widest
from rillet.llm.words import mix

#: With these, a pair at cosine 0.9 meets with a chance of over 0.998, and a
#: random pair with one of about 0.001.
TABLES = 9
BLOCKS = 2
CELL_WIDTH = 2.4
PROBES = 3
BLOCK_VECTORS = 2000


def unit(x: np.ndarray) -> np.ndarray:
    """Rows at length one, also where their components are very large or small."""
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def hash_rows(x: np.ndarray, seed: int) -> np.ndarray:
    factors = np.random.default_rng(seed).integers(1, 1 << 63, x.shape[-1], dtype=np.uint64) | np.uint64(1)
    return mix((mix(x.view(np.uint64) + np.uint64(seed)) * factors).sum(axis=-1, dtype=np.uint64)).view(np.int64)


def cells(x: np.ndarray) -> np.ndarray:
    """The cells that each vector visits, over all tables, as 64-bit keys."""
    random = np.random.default_rng(8)
    keys = []
    for table in range(TABLES):
        projected = x @ random.normal(size=(x.shape[1], 8 * BLOCKS))
        keys.append(hash_rows(shared_cells(projected, CELL_WIDTH, PROBES), table))
    return np.hstack(keys)


def near_duplicate_vectors(
    vectors: DataFrame, least: float = 0.9, vector: str = "embedding", key: str = "vec_id"
) -> DataFrame:
    """Add ``n_links``, ``component_id`` and ``kept`` to each vector.

    Vectors are linked where their cosine, in double precision, is ``least``
    or more.  ``n_links`` counts the other vectors linked with one,
    ``component_id`` is the smallest key it is connected with (its own
    included) and ``kept`` marks that vector.  Vectors that are null, zero or
    hold a null or non-finite component have no links; shorter vectors count
    as padded with zeros.  Keys are longs that name a row each (repeated rows
    count once); a row without a key has no component and is kept.  Columns
    of the three names are replaced.

    Links are found among vectors that share a lattice cell; within a
    component, all links are then counted in blocks.  Equal vectors are
    compared once, for all their copies.
    """
    spark = vectors.sparkSession
    python_ready(spark)
    sketch = fresh("sketch")
    nonzero = F.exists(vector, lambda x: x != 0)
    plain = (
        vectors.where(F.col(key).isNotNull() & usable(vector) & nonzero)
        .select(F.col(key).alias("member"), F.col(vector).cast("array<double>").alias("vector"))
        .dropDuplicates(["member"])
    )
    width = widest(plain, "vector")

    @F.arrow_udf("struct<x: bigint, y: bigint, cells: array<bigint>>")
    def sketched(column: pa.Array) -> pa.Array:
        rows = as_matrix(column, width) + 0.0  # no negative zeros
        keys = cells(unit(rows)) if len(rows) else np.zeros((0, 0), np.int64)
        offsets = np.arange(len(rows) + 1, dtype=np.int32) * keys.shape[1]
        lists = pa.ListArray.from_arrays(offsets, keys.ravel())
        prints = [pa.array(hash_rows(rows, seed)) for seed in (1, 2)]
        return pa.StructArray.from_arrays([*prints, lists], ["x", "y", "cells"])

    found = plain.select("member", "vector", sketched("vector").alias(sketch)).select("member", "vector", f"{sketch}.*")
    copies = cut(found.select("member", "x", "y"))
    # One member stands for all equal vectors.
    standing = cut(
        found.groupBy("x", "y").agg(
            F.min("member").alias("member"), F.count("*").alias("copies"),
            F.first("vector").alias("vector"), F.first("cells").alias("cells"),
        )
    )
    entries = standing.select(
        "member", F.lit(1).cast("long").alias("weight"), F.explode(F.array_distinct("cells")).alias("bucket")
    )

    def near(block: pa.RecordBatch) -> np.ndarray:
        rows, side = unit(as_matrix(block.column(4), width)), block.column(2).to_numpy()
        linked = rows @ rows.T >= least
        if block.column(3)[0].as_py():
            linked &= side[:, None] != side
        return linked

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in runs(batches):
            if links := hold_together(near(block), block.column(1).to_numpy()):
                yield as_batch(links, pairs)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in runs(batches):
            linked = near(block)
            np.fill_diagonal(linked, False)
            numbers = linked @ block.column(5).to_numpy()
            yield pa.record_batch([block.column(1), pa.array(numbers.astype(np.int64))], schema=counts)

    def compare(blocks: DataFrame, work, columns: str) -> DataFrame:
        rows = blocks.join(standing.select("member", "vector", "copies"), "member")
        rows = rows.select("block", "member", "side", "crossed", "vector", "copies")
        return rows.repartition("block").sortWithinPartitions("block").mapInArrow(work, columns)

    pairs, counts = arrow_schema("a long, b long"), arrow_schema("member long, n long")
    groups = cut(connected(entries, lambda blocks: compare(blocks, link, "a long, b long"), BLOCK_VECTORS, BLOCK_VECTORS))
    within = groups.select(
        F.col("node").alias("member"), F.lit(1).cast("long").alias("weight"), F.col("component").alias("bucket")
    )
    others = compare(comparison_blocks(within, BLOCK_VECTORS, BLOCK_VECTORS), count, "member long, n long")
    others = others.groupBy("member").agg(F.sum("n").alias("others"))

    classes = (
        standing.select("x", "y", "member", "copies")
        .join(others, "member", "left")
        .join(groups, F.col("member") == F.col("node"), "left")
        .select(
            "x", "y", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "member").alias("component_id"),
        )
    )
    labels = join_dealt(copies, classes, ["x", "y"]).select("member", "n_links", "component_id")
    return (
        vectors.drop("n_links", "component_id", "kept")
        .join(labels.withColumnRenamed("member", sketch), F.col(key) == F.col(sketch), "left")
        .drop(sketch)
        .withColumn("n_links", F.coalesce("n_links", F.lit(0)))
        .withColumn("component_id", F.coalesce("component_id", key))
        .withColumn("kept", F.coalesce(F.col(key) == F.col("component_id"), F.lit(True)))
    )
