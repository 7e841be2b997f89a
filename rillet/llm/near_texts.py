"""Near-duplicate texts by MinHash with tensored banding.

Two small collections of partial keys are computed per text, and every pair
of a left and a right partial key forms the key of one hash table: with m of
each, 2 m partial keys serve m * m tables.  Texts that share a table key are
compared on their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.arrow import arrow_schema, as_batch
from rillet.llm.frames import cut, fresh, python_ready, written
from rillet.llm.linking import connected, hold_together, join_dealt, runs
from rillet.llm.words import mix, shingle_sets

#: Partial keys in each of the two collections.
PARTIAL_KEYS = 10
#: Chance at most that a pair of exactly the least similarity shares no table.
MISSED = 0.002
BLOCK_TEXTS = 500
BLOCK_SHINGLES = 400_000
#: Cells of the shingle matrix that are held at once.
CELLS = 2_000_000


def hashes_per_key(similarity: float) -> int:
    """The most minhashes in a partial key with which at most ``MISSED`` pairs are lost."""
    kept = [r for r in range(1, 9) if (1 - (1 - similarity**r) ** PARTIAL_KEYS) ** 2 >= 1 - MISSED]
    return max(kept, default=1)


def partial_keys(shingles: np.ndarray, offsets: np.ndarray, hashes: int) -> np.ndarray:
    """All partial keys (left ones, then right ones) of each shingle set; none may be empty."""
    random = np.random.default_rng(5)
    keys = np.zeros((len(offsets) - 1, 2 * PARTIAL_KEYS), dtype=np.uint64)
    for k in range(2 * PARTIAL_KEYS):
        for factor in random.integers(1, 1 << 63, hashes, dtype=np.uint64) | np.uint64(1):
            least = np.minimum.reduceat(shingles * factor, offsets[:-1])
            keys[:, k] = mix(keys[:, k] ^ least)
    return keys


def sketches(column: pa.Array, hashes: int) -> pa.Array:
    """Set size, a 128-bit fingerprint of the set, and partial keys of each text."""
    sizes, prints, keys = np.zeros(len(column), np.int64), np.zeros((len(column), 2), np.uint64), []
    for first, last, shingles, offsets in shingle_sets(column):
        sizes[first:last] = np.diff(offsets)
        some = np.flatnonzero(sizes[first:last])
        found = np.zeros((last - first, 2 * PARTIAL_KEYS), np.uint64)
        if len(some):
            starts = offsets[:-1][some]
            found[some] = partial_keys(shingles, np.append(starts, len(shingles)), hashes)
            prints[first + some, 0] = np.add.reduceat(mix(shingles + np.uint64(1)), starts)
            prints[first + some, 1] = np.add.reduceat(mix(shingles ^ np.uint64(0x5555)), starts)
        keys.append(found.view(np.int64))
    flat = np.concatenate(keys).ravel() if keys else np.zeros(0, np.int64)
    lists = pa.ListArray.from_arrays(np.arange(0, len(flat) + 1, 2 * PARTIAL_KEYS, dtype=np.int32), flat)
    values = [pa.array(sizes), *(pa.array(prints[:, i].view(np.int64)) for i in (0, 1)), lists]
    return pa.StructArray.from_arrays(values, ["n_shingles", "x", "y", "keys"])


def common_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of every two sets."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, code, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = often > 1
    number = np.cumsum(shared) - 1
    use = shared[code]
    owner, code = owner[use], number[code[use]]
    order = np.argsort(code, kind="stable")
    owner, code = owner[order], code[order]
    total = np.zeros((len(sets), len(sets)))
    width = max(1, CELLS // len(sets))
    for start in range(0, int(shared.sum()), width):
        a, b = np.searchsorted(code, [start, start + width])
        held = np.zeros((len(sets), min(width, int(shared.sum()) - start)), dtype=np.float32)
        held[owner[a:b], code[a:b] - start] = 1
        total += held @ held.T
    return total


def near_duplicate_texts(
    docs: DataFrame, percent: int = 80, text: str = "text", key: str = "doc_id"
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` and ``kept`` to each document.

    Two documents are linked where the Jaccard similarity of their sets of
    five-word shingles is ``percent`` or more, confirmed on the full sets.
    ``component_id`` is the smallest key that a document is connected with,
    its own included, and ``kept`` marks that document.  A text of fewer than
    five words is one shingle; a null text and one without words have no
    shingles and are linked with nothing.  Keys are longs; a row without one
    is kept and has no component.  Repeated rows share their results, rows
    of one key with different texts the smallest component among them.
    Columns of the three names are replaced.  Copies of a text are compared
    once, and no task holds more of a large group than a block.
    """
    spark = docs.sparkSession
    python_ready(spark)
    hashes, sketch = hashes_per_key(percent / 100), fresh("sketch")

    @F.arrow_udf("struct<n_shingles: bigint, x: bigint, y: bigint, keys: array<bigint>>")
    def sketched(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield sketches(column, hashes)

    @F.arrow_udf("array<bigint>")
    def shingled(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            parts = [pa.ListArray.from_arrays(o.astype(np.int32), s.view(np.int64)) for _, _, s, o in shingle_sets(column)]
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int64()))

    plain = docs.where(F.col(key).isNotNull()).select(F.col(key).alias("member"), F.col(text).alias("text"))
    sets = written(plain.select("member", sketched("text").alias(sketch)).select("member", f"{sketch}.*"), "sketches")

    # One member stands for all texts with the same shingles.
    filled = sets.where("n_shingles > 0")
    standing = filled.groupBy("x", "y").agg(
        F.min("member").alias("member"), F.first("n_shingles").alias("weight"), F.first("keys").alias("keys")
    )
    # Only partial keys that two members share can be part of a shared table key.
    partial = standing.select("member", "weight", F.posexplode("keys").alias("place", "key"))
    shared = partial.groupBy("key").count().where("count > 1").select("key")
    matched = cut(
        join_dealt(partial, shared, ["key"])
        .groupBy("member", "weight").agg(F.collect_list(F.struct("place", "key")).alias("keys"))
    )
    left = F.filter("keys", lambda k: k["place"] < PARTIAL_KEYS)
    right = F.filter("keys", lambda k: k["place"] >= PARTIAL_KEYS)
    tables = F.flatten(F.transform(left, lambda a: F.transform(right, lambda b: F.xxhash64(a, b))))
    entries = matched.select("member", "weight", F.explode(tables).alias("bucket"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in runs(batches):
            members, side = block.column(1).to_numpy(), block.column(2).to_numpy()
            found = [s[a:b] for _, _, s, o in shingle_sets(block.column(4)) for a, b in zip(o, o[1:])]
            sizes, common = np.array([len(s) for s in found]), common_shingles(found)
            linked = 100 * common >= percent * (sizes[:, None] + sizes - common)
            if block.column(3)[0].as_py():
                linked &= side[:, None] != side
            if links := hold_together(linked, members):
                yield as_batch(links, pairs)

    pairs = arrow_schema("a long, b long")

    compared: list[DataFrame] = []

    def compare(blocks: DataFrame) -> DataFrame:
        if not compared:
            # Most texts are compared with none; later blocks only hold members of the first ones.
            compared.append(written(plain.join(blocks.select("member").distinct(), "member"), "compared_texts"))
        rows = blocks.join(compared[0], "member").select("block", "member", "side", "crossed", "text")
        return rows.repartition("block").sortWithinPartitions("block").mapInArrow(link, "a long, b long")

    def by_rare_shingles(members: DataFrame) -> DataFrame:
        """Similar texts share one of each one's rarest shingles: as many as it may lack of the other's, and one more."""
        each = members.join(compared[0], "member").select("member", F.explode(shingled("text")).alias("bucket"))
        often = each.groupBy("bucket").agg(F.count("*").alias("often"))
        ordered = F.array_sort(F.collect_list(F.struct("often", "bucket")))
        sets = join_dealt(each, often, ["bucket"]).groupBy("member").agg(ordered.alias("shingles"))
        size = F.size("shingles")
        rare = F.slice("shingles", F.lit(1), size - F.ceil(size * percent / 100).cast("int") + 1)
        kept = sets.select("member", size.cast("long").alias("weight"), F.explode(rare).alias("rare")).where("rare.often > 1")
        return kept.select("member", "weight", F.col("rare.bucket").alias("bucket"))

    found = connected(entries, compare, BLOCK_TEXTS, BLOCK_SHINGLES, by_rare_shingles)

    classes = filled.groupBy("x", "y").agg(F.min("member").alias("first"))
    groups = classes.join(found, F.col("first") == F.col("node"), "left").select(
        "x", "y", F.coalesce("component", "first").alias("component")
    )
    labels = (
        join_dealt(sets.select("member", "n_shingles", "x", "y"), groups, ["x", "y"], "left")
        .groupBy("member")
        .agg(F.max("n_shingles").alias("n_shingles"), F.min(F.coalesce("component", "member")).alias("component_id"))
    )
    return (
        docs.drop("n_shingles", "component_id", "kept")
        .join(labels.withColumnRenamed("member", sketch), F.col(key) == F.col(sketch), "left")
        .drop(sketch)
        .withColumn("kept", F.coalesce(F.col(key) == F.col("component_id"), F.lit(True)))
    )
