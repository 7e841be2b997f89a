"""Shards of near-equal bytes by largest-differencing (Karmarkar-Karp).

Equal texts form indivisible groups.  Texts are hashed to a bounded number
of atoms, so a group always lies whole in one atom, and the atoms' sizes are
all that the planner sees: its work is the same for any number of documents.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.frames import fresh, numbered

ATOMS_PER_SHARD = 1024


def differencing(sizes: list[int], parts: int) -> list[int]:
    """The part of each size, found by largest differencing.

    Every size starts as a partial partition with one filled part.  The two
    partial partitions of largest spread are combined again and again, the
    fullest part of one with the emptiest of the other, until one is left.
    """
    if not sizes:
        return []
    heap = []
    for i, size in enumerate(sizes):
        filled = [(0, None)] * (parts - 1) + [(size, i)]
        heap.append((-size, i, filled))
    heapq.heapify(heap)
    turn = len(sizes)
    while len(heap) > 1:
        _, _, a = heapq.heappop(heap)
        _, _, b = heapq.heappop(heap)
        both = sorted(
            ((x + y, (m, n)) for (x, m), (y, n) in zip(a, reversed(b), strict=True)),
            key=lambda part: part[0],
        )
        least = both[0][0]
        heapq.heappush(heap, (least - both[-1][0], turn, [(x - least, m) for x, m in both]))
        turn += 1
    part_of = [0] * len(sizes)
    for part, (_, members) in enumerate(heap[0][2]):
        stack = [members]
        while stack:
            node = stack.pop()
            if isinstance(node, tuple):
                stack.extend(node)
            elif node is not None:
                part_of[node] = part
    return part_of


def shard_documents(
    docs: DataFrame,
    shards: int = 16,
    text: str = "text",
    order: tuple[str, ...] = ("doc_id",),
    atoms_per_shard: int = ATOMS_PER_SHARD,
) -> DataFrame:
    """Add ``size`` (UTF-8 bytes plus one), ``shard`` and ``slot`` to each document.

    Shards get near-equal sums of ``size``; documents with equal texts share
    a shard, and a null text counts as an empty one.  ``slot`` numbers a
    shard's documents from 0 without gaps, in hash order of ``order``, so a
    shard reads as shuffled.  Repeated rows get a slot each.  Columns named
    ``size``, ``shard`` or ``slot`` are replaced; an empty table stays empty.
    A single group larger than a shard's share makes its shard that large.
    """
    atom = fresh("atom")
    docs = docs.withColumn("size", F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1)
    docs = docs.withColumn(
        atom, F.pmod(F.xxhash64(F.coalesce(F.col(text), F.lit(""))), F.lit(shards * atoms_per_shard))
    )
    # At most shards * atoms_per_shard rows, whatever the number of documents.
    atoms = sorted(docs.groupBy(atom).agg(F.sum("size")).collect())
    plan = docs.sparkSession.createDataFrame(
        list(zip([a for a, _ in atoms], differencing([s for _, s in atoms], shards))),
        f"{atom} long, shard int",
    )
    placed = docs.drop("shard").join(F.broadcast(plan), atom).drop(atom)
    return numbered(placed, "slot", "shard", [F.xxhash64(*order), *map(F.col, order)])
