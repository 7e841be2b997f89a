"""Members of large buckets are connected without comparing all pairs."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from rillet.llm import linking
from rillet.llm.linking import components, connected


def by_distance(least, seen):
    """Links members whose numbers are at most ``least`` apart; ``seen`` gathers how many rows it was given."""
    def compare(blocks):
        blocks = blocks.cache()
        seen.append(blocks.count())
        a, b = (blocks.select("block", "crossed", F.col("member").alias(m), F.col("side").alias(f"{m}_side")) for m in "ab")
        met = a.join(b, ["block", "crossed"]).where((F.col("a_side") != F.col("b_side")) | ~F.col("crossed"))
        return met.where((F.col("a") < F.col("b")) & (F.col("b") - F.col("a") <= least)).select("a", "b")
    return compare


def components_by_hand(buckets, least):
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for members in buckets:
        for x in members:
            for y in members:
                if x < y <= x + least:
                    a, b = sorted((find(x), find(y)))
                    root[b] = a
    return {x: find(x) for x in root}


@pytest.mark.parametrize("least", [1, 3, 40])
def test_no_link_of_a_large_bucket_is_lost(spark, least):
    draw = random.Random(least)
    buckets = [draw.sample(range(2000), n) for n in (2, 3, 30, 200, 1, 15)] + [list(range(5000, 5090))]
    buckets.append(buckets[3])
    rows = [(b, m, draw.randint(1, 9)) for b, members in enumerate(buckets) for m in members]
    entries = spark.createDataFrame(rows, "bucket long, member long, weight long")
    found = {r.node: r.component for r in connected(entries, by_distance(least, []), 10, 60).collect()}
    assert found == components_by_hand(buckets, least)


def test_work_grows_with_a_group_and_not_with_its_square(spark):
    given = []
    for size in (300, 600):
        rows = [(b, m, 1) for b in range(3) for m in range(size) if (m + b) % 3]
        rows += [(9, m, 1) for m in range(size + 12)]
        seen = []
        found = connected(spark.createDataFrame(rows, "bucket long, member long, weight long"), by_distance(size - 1, seen), 20, 10**6)
        assert {r.component for r in found.collect()} == {0}
        given.append(sum(seen))
    assert given[1] < 2.2 * given[0]


def test_links_that_are_stars_take_no_round(spark, monkeypatch):
    kept = []
    monkeypatch.setattr(linking, "cut", lambda df: kept.append(df) or df.localCheckpoint())
    links = spark.createDataFrame([(5, 1), (1, 9), (7, 3), (9, 1), (4, 4)], "a long, b long")
    assert {r.node: r.component for r in components(links).collect()} == {1: 1, 5: 1, 9: 1, 3: 3, 7: 3}
    assert len(kept) == 1
    chain = spark.createDataFrame([(n, n + 1) for n in range(1, 9)], "a long, b long")
    assert {r.node: r.component for r in components(chain).collect()} == dict.fromkeys(range(1, 10), 1)
