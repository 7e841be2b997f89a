"""Shared parts of the near-duplicate operators: who is compared, and who hangs together.

Members that share a bucket are compared inside a task, in blocks of bounded
size, and a task returns a few links that hold its linked members together
instead of all pairs.  Connected components of those links give the groups.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.frames import cut, fresh


def join_dealt(many: DataFrame, one: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on long keys with both sides dealt out for this join alone.

    Spark splits the rows of a hot key over tasks only where it shuffles
    both sides for the join.  It would keep the placement of a side that an
    aggregation has left on the same keys, so the join uses their complements.
    """
    names = [fresh(k) for k in keys]
    for name, key in zip(names, keys):
        many, one = many.withColumn(name, F.bitwise_not(key)), one.withColumn(name, F.bitwise_not(key))
    return many.join(one.drop(*keys), names, how).drop(*names)


def comparison_blocks(entries: DataFrame, most_rows: int, most_weight: int) -> DataFrame:
    """Blocks in which all members of a bucket meet each other.

    ``entries`` has ``bucket``, ``member`` and ``weight`` (longs, a member
    once per bucket).  Buckets with one member are left out, and of buckets
    with the same members one is kept.  A bucket beyond ``most_rows`` or
    ``most_weight`` is cut into parts, and every two parts meet in a block.
    Returns ``member``, ``block``, ``side`` (the member's part) and
    ``crossed``: whether only members of different parts are to be compared.
    """
    stats = (
        entries.groupBy("bucket")
        .agg(
            F.count("*").alias("rows"), F.sum("weight").alias("total"),
            F.bit_xor(F.xxhash64("member")).alias("x"), F.bit_xor(F.xxhash64("member", F.lit(1))).alias("y"),
        )
        .where("rows > 1")
        .groupBy("rows", "total", "x", "y").agg(F.min("bucket").alias("bucket"))
        .select(
            "bucket",
            F.greatest(F.ceil(F.col("rows") / most_rows), F.ceil(F.col("total") / most_weight)).alias("parts"),
        )
    )
    dealt = join_dealt(entries.select("member", "bucket", F.col("bucket").alias("home")), stats, ["bucket"])
    dealt = dealt.withColumn("side", F.pmod(F.xxhash64("member", "home"), F.col("parts")))
    met = dealt.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("other"))
    return met.select(
        "member", "side", (F.col("side") != F.col("other")).alias("crossed"),
        F.xxhash64("home", F.least("side", "other"), F.greatest("side", "other")).alias("block"),
    )


def leader_blocks(led: DataFrame, sizes: DataFrame) -> DataFrame:
    """Blocks in which every leader meets all of its members, each of them once.

    ``led`` has ``leader``, ``member`` and ``weight``, a leader among its own
    members, and ``sizes`` the number of ``parts`` that a leader's members are
    dealt to.  Returns what ``comparison_blocks`` does.
    """
    dealt = join_dealt(led, sizes, ["leader"])
    own = F.pmod(F.xxhash64("member", "leader"), F.col("parts"))
    everywhere = F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)
    parts = F.when(F.col("member") == F.col("leader"), everywhere).otherwise(F.array(own))
    met = dealt.select("member", "leader", F.explode(parts).alias("part"))
    return met.select(
        "member", F.lit(0).cast("long").alias("side"), F.lit(False).alias("crossed"),
        F.xxhash64("leader", "part").alias("block"),
    )


def blocks_apart(entries: DataFrame, groups: DataFrame, most_rows: int, most_weight: int) -> DataFrame:
    """Blocks in which members of a bucket meet that no links connect yet.

    ``groups`` has each linked ``node`` and its ``component``.  The largest
    connected set of a bucket meets all others, but not itself; a bucket
    that is all connected is left out.  Returns what ``comparison_blocks`` does.
    """
    known = groups.select(F.col("node").alias("member"), "component")
    entries = join_dealt(entries, known, ["member"], "left").withColumn("group", F.coalesce("component", "member"))
    sets = entries.groupBy("bucket", "group").agg(
        F.count("*").alias("rows"), F.sum("weight").alias("total"), F.bit_xor(F.xxhash64("member")).alias("x")
    )
    largest = F.max(F.struct("rows", "total", "group")).alias("largest")
    buckets = (
        sets.groupBy("bucket")
        .agg(F.count("*").alias("sets"), F.sum("rows").alias("rows"), F.sum("total").alias("total"), F.bit_xor("x").alias("x"), largest)
        .where("sets > 1")
        .groupBy("rows", "total", "x", "largest").agg(F.min("bucket").alias("bucket"))
    )

    def parts(rows, total):
        return F.greatest(F.ceil(rows / most_rows), F.ceil(total / most_weight))

    stats = buckets.select(
        "bucket", F.col("largest.group").alias("main"),
        parts(F.col("rows") - F.col("largest.rows"), F.col("total") - F.col("largest.total")).alias("few"),
        parts(F.col("largest.rows"), F.col("largest.total")).alias("many"),
    )
    dealt = join_dealt(entries.select("member", "group", "bucket", F.col("bucket").alias("home")), stats, ["bucket"])
    draw, apart = F.xxhash64("member", "home"), F.col("group") != F.col("main")
    side = F.when(apart, F.pmod(draw, F.col("few"))).otherwise(F.col("few") + F.pmod(draw, F.col("many")))
    others = F.sequence(F.lit(0).cast("long"), F.col("few") + F.when(apart, F.col("many")).otherwise(0) - 1)
    met = dealt.select("member", "home", side.alias("side"), F.explode(others).alias("other"))
    return met.select(
        "member", "side", (F.col("side") != F.col("other")).alias("crossed"),
        F.xxhash64("home", F.least("side", "other"), F.greatest("side", "other")).alias("block"),
    )


def connected(
    entries: DataFrame,
    compare: Callable[[DataFrame], DataFrame],
    most_rows: int,
    most_weight: int,
    split: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Components (as of ``components``) of all links between members of a bucket.

    ``entries`` are those of ``comparison_blocks``; ``compare`` turns blocks
    into links ``a``, ``b`` that hold together whatever is linked in a block.

    Each bucket has a leader, and a leader meets the members of all its
    buckets together, in parts of bounded size.  That settles every bucket
    whose leader has one part.  Of larger ones, only members that are not
    connected by then still have to meet.  So the work grows with the size of
    a group of copies, not with its square.

    A large bucket may still hold many members that are not linked at all.
    ``split`` deals the distinct ``member`` rows of such buckets to finer ones
    (as ``entries``) of which every linked pair still shares one; only members
    that share such a bucket then meet.
    """
    first = F.min(F.struct(F.xxhash64("member"), "member"))["member"]
    buckets = entries.groupBy("bucket").agg(F.count("*").alias("rows"), first.alias("leader")).where("rows > 1")
    placed = cut(join_dealt(entries, buckets.select("bucket", "leader"), ["bucket"]))
    led = placed.select("leader", "member", "weight").distinct()
    sizes = cut(
        led.groupBy("leader").agg(
            F.greatest(F.ceil(F.count("*") / most_rows), F.ceil(F.sum("weight") / most_weight)).alias("parts")
        )
    )
    groups = cut(components(compare(leader_blocks(led, sizes))))
    wide = sizes.where("parts > 1").select("leader")
    if wide.isEmpty():
        return groups
    unsettled = join_dealt(placed, wide, ["leader"]).select("bucket", "member", "weight")
    known = groups.select(F.col("node").alias("member"), "component")
    group = F.coalesce("component", "member")
    apart = (
        join_dealt(unsettled, known, ["member"], "left").groupBy("bucket")
        .agg(F.count("*").alias("rows"), F.sum("weight").alias("total"), (F.min(group) != F.max(group)).alias("apart"))
        .where("apart").select("bucket", ((F.col("rows") > most_rows) | (F.col("total") > most_weight)).alias("large"))
    )
    unsettled = cut(join_dealt(unsettled, apart, ["bucket"]))
    if split:
        large = unsettled.where("large").select("member").distinct()
        unsettled = unsettled.where("not large").drop("large").unionByName(split(large))
    rest = cut(blocks_apart(unsettled, groups, most_rows, most_weight))
    if rest.isEmpty():
        return groups
    return components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(compare(rest)))


def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by their first column, one batch for each of its values."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column(0).to_numpy()
        bounds = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for start, end in zip(bounds, bounds[1:]):
            if start < end:
                if held and held[0].column(0)[0].as_py() != keys[start]:
                    yield pa.concat_batches(held)
                    held = []
                held.append(batch.slice(start, end - start))
    if held:
        yield pa.concat_batches(held)


def hold_together(linked: np.ndarray, members: np.ndarray) -> list[tuple[int, int]]:
    """From a symmetric matrix of links, one link from each member to the smallest
    member that it is connected with (none for that one)."""
    left, links = np.ones(len(members), dtype=bool), []
    for root in np.argsort(members, kind="stable"):
        if not left[root]:
            continue
        left[root] = False
        front = np.array([root])
        while len(front):
            front = np.flatnonzero(linked[front].any(axis=0) & left)
            left[front] = False
            links += [(int(m), int(members[root])) for m in members[front] if m != members[root]]
    return links


def components(links: DataFrame) -> DataFrame:
    """Connected components of links ``a``, ``b`` (longs): ``node`` and the smallest
    node it is connected with, ``component``, for every node with a link.

    Alternates two steps until only stars are left: every node hands its larger
    neighbours to its smallest neighbour, then its smaller ones.  Trees
    collapse to stars within a few rounds, each kept in the shared folder.
    Links that are stars from the start take no round.
    """
    links = cut(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        # In a star, the larger nodes have one link each, and none links two others.
        ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
            links.select("b", F.lit(0), F.lit(1))
        )
        if ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1 AND up > 0").isEmpty():
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct()
            )
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = join_dealt(both.where("b > a"), least, ["a"]).select(F.col("b").alias("a"), F.col("m").alias("b"))
        # A node's link to its own smallest neighbour stays with the node that it came from.
        links = larger.where("a != b").distinct()
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        moved = join_dealt(links, least, ["a"]).where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = cut(moved.union(least).distinct())
