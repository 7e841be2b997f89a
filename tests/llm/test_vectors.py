"""Embedding operators against brute force."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from rillet.llm.lattice import STEPS, nearest_points
from rillet.llm.linking import components
from rillet.llm.near_vectors import near_duplicate_vectors
from rillet.llm.queries import nearest_embeddings
from rillet.llm.top_k import top_inner_products

SCHEMA = "vec_id long, embedding array<float>, label int, member string, x int"


def vector_rows(seed=3, near=70):
    """Random unit vectors, families near the threshold, copies, and unusable ones."""
    random = np.random.default_rng(seed)
    rows = list(random.normal(size=(120, 24)))
    centre = random.normal(size=24)
    rows += [centre + random.normal(size=24) * 0.33 * (i % 5) / 4 for i in range(near)]
    rows += [rows[3]] * 5 + [2 * rows[4]]
    values = [[float(np.float32(x)) for x in row] for row in rows]
    values += [None, [], [0.0] * 24, [math.nan] * 24, [math.inf] + [1.0] * 23, [None] + [1.0] * 23, [1.0, 2.0]]
    return values


def frame(spark, values):
    rows = [(i, v, i % 3, "m", 1) for i, v in enumerate(values)]
    return spark.createDataFrame([*rows, rows[3], (None, values[0], 1, "m", 1)], SCHEMA)


def test_lattice_points_are_nearest():
    assert len({tuple(s) for s in STEPS}) == 240 and (np.abs((STEPS**2).sum(axis=1) - 2) < 1e-9).all()
    x = np.random.default_rng(0).normal(size=(500, 8)) * 3
    near = nearest_points(x)
    apart = ((x - near) ** 2).sum(axis=1)
    for step in STEPS:
        assert (((x - near - step) ** 2).sum(axis=1) >= apart - 1e-9).all()


def test_components(spark):
    random = np.random.default_rng(2)
    links = [(int(a), int(b)) for a, b in random.integers(0, 400, (250, 2))]
    links += [(1000 + i, 1001 + i) for i in range(60)] + [(5000, 4000 - i) for i in range(50)] + [(7, 7)]
    least = {x: x for link in links for x in link}
    for _ in range(len(least)):
        before = dict(least)
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
        if before == least:
            break
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    linked = {x for a, b in links if a != b for x in (a, b)}
    assert found == {x: least[x] for x in linked}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_vectors_by_hand(spark, monkeypatch):
    monkeypatch.setattr("rillet.llm.near_vectors.BLOCK_VECTORS", 25)
    values = vector_rows()
    found = {r.vec_id: r for r in near_duplicate_vectors(frame(spark, values)).collect()}
    good = [i for i, v in enumerate(values) if v and all(x is not None and math.isfinite(x) for x in v) and any(v)]
    x = np.array([values[i] + [0.0] * (24 - len(values[i])) for i in good])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = x @ x.T >= 0.9
    least = np.array(good)
    for _ in good:
        least = np.where(linked, least, 10**9).min(axis=1)
    for i, v in enumerate(good):
        assert (found[v].n_links, found[v].component_id) == (linked[i].sum() - 1, least[i])
    for i in set(range(len(values))) - set(good):
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True)
    assert found[None].component_id is None and found[None].kept
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("per_group", [5, 2000])
def test_top_products_by_hand(spark, monkeypatch, per_group):
    monkeypatch.setattr("rillet.llm.top_k.QUERIES_PER_GROUP", per_group)
    monkeypatch.setattr("rillet.llm.top_k.BLOCK_CANDIDATES", 40)
    values = [v for v in vector_rows() if v is None or all(x is not None and math.isfinite(x) for x in v)]
    whole = [v and [float(math.floor(4 * x)) for x in v] for v in values]
    rows = top_inner_products(frame(spark, whole), F.col("vec_id") % 4 == 0, k=9).collect()
    found = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r["rank"])):
        found.setdefault(r.query_id, []).append((r.score, r.vec_id))
    for q in (i for i, v in enumerate(whole) if v is not None and i % 4 == 0):
        scores = [(sum(a * b for a, b in zip(whole[q], v)), i) for i, v in enumerate(whole) if v is not None and i != q]
        assert found[q] == sorted(scores, key=lambda s: (-s[0], s[1]))[:9]
    few = frame(spark, whole[:4])
    assert top_inner_products(few, F.lit(True), k=9).count() == 12
    assert top_inner_products(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0


def test_nearest_embeddings_of_a_table(spark, small):
    rows = spark.read.parquet(f"{small}/embeddings.parquet").collect()
    x = {r.vec_id: np.floor(64 * np.array(r.embedding, dtype=float)).astype(int) for r in rows}
    found = {}
    for r in nearest_embeddings(spark, small).collect():
        found.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    assert set(found) == {i for i in x if i % 20 == 0}
    for q, best in found.items():
        order = sorted(((-int(x[q] @ v), i) for i, v in x.items() if i != q))[:20]
        assert [best[k] for k in range(1, len(order) + 1)] == [(i, -s) for s, i in order]
