"""Both vector searches against brute force, with ties, repeated ids and unusable vectors."""

from __future__ import annotations

import numpy as np
import pytest

from pricelens.llm.exact_topk import exact_topk
from pricelens.llm.neighbours import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, label int"


@pytest.fixture(scope="module")
def vectors():
    draw = np.random.default_rng(1)
    rows = [(i, draw.normal(size=8).astype("float32").tolist(), 0) for i in range(400)]
    rows += [(i, rows[3][1], 1) for i in range(400, 460)]  # ties
    rows += [rows[5], (460, None, 0), (461, [float("nan")] * 8, 0), (462, [None] * 8, 0), (463, [float("inf")] * 8, 0), (464, [0.0] * 8, 0)]
    return rows


@pytest.mark.parametrize("search, levels", [(exact_topk, True), (nearest_neighbours, False)])
def test_search_equals_brute_force(spark, vectors, search, levels):
    table = spark.createDataFrame(vectors, SCHEMA).repartition(4)
    got: dict = {}
    for r in search(table, table.where("vec_id % 20 = 0"), 7).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    usable = {i: np.array(v, float) for i, v, _ in vectors if v and None not in v and np.isfinite(v).all() and (levels or any(v))}
    usable = {i: np.floor(64 * v) if levels else v for i, v in usable.items()}
    assert set(got) == {i for i in usable if i % 20 == 0}
    for query, found in got.items():
        scores = sorted((-(usable[query] * v).sum(), i) for i, v in usable.items() if i != query)[:7]
        assert [f[:2] for f in found] == [(n, i) for n, (_, i) in enumerate(scores, 1)]
        assert [f[2] for f in found] == pytest.approx([-s for s, _ in scores])


@pytest.mark.parametrize("search", [exact_topk, nearest_neighbours])
def test_few_or_no_candidates(spark, search):
    table = spark.createDataFrame([(0, [1.0, 2.0], 0), (1, [1.0], 0), (None, [1.0, 1.0], 0)], SCHEMA)
    assert [tuple(r)[:3] for r in search(table, table.where("vec_id = 0"), 5).collect()] == [(0, 1, 1)]
    assert search(table.limit(0), table.limit(0), 5).count() == 0


@pytest.mark.parametrize("search", [exact_topk, nearest_neighbours])
def test_vectors_without_components(spark, search):
    table = spark.createDataFrame([(i, [], 0) for i in range(3)], SCHEMA)
    assert {tuple(r)[:3] for r in search(table, table.where("vec_id = 0"), 5).collect()} in ({(0, 1, 1), (0, 2, 2)}, set())


@pytest.mark.parametrize("search", [exact_topk, nearest_neighbours])
def test_copies_of_queries_are_not_broadcast(spark, vectors, search):
    table = spark.createDataFrame(vectors, SCHEMA)
    found = search(table, table.where("vec_id % 20 = 0"), 7)
    found.collect()
    assert "BroadcastHashJoin" not in found._jdf.queryExecution().executedPlan().toString()
