"""Neighbour search against comparing everything with everything.

All vectors here are made up for the tests.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from shelfwise.llm import neighbours
from shelfwise.llm.tables import stored

SCHEMA = "vec_id bigint, embedding array<float>, part string, ids string"


def brute_force(rows: dict[int, np.ndarray], query: int, k: int) -> list[tuple[float, int]]:
    return sorted((float(np.sqrt(((v - rows[query]) ** 2).sum())), i) for i, v in rows.items() if i != query)[:k]


def search(spark, rows, queries, k) -> dict[int, list[tuple[float, int]]]:
    table = stored(spark.createDataFrame(rows, SCHEMA).repartition(4), "vectors")
    index = neighbours.build_index(table, k)
    found = defaultdict(list)
    for r in sorted(neighbours.nearest(index, table.where(table.vec_id.isin(queries)), k).collect()):
        assert r["rank"] == len(found[r.query_id]) + 1
        found[r.query_id].append((r.score, r.vec_id))
    return found


def test_most_neighbours_are_found_in_few_parts(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(40, 24))
    vectors = (centres[rng.integers(0, 40, 6000)] + 0.2 * rng.normal(size=(6000, 24))).astype(np.float32)
    queries = list(range(0, 6000, 60))
    found = search(spark, [(i, v.tolist(), "p", "i") for i, v in enumerate(vectors)], queries, 10)
    exact = {q: brute_force(dict(enumerate(vectors.astype(float))), q, 10) for q in queries}
    assert sum(len(set(found[q]) & set(exact[q])) for q in queries) >= 0.9 * 10 * len(queries)
    router = neighbours.fit_router(vectors, 24)
    assert router.probes <= 6


def test_parts_are_balanced_and_keep_neighbours_together():
    rng = np.random.default_rng(6)
    vectors = np.repeat(rng.normal(size=(10, 8)), 60, axis=0) + 0.05 * rng.normal(size=(600, 8))
    near = neighbours._near(vectors, 10)
    part = neighbours.partition_graph(vectors, near, 10)
    assert np.bincount(part, minlength=10).max() <= 66
    assert (part[near] == part[:, None]).mean() > 0.8


@pytest.mark.parametrize("block", [7, 10_000])
def test_odd_rows(spark, monkeypatch, block):
    """With every part searched the result is exact, however blocks are cut."""
    monkeypatch.setattr(neighbours, "VECTORS_PER_BLOCK", block)
    monkeypatch.setattr(neighbours, "QUERIES_PER_BLOCK", block)
    monkeypatch.setattr(neighbours, "FOUND", 1.0)
    rng = np.random.default_rng(7)
    usable = {i: rng.integers(-2, 3, 3).astype(float) + [0, 0, 9] for i in range(600)}
    usable |= dict.fromkeys(range(600, 900), np.array([1.0, 1.0, 1.0]))
    bad = [(1000, None), (1001, [0.0, 0.0, 0.0]), (1002, [1.0, None, 2.0]), (1003, [float("nan"), 1.0, 1.0]),
           (1004, [float("inf"), 1.0, 1.0]), (1005, [1.0, 1.0]), (1006, []), (None, [1.0, 1.0, 1.0])]
    rows = [(i, v.tolist(), "p", "i") for i, v in usable.items()] + [(i, v, "p", "i") for i, v in bad]
    queries = [0, 5, 300, 600, 601, 611, 899, 1000, 1001, 1003, 1005]
    found = search(spark, rows, queries, 10)
    assert found == {q: brute_force(usable, q, 10) for q in queries if q in usable}


def test_few_or_no_vectors(spark):
    rows = [(i, [float(i), 1.0], "p", "i") for i in range(3)]
    assert {q: [i for _, i in near] for q, near in search(spark, rows, [0, 1, 2], 10).items()} == {
        0: [1, 2], 1: [0, 2], 2: [1, 0]}
    assert search(spark, rows[:1], [0], 10) == {}
    assert neighbours.build_index(spark.createDataFrame([(1, None, "p", "i")], SCHEMA), 10) is None
