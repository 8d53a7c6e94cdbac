"""Sets that share most members, against a comparison of every pair."""

from __future__ import annotations

import random

import pytest

from shelfwise.operators import overlap


@pytest.mark.parametrize("sets_per_block", [7, 1000])
def test_closest_sets_equal_a_plain_comparison(spark, monkeypatch, sets_per_block):
    monkeypatch.setattr(overlap, "COLUMNS", 5)
    rng = random.Random(4)
    sets = {i * 3 - 20: set(rng.sample(range(-9, 30), rng.randrange(0, 25))) for i in range(50)}
    sets[1000] = set(range(2000, 2003))
    frame = spark.createDataFrame([(i, sorted(s)) for i, s in sets.items()], "id bigint, members array<bigint>")
    found = {tuple(r) for r in overlap.closest_sets(frame, 4, 3, sets_per_block).collect()}
    want = set()
    for i, one in sets.items():
        near = sorted((-len(one & two), j) for j, two in sets.items() if j != i and len(one & two) >= 3)
        want |= {(i, j, -n) for n, j in near[:4]}
    assert found == want


def test_no_sets_have_no_neighbours(spark):
    assert overlap.closest_sets(spark.createDataFrame([], "id bigint, members array<bigint>"), 3, 1).count() == 0
