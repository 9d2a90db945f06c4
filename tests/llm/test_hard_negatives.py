"""Table lookups against plain inner products, and mined rows against a search one by one."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorwatch.llm import hard_negatives


@pytest.mark.parametrize("width, high", [(1, 3), (8, 300), (13, 70_000), (64, 2**24)])
def test_scores_are_inner_products(width, high):
    random = np.random.default_rng(width)
    anchors, candidates = random.integers(-high, high, (7, width)), random.integers(-high, high, (700, width))
    assert (hard_negatives.scores(anchors, candidates) == candidates @ anchors.T).all()
    assert (hard_negatives.scores(anchors, candidates * 0) == 0).all()


def searched(rows: list[tuple], anchors: set[int]) -> set[tuple]:
    whole = [(i, label, [int(np.floor(256 * x)) for x in v]) for i, label, v in rows]
    found = set()
    for a, label, vector in whole:
        if a not in anchors:
            continue
        order = sorted((-sum(x * y for x, y in zip(vector, v)), i, other) for i, other, v in whole if i != a)
        for s, p, _ in [r for r in order if r[2] == label][:5]:
            near = [(n, i) for n, i, other in order if other != label and 50 * -s <= 100 * -n <= 95 * -s][:3]
            found |= {(a, p, rank, i, -s, -n) for rank, (n, i) in enumerate(near, 1)}
    return found


def test_mined_rows(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "CANDIDATES", 40)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 6)
    random = np.random.default_rng(5)
    rows = [(i, i % 3, (random.normal(size=10) / 4 + 0.2).round(2).tolist()) for i in range(150)]
    rows += [(i + 150, (i + 1) % 3, rows[i][2]) for i in range(20)]  # ties
    rows.append((170, 0, [0.5]))
    odd = [(None, 1, rows[0][2]), (171, None, rows[0][2]), (172, 1, None), (173, 1, [float("nan")] * 10), (174, 2, [None, 1.0]),
           (175, 1, [float("inf")] * 10)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, label int, embedding array<double>")
    frame = frame.withColumns({c: F.lit("mine") for c in ("id", "block", "rank", "vector", "is_anchor")})
    found = {tuple(r) for r in hard_negatives.mined(frame, F.col("vec_id") % 10 == 0).collect()}
    assert found == searched(rows, {r[0] for r in rows if r[0] % 10 == 0}) != set()


@pytest.mark.parametrize("rows", [[], [(1, 1, [1.0])], [(0, 1, []), (10, 1, []), (3, 2, [])]])
def test_few_rows(spark, rows):
    frame = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")
    found = {tuple(r) for r in hard_negatives.mined(frame, F.col("vec_id") % 10 == 0).collect()}
    assert found == searched(rows, {0, 10})


def test_blocks_are_not_broadcast(spark):
    rows = spark.createDataFrame([(i, i % 2, [i]) for i in range(20)], "id long, label long, vector array<long>")
    packed = hard_negatives._packed(rows, 3)
    pairs = hard_negatives._pairs(packed, packed, 3)
    assert len(pairs.collect()) == packed.count() ** 2
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()
