"""Merkle manifests against trees built level by level, over odd rows and single leaves."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorwatch.llm import merkle


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def levels(row: list[str]) -> list[list[str]]:
    found = [row]
    while len(found[-1]) > 1:
        found.append([digest(*found[-1][i:i + 2]) for i in range(0, len(found[-1]), 2)])
    return found


@pytest.mark.parametrize("size", [1, 2, 3, 5, 8, 13, 100])
def test_proofs_of_some_leaves_fetch_only_what_they_cannot_derive(size):
    leaves = [digest(str(i)) for i in range(size)]
    tree = levels(leaves)
    chosen = np.flatnonzero(np.random.default_rng(size).random(size) < 0.4)
    asked = merkle.missing(chosen, size)
    assert len(asked) == len(set(asked))
    for level, at in asked:  # no chosen leaf lies below
        assert not any(i >> level == at for i in chosen)
    fetched = {(level, at): tree[level][at] for level, at in asked}
    for i, path in zip(chosen, merkle.expand(chosen.tolist(), [leaves[i] for i in chosen], size, fetched)):
        node = leaves[i]
        for left, right in path:
            node = digest(left, node, right)
        assert node == tree[-1][0]


def test_every_row_is_proved(spark):
    rows = [(t, k, f"{t}{k}{i}") for t, n in ((None, 1), ("", 2), ("é", 1500), ("z", 3)) for i, k in enumerate([None, 5, 5, *range(n)][-n:])]
    frame = spark.createDataFrame(rows, "tree string, key long, name string").withColumns(
        {"digest": F.sha2("name", 256), "at": F.lit("mine"), "size": F.lit(None).cast("int"), "level": F.lit(1.5)})
    found = merkle.proved(frame.repartition(3)).withColumn("folded", merkle.fold(F.col("digest"), F.col("path"))).collect()
    roots = []
    for tree in (None, "", "z", "é"):
        mine = sorted((k is not None, k or 0, digest(name)) for t, k, name in rows if t == tree)
        roots.append(levels([d for *_, d in mine])[-1][0])
        assert {r.subroot for r in found if r.tree == tree} == {roots[-1]}
    assert len(found) == len(rows)
    assert {r.root for r in found} == {r.folded for r in found} == {levels(roots)[-1][0]}
    assert {(r.at, r.size, r.level) for r in found} == {("mine", None, 1.5)}


def test_a_changed_row_is_noticed(spark):
    frame = spark.createDataFrame([("a", i, "x" * i) for i in range(9)], "tree string, key long, text string")
    rows = frame.withColumns({"digest": merkle.leaf(F.col("key"), F.col("text")), "now": merkle.leaf(F.col("key"), F.lit("xx"))})
    found = merkle.proved(rows).where(merkle.fold(F.col("now"), F.col("path")) == F.col("root"))
    assert [r.key for r in found.collect()] == [2]


def test_leaf_keeps_nulls_and_lengths_apart(spark):
    row = spark.sql("select 12L a, cast(null as string) b, 'é:' c").select(merkle.leaf(*map(F.col, "abc"))).first()
    assert row[0] == digest("2:12-3:é:")


def test_empty_table(spark):
    assert merkle.proved(spark.createDataFrame([], "tree string, key long, digest string")).count() == 0
