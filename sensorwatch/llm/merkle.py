"""Merkle trees over table rows: a manifest that proves single rows.

Rows of one ``tree`` value are the leaves of a binary tree, in the order of their ``key``.
While a level has several nodes, every two neighbours become one digest; a node left over at the end
is hashed alone.  The roots of all trees, in the order of ``tree`` (null first), form one more tree,
whose root stands for the whole table.  All digests are SHA-256 in lower-case hex, and a node hashes
the text of its children's digests.

Proofs are made for many leaves at once.  Each partition of neighbouring leaves works out which nodes
it can't derive from its own leaves, fetches just those in one join, hashes the interior nodes that its
leaves share once, and expands one proof a leaf from them.

Rows with equal keys are ordered by their leaf, and rows without a key come first.  An empty table has no root.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorwatch.llm.staging import row_ids, staged

# Levels that one task hashes at a time; it holds 2 ** LEVELS nodes.
LEVELS = 10
PATH = "array<struct<left: string, right: string>>"


def leaf(*columns: Column) -> Column:
    """Digest of a row: each value as its byte count, a colon and its text, and null as a minus sign."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def fold(start: Column, path: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(path, start, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def proof_digest(path: Column) -> Column:
    """Digest of all siblings in a proof, from the leaf to the root."""
    return F.sha2(F.concat_ws("", F.flatten(F.transform(path, lambda s: F.array(s["left"], s["right"])))), 256)


def _nodes(size: int, level: int) -> int:
    """Nodes on a level over ``size`` leaves."""
    return -(-size // (1 << level))


def placed(leaves: DataFrame) -> DataFrame:
    """Add each leaf's place in its tree (``at``, from 0) and the tree's ``size``.

    ``leaves`` have tree (not null), key and digest.  They are sorted over all partitions, so a tree that holds
    most rows is spread like any other.
    """
    rows = staged(leaves.repartitionByRange("tree", "key", "digest").sortWithinPartitions("tree", "key", "digest")
                  .withColumn("__row", row_ids()), "leaves")
    block = F.shiftright("__row", 33)
    whole = Window.partitionBy("tree")
    before = whole.orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (rows.groupBy("tree", block.alias("__block")).agg(F.min("__row").alias("__first"), F.count(F.lit(1)).alias("__n"))
              .select("tree", "__block", "__first", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__start"),
                      F.sum("__n").over(whole).alias("size")))
    return (rows.withColumn("__block", block).join(blocks, ["tree", "__block"])
            .withColumn("at", F.col("__start") + F.col("__row") - F.col("__first"))
            .drop("__block", "__row", "__first", "__start"))


def _hash(left: str, right: str) -> str:
    return sha256((left + right).encode()).hexdigest()


def _storey(nodes: pd.DataFrame) -> pd.DataFrame:
    """The next levels above one run of neighbouring nodes."""
    nodes = nodes.sort_values("at")
    tree, level, size = nodes["tree"].iloc[0], int(nodes["level"].iloc[0]), int(nodes["size"].iloc[0])
    at, row, out = int(nodes["at"].iloc[0]), nodes["digest"].tolist(), []
    for up in range(level + 1, level + LEVELS + 1):
        if _nodes(size, up - 1) == 1:
            break
        row = [_hash(row[i], row[i + 1] if i + 1 < len(row) else "") for i in range(0, len(row), 2)]
        at >>= 1
        out += [(tree, up, at + i, size, d) for i, d in enumerate(row)]
    return pd.DataFrame(out, columns=["tree", "level", "at", "size", "digest"])


def nodes(leaves: DataFrame) -> DataFrame:
    """All nodes (tree, level, at, size, digest) over ``leaves`` from :func:`placed`; leaves are level 0."""
    schema = "tree string, level int, at long, size long, digest string"
    layer = leaves.select("tree", F.lit(0).alias("level"), "at", "size", "digest")
    every, largest = layer, leaves.agg(F.max("size")).first()[0] or 0
    for low in range(0, max(0, largest - 1).bit_length(), LEVELS):
        above = staged(layer.groupBy("tree", F.shiftright("at", LEVELS)).applyInPandas(lambda key, n: _storey(n), schema), "nodes")
        every, layer = every.union(above), above.where(F.col("level") == low + LEVELS)
    return every


def roots(every: DataFrame) -> DataFrame:
    """The root (tree, digest) of each tree: the node that is alone on its level."""
    return every.where("size <= shiftleft(1L, level)").select("tree", "digest")


def missing(at: np.ndarray, size: int) -> list[tuple[int, int]]:
    """Nodes (level, at) that the leaves ``at`` need for their proofs and can't derive from each other."""
    found, level, known = [], 0, np.unique(at)
    while _nodes(size, level) > 1:
        beside = known ^ 1
        beside = beside[(beside < _nodes(size, level)) & ~np.isin(beside, known)]
        found += [(level, int(i)) for i in beside]
        known, level = np.unique(known >> 1), level + 1
    return found


def expand(at: list[int], digests: list[str], size: int, fetched: dict[tuple[int, int], str]) -> list[list[tuple[str, str]]]:
    """The proof of each leaf: what to put left and right of its node on every level."""
    known, level = dict(zip(at, digests)), 0
    steps: list[dict[int, tuple[str, str]]] = []
    while (count := _nodes(size, level)) > 1:
        step, above = {}, {}
        for i, digest in known.items():
            beside = known.get(i ^ 1) or fetched.get((level, i ^ 1), "") if i ^ 1 < count else ""
            step[i] = (beside, "") if i & 1 else ("", beside)
            if i >> 1 not in above:
                above[i >> 1] = _hash(*((beside, digest) if i & 1 else (digest, beside)))
        steps.append(step)
        known, level = above, level + 1
    return [[step[i >> level] for level, step in enumerate(steps)] for i in at]


def proofs(leaves: DataFrame, every: DataFrame) -> DataFrame:
    """Add to ``leaves``, all or some of those from :func:`placed`, the ``path`` to their tree's root."""
    part = F.shiftright("at", LEVELS).alias("part")

    def ask(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        wanted = missing(rows["at"].to_numpy(), int(rows["size"].iloc[0]))
        return pd.DataFrame([(*key, *node) for node in wanted], columns=["tree", "part", "level", "at"])

    def answer(rows: pd.DataFrame, fetched: pd.DataFrame) -> pd.DataFrame:
        if rows.empty:
            return rows.assign(path=None)
        found = dict(zip(zip(fetched["level"], fetched["at"]), fetched["node"]))
        paths = expand(rows["at"].tolist(), rows["digest"].tolist(), int(rows["size"].iloc[0]), found)
        return rows.assign(path=[[{"left": a, "right": b} for a, b in path] for path in paths])

    asked = leaves.select("tree", "at", "size", part).groupBy("tree", "part").applyInPandas(
        ask, "tree string, part long, level int, at long")
    fetched = asked.join(every.select("tree", "level", "at", F.col("digest").alias("node")), ["tree", "level", "at"])
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in leaves.schema)
    return (leaves.groupBy("tree", part).cogroup(fetched.groupBy("tree", "part"))
            .applyInPandas(answer, f"{schema}, path {PATH}"))


def proved(rows: DataFrame) -> DataFrame:
    """Add subroot, root and ``path``, the proof up to the root, to ``rows`` (tree, key, digest and any others).

    ``tree`` is text and may be null; other columns stay as they are.
    """
    names = rows.columns
    others = [c for c in names if c not in ("tree", "key", "digest")]
    # Marked, so that null is a tree of its own and comes first.
    mark = F.coalesce(F.concat(F.lit("1"), "tree"), F.lit("0")).alias("tree")
    leaves = staged(placed(rows.select(mark, "key", "digest", F.struct(F.lit(0).alias("_"), *others).alias("others"))), "placed")
    every = nodes(leaves)
    tops = staged(placed(roots(every).select(F.lit("").alias("tree"), F.col("tree").alias("key"), "digest")), "subroots")
    upper = nodes(tops)
    root = roots(upper).select(F.col("digest").alias("root"))
    whole = (proofs(tops, upper).crossJoin(F.broadcast(root))  # one row
             .select(F.col("key").alias("tree"), F.col("digest").alias("subroot"), "root", F.col("path").alias("upper")))
    return (proofs(leaves, every).join(whole, "tree")
            .select(F.when(F.col("tree") != "0", F.substring("tree", 2, 2**31 - 1)).alias("tree"), "key", "digest",
                    *(F.col("others")[c].alias(c) for c in others), "subroot", "root", F.concat("path", "upper").alias("path")))
