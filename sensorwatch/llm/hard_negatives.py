"""Hard negatives for contrastive training, by exact inner products from lookup tables.

Components become whole numbers first.  For every eight dimensions of an anchor, a table holds the sums of
all 256 subsets of its components.  A candidate keeps each binary digit of its components as one byte
for eight dimensions.  Such a byte picks the sum of the anchor's components that have this digit set, so a score is a
few lookups, shifts and additions for many anchors at once, and it is exact.

All rows are candidates for every anchor.  Both are packed in blocks, and each pair of blocks is scored by one task and
reduced to its best rows before these meet per anchor.  A first pass finds the anchors' positives, among rows of
their label only; a second one finds the negatives that score within a band below each of them.

Rows with a null id, label or vector, or with a component that is null or not finite, take no part.  Shorter vectors count
as filled up with zeros.  Repeated rows count each, but a row is never paired with its own id.
Components are held in 64 bits: scores are exact while they stay below 2**63.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorwatch.llm.staging import staged

SCALE = 256
POSITIVES = 5
NEGATIVES = 3
# A negative's score as a share of the positive's, in hundredths.
BAND = (50, 95)
# Rows of a block: candidates, and the anchors that are scored against them at a time.
CANDIDATES = 8192
ANCHORS = 1024
_STEP = 256


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """Tables (groups of eight dimensions, 256, anchors) of the sums of all subsets of a group."""
    count, width = anchors.shape
    padded = np.zeros((-(-width // 8) * 8, count), np.int64)
    padded[:width] = anchors.T
    tables = []
    for group in padded.reshape(-1, 8, count):
        sums = np.zeros((1, count), np.int64)
        for component in group:
            sums = np.concatenate([sums, sums + component])
        tables.append(sums)
    return np.array(tables).reshape(-1, 256, count)


def bit_planes(candidates: np.ndarray) -> tuple[np.ndarray, int]:
    """Bytes (digits, groups of eight dimensions, candidates), highest digit first, and what was taken off each component."""
    low = min(0, int(candidates.min(initial=0)))
    above = (candidates - low).astype(np.uint64)
    digits = int(above.max(initial=0)).bit_length()
    planes = [np.packbits((above >> np.uint64(d) & np.uint64(1)).astype(bool), axis=1, bitorder="little").T
              for d in reversed(range(digits))]
    return np.array(planes, np.uint8).reshape(digits, -(-candidates.shape[1] // 8), len(candidates)), low


def scores(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Inner products (candidates, anchors)."""
    tables, (planes, low) = subset_sums(anchors), bit_planes(candidates)
    offsets = anchors.sum(1) * low
    largest = int(np.abs(tables).max(initial=0)) * max(1, len(tables)) << len(planes)
    if largest < 2**31:  # half the memory to read
        tables = tables.astype(np.int32)
    found = np.empty((len(candidates), len(anchors)), np.int64)
    for start in range(0, len(candidates), _STEP):
        total = np.zeros((min(_STEP, len(candidates) - start), len(anchors)), tables.dtype)
        for plane in planes[:, :, start:start + _STEP]:
            total <<= 1
            for table, byte in zip(tables, plane):
                total += table[byte]
        found[start:start + _STEP] = total + offsets
    return found


def best(score: np.ndarray, ids: np.ndarray, n: int) -> np.ndarray:
    """Places of the ``n`` highest scores, equal ones by id."""
    near = np.arange(len(score))
    if len(score) > n:
        near = np.flatnonzero(score >= np.partition(score, -n)[-n])
    return near[np.lexsort((ids[near], -score[near]))][:n]


def _packed(rows: DataFrame, blocks: int, *lists: str) -> DataFrame:
    """``rows`` (id, label, vector and ``lists``) in blocks dealt by id, one row each with its columns in binary form."""
    names = ["id", "label", "vector", *lists]

    def pack(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        width = max(map(len, block["vector"]), default=0)
        vectors = np.zeros((len(block), width), np.int64)
        for row, vector in zip(vectors, block["vector"]):
            row[:len(vector)] = vector
        out = {"id": block["id"].to_numpy(np.int64), "label": block["label"].to_numpy(np.int64), "vector": vectors}
        for name in lists:
            filled = np.full((len(block), POSITIVES), -1, np.int64)
            for row, values in zip(filled, block[name]):
                row[:len(values)] = values
            out[name] = filled
        return pd.DataFrame([(*key, *(out[n].tobytes() for n in names))], columns=["block", *names])

    dealt = rows.select(F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"), *names)
    return dealt.groupBy("block").applyInPandas(pack, ", ".join(["block long", *(f"{n} binary" for n in names)]))


def _pairs(anchors: DataFrame, candidates: DataFrame, blocks: int) -> DataFrame:
    """Every block of anchors beside every block of candidates (columns ``c_...``).

    Blocks of anchors look small before they are copied for each block of candidates, so a broadcast is ruled out.
    """
    sent = anchors.drop("block").withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    others = candidates.select("block", *(F.col(c).alias(f"c_{c}") for c in ("id", "label", "vector")))
    return sent.join(others.hint("shuffle_hash"), "block")


def _unpack(row: dict, *names: str) -> list[np.ndarray]:
    """Columns of a pair of blocks: ids and labels by row, the others with several numbers a row."""
    rows = {side: len(row[side + "id"]) // 8 for side in ("", "c_")}
    values = {name: np.frombuffer(row[name], np.int64) for name in names}
    return [v if name.endswith(("id", "label")) else v.reshape(rows["c_" if name.startswith("c_") else ""], -1)
            for name, v in values.items()]


def _same_width(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Without the dimensions that just one of the two has."""
    width = min(a.shape[1], b.shape[1])
    return a[:, :width], b[:, :width]


def _positives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each anchor's best candidates of its own label in a pair of blocks."""
    for batch in batches:
        for row in batch.to_pylist():
            ids, labels, vectors, c_ids, c_labels, c_vectors = _unpack(row, "id", "label", "vector", "c_id", "c_label", "c_vector")
            vectors, c_vectors = _same_width(vectors, c_vectors)
            found = []
            for label in np.intersect1d(labels, c_labels):
                mine, others = np.flatnonzero(labels == label), np.flatnonzero(c_labels == label)
                score = scores(vectors[mine], c_vectors[others])
                for a, column in zip(ids[mine].tolist(), score.T):
                    ok = np.flatnonzero(c_ids[others] != a)
                    top = ok[best(column[ok], c_ids[others][ok], POSITIVES)]
                    found += zip([a] * len(top), c_ids[others][top].tolist(), column[top].tolist())
            yield _table(found, "anchor_id", "positive_id", "positive_score")


def _negatives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each anchor and positive, the best candidates of other labels within the band, in a pair of blocks."""
    low, high = BAND
    for batch in batches:
        for row in batch.to_pylist():
            ids, labels, vectors, p_ids, p_scores, c_ids, c_labels, c_vectors = _unpack(
                row, "id", "label", "vector", "positive_ids", "positive_scores", "c_id", "c_label", "c_vector")
            vectors, c_vectors = _same_width(vectors, c_vectors)
            score, found = scores(vectors, c_vectors), []
            for a, label, positives, tops, column in zip(ids.tolist(), labels, p_ids.tolist(), p_scores.tolist(), score.T):
                # Below zero the band is empty, and -1 also stands for no positive.
                bands = [(p, s) for p, s in zip(positives, tops) if s >= 0]
                if not bands:
                    continue
                near = np.flatnonzero((column >= -(-low * min(s for _, s in bands) // 100)) & (c_labels != label) & (c_ids != a))
                near = near[np.lexsort((c_ids[near], -column[near]))]
                falling = -column[near]
                for p, s in bands:
                    first = np.searchsorted(falling, -(high * s // 100))
                    last = np.searchsorted(falling, low * -s // 100, "right")
                    top = near[first:min(last, first + NEGATIVES)]
                    found += zip([a] * len(top), [p] * len(top), c_ids[top].tolist(), [s] * len(top), column[top].tolist())
            yield _table(found, "anchor_id", "positive_id", "negative_id", "positive_score", "negative_score")


def _table(rows: list[tuple], *names: str) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * len(names))], names=list(names))


def mined(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """Negatives for each pair of an anchor and one of its positives.

    ``vectors`` have vec_id, label and embedding.  An anchor's positives are the rows of its label that score highest.
    """
    usable = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    rows = staged(vectors.where("vec_id is not null and label is not null and embedding is not null").where(usable).select(
        F.col("vec_id").cast("long").alias("id"), F.xxhash64("label").alias("label"), is_anchor.alias("is_anchor"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("long")).alias("vector")), "vectors")
    anchors, n = rows.where("is_anchor").drop("is_anchor"), rows.agg(F.count(F.lit(1)), F.count_if("is_anchor")).first()
    blocks, anchor_blocks = -(-n[0] // CANDIDATES) or 1, -(-n[1] // ANCHORS) or 1
    candidates = staged(_packed(rows, blocks), "blocks")

    def highest(found: DataFrame, n: int, score: str, other: str, *key: str) -> DataFrame:
        order = Window.partitionBy(*key).orderBy(F.col(score).desc(), other)
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)

    positives = highest(_pairs(_packed(anchors, anchor_blocks), candidates, blocks).mapInArrow(
        _positives, "anchor_id long, positive_id long, positive_score long"), POSITIVES, "positive_score", "positive_id", "anchor_id")
    lists = positives.groupBy(F.col("anchor_id").alias("id")).agg(  # POSITIVES rows an anchor
        F.collect_list("positive_id").alias("positive_ids"), F.collect_list("positive_score").alias("positive_scores"))
    judged = _packed(anchors.join(lists, "id"), anchor_blocks, "positive_ids", "positive_scores")
    negatives = _pairs(judged, candidates, blocks).mapInArrow(
        _negatives, "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    return highest(negatives, NEGATIVES, "negative_score", "negative_id", "anchor_id", "positive_id").select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
