"""Best-fit packing of tokenized documents into training sequences.

Documents become pieces of at most one sequence each, and pieces are placed
best fit decreasing: longest first, each into the open sequence with the least
room that still holds it.  Pieces of equal length are alike, and so are
sequences with equal room.  The placement therefore runs on counts per length
and ranges of sequences; its size depends on the sequence length only.  A
segment tree over the room left finds the tightest sequences in logarithmic
time.  Spark numbers the pieces of each length and looks their places up.

A null text is an empty one, which has only the end token.  Repeated rows are packed as
often as they occur.  An empty table gives no sequences.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorwatch.llm.staging import numbered, row_ids, staged, table
from sensorwatch.llm.tokens import Encoder, read_ranks

SEQUENCE_TOKENS = 2048
END_TOKEN = 0


def tokenized(documents: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Cut every document's ids and its end token into pieces of at most ``size``.

    Returns doc_id, piece, start, length and ids (little-endian unsigned 32-bit).
    Only documents over ``size`` are cut; their first piece takes the odd rest.
    ``tokenizer`` is the path of a byte-level BPE tokenizer file on the driver.
    """
    ranks = documents.sparkSession.sparkContext.broadcast(read_ranks(tokenizer))
    end = np.array([END_TOKEN], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(ranks.value)
        for batch in batches:
            rows, piece, starts, lengths, parts = [], [], [], [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                ids = encoder.ids(text or "") + end
                total = len(ids) // 4
                edges = [0, *range(total % size or size, total + 1, size)] if total > size else [0, total]
                for i, (a, b) in enumerate(zip(edges, edges[1:])):
                    rows.append(row)
                    piece.append(i)
                    starts.append(a)
                    lengths.append(b - a)
                    parts.append(ids[4 * a:4 * b])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(piece, pa.int32()),
                 pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(parts, pa.binary())],
                names=["doc_id", "piece", "start", "length", "ids"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, ids binary")


class RoomTree:
    """Segment tree over room 0..size that finds the least room in use from a given one up."""

    def __init__(self, size: int) -> None:
        self.leaves = 1 << size.bit_length()
        self.used = [0] * (2 * self.leaves)

    def set(self, room: int, used: bool) -> None:
        i = self.leaves + room
        self.used[i] = int(used)
        while i > 1:
            i //= 2
            self.used[i] = self.used[2 * i] | self.used[2 * i + 1]

    def tightest(self, room: int) -> int | None:
        i = self.leaves + room
        while not self.used[i]:
            while i & 1:
                i //= 2
            if i == 0:
                return None
            i += 1
        while i < self.leaves:
            i = 2 * i if self.used[2 * i] else 2 * i + 1
        return i - self.leaves


def place(counts: dict[int, int], size: int) -> pd.DataFrame:
    """Best fit decreasing for ``counts`` pieces of each length.

    Each row places a run of equal pieces: from number ``rank`` on, ``each``
    pieces go into every sequence from ``sequence`` on, starting at ``offset``.
    """
    tree, ranges = RoomTree(size), {}
    placed, opened = [], 0

    def put(room: int, first: int, n: int) -> None:
        if n and room:
            ranges.setdefault(room, []).append((first, n))
            tree.set(room, True)

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            room = tree.tightest(length)
            if room is None:
                room, first, n = size, opened, -(-left // (size // length))
                opened += n
            else:
                first, n = ranges[room].pop()
                tree.set(room, bool(ranges[room]))
            each = room // length  # once in, the same sequence stays the tightest
            full = min(n, left // each)
            over = min(left - full * each, each) if full < n else 0
            for start, sequences, pieces in ((first, full, each), (first + full, 1, over)):
                if sequences and pieces:
                    placed.append((length, rank, pieces, start, size - room))
                    put(room - pieces * length, start, sequences)
                    rank += sequences * pieces
            touched = full + bool(over)
            put(room, first + touched, n - touched)
            left = counts[length] - rank
    return pd.DataFrame(placed, columns=["length", "rank", "each", "sequence", "offset"], dtype="int64")


def packed(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add sequence_id and offset to ``pieces``, whose ``length`` is 1 to ``size``."""
    pieces = staged(pieces.withColumn("__row", row_ids()), "pieces")
    lengths = pieces.groupBy("length").count().collect()  # at most ``size`` rows
    runs = place({r["length"]: r["count"] for r in lengths}, size).sort_values(["length", "rank"])
    keys = (runs["length"].to_numpy() << 48) + runs["rank"].to_numpy()
    rank, each, sequence, offset = (runs[c].to_numpy() for c in ("rank", "each", "sequence", "offset"))

    def look_up(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        i = np.searchsorted(keys, (length.to_numpy() << 48) + number.to_numpy(), "right") - 1
        ahead = number.to_numpy() - rank[i]
        return pd.DataFrame({"sequence_id": sequence[i] + ahead // each[i],
                             "offset": offset[i] + ahead % each[i] * length.to_numpy()})

    places = F.pandas_udf(look_up, "sequence_id long, offset long")
    return (numbered(pieces, "length", "__row", "__number")
            .withColumn("__place", places("length", "__number"))
            .select(*(c for c in pieces.columns if c != "__row"), "__place.*"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of 2048 tokens; the ids are returned as a checksum."""
    pieces = tokenized(table(spark, folder, "documents"),
                       os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return packed(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
