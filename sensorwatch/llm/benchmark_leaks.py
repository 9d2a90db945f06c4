"""Benchmark items that occur in documents, with a few edits allowed.

An item with an error budget of k edits is split into k + 1 pieces.  Any copy
within the budget keeps at least one piece intact (pigeonhole), so exact
piece hits find every candidate.  Myers' bit-parallel edit distance then
verifies the text around each hit.

Texts are compared in lower case, with every run of other characters than letters and digits
as one space.  Null and empty texts hold no item, and such items are never reported.  Items
under ``SHORT`` characters are found as whole words without edits only, as others occur by chance.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorwatch.llm.staging import table

# Edits allowed, as a share of an item's characters.
ERRORS = 0.05
SHORT = 20
# Characters of benchmark items searched for in one pass over the documents.
BLOCK_CHARACTERS = 1_000_000


def plain(text: Column) -> Column:
    return F.trim(F.lower(F.regexp_replace(F.coalesce(text, F.lit("")), r"[^\p{L}\p{N}]+", " ")))


def nearest(item: str, text: str) -> tuple[int, int]:
    """Least edit distance of ``item`` to any part of ``text``, and where that part ends."""
    top, mask = 1 << (len(item) - 1), (1 << len(item)) - 1
    places: dict[str, int] = {}
    for i, c in enumerate(item):
        places[c] = places.get(c, 0) | 1 << i
    up, down, distance = mask, 0, len(item)
    best = (distance, 0)
    for end, c in enumerate(text, 1):
        equal = places.get(c, 0)
        vertical = equal | down
        diagonal = (((equal & up) + up) ^ up) | equal
        more = down | (mask & ~(diagonal | up))
        less = up & diagonal
        distance += bool(more & top) - bool(less & top)
        more, less = more << 1 & mask, less << 1 & mask
        up, down = less | (mask & ~(vertical | more)), more & vertical
        best = min(best, (distance, end))
    return best


class Finder:
    """All items of a block, searched together."""

    def __init__(self, items: list[tuple[object, str]], errors: float) -> None:
        self.items = [(name, text, int(len(text) * errors) if len(text) >= SHORT else 0) for name, text in items]
        pieces: dict[str, list[tuple[int, int]]] = {}
        for i, (_, text, budget) in enumerate(self.items):
            if len(text) < SHORT:
                pieces.setdefault(f" {text} ", []).append((i, 0))
                continue
            edges = [len(text) * j // (budget + 1) for j in range(budget + 2)]
            for a, b in zip(edges, edges[1:]):
                pieces.setdefault(text[a:b], []).append((i, a))
        self.pieces = ahocorasick.Automaton()
        for piece, owners in pieces.items():
            self.pieces.add_word(piece, (len(piece), owners))
        self.pieces.make_automaton()

    def leaks(self, text: str) -> list[tuple[object, int, int]]:
        """(item, distance, end) of each item's best occurrence within its budget."""
        windows: dict[int, list[tuple[int, int]]] = {}
        short: dict[int, int] = {}
        # With a space around it, the text's first and last words are like all others.
        for end, (length, owners) in self.pieces.iter(f" {text} "):
            for i, offset in owners:
                _, item, budget = self.items[i]
                if len(item) < SHORT:
                    short.setdefault(i, end - 1)
                    continue
                start = end - length - offset
                window = (max(0, start - budget), start + len(item) + budget)
                spans = windows.setdefault(i, [])
                if not spans or spans[-1] != window:
                    spans.append(window)
        found = [(self.items[i][0], 0, end) for i, end in short.items()]
        for i, spans in windows.items():
            name, item, budget = self.items[i]
            at = text.find(item)
            best = (0, at + len(item)) if at >= 0 else (budget + 1, 0)
            covered = 0
            for a, b in sorted(spans) if best[0] else ():
                if b <= covered:
                    continue
                distance, end = nearest(item, text[a:b])
                best, covered = min(best, (distance, a + end)), b
            if best[0] <= budget:
                found.append((name, *best))
        return found


def blocks(benchmark: DataFrame, characters: int = BLOCK_CHARACTERS) -> Iterator[list[tuple[object, str]]]:
    """The items in lists of bounded size, read one after the other."""
    items = (benchmark.select("item_id", plain(F.col("text")).alias("text"))
             .where("text != ''").distinct())
    block, size = [], 0
    for row in items.toLocalIterator():
        block.append((row["item_id"], row["text"]))
        size += len(row["text"])
        if size >= characters:
            yield block
            block, size = [], 0
    if block:
        yield block


def leaks(text: Column, items: list[tuple[object, str]], kind: str, errors: float = ERRORS) -> Column:
    """The items found in ``text``: an array of (item_id, distance, end)."""

    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        finder = Finder(items, errors)
        for texts in batches:
            yield texts.map(lambda t: [dict(zip(("item_id", "distance", "end"), x)) for x in finder.leaks(t)])

    search.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(search, f"array<struct<item_id {kind}, distance int, end int>>")(plain(text))


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame, errors: float = ERRORS) -> DataFrame:
    """Each document and item found in it: doc_id, item_id, distance, end.

    ``distance`` counts edits and ``end`` is a place in the compared text.
    """
    kind = benchmark.schema["item_id"].dataType.simpleString()
    found = documents.sparkSession.createDataFrame(
        [], f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, item_id {kind}, distance int, end int")
    for items in blocks(benchmark):
        found = found.union(documents.select("doc_id", F.explode(leaks(F.col("text"), items, kind, errors)).alias("x"))
                            .select("doc_id", "x.*"))
    return found


def drop_leaked(documents: DataFrame, benchmark: DataFrame, errors: float = ERRORS) -> DataFrame:
    """The documents that hold no benchmark item."""
    kind = benchmark.schema["item_id"].dataType.simpleString()
    for items in blocks(benchmark):
        documents = documents.where(F.size(leaks(F.col("text"), items, kind, errors)) == 0)
    return documents


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in all documents."""
    return benchmark_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
