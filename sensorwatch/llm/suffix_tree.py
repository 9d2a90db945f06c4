"""Language-model scores from a probabilistic suffix tree over words and their letters.

The tree's states are contexts.  Between words a context is the one or two words
before, and keeps the next words that it makes likelier than the next shorter
context does by more than their cost.  Within a word it is the last few bytes,
back to the space before the word at most.  It is kept if its next-symbol
distribution diverges from that of the next shorter context by more than its size
explains.  Every distribution is smoothed with the shorter one, and a symbol is
scored in the longest context kept.  A text is its words and an end mark.
Without a context, a word has its own count, discounted and smoothed with the
probability that the tree gives its letters.

The tests are the same for every amount of text, and all contexts that pass them are kept, so
the tree grows with the texts.  It is never held in one place.  Each distinct word is scored once, in a table.
All words of all texts are then dealt by the word before them, so that a deal has whole contexts, and each deal gets the
scores of the words that occur in it.  A word before too many others would make a deal too large.  What follows such a
*common* word is scored in a table too, and is dealt by two words or, if both are common, evenly.
Words, runs of words and rows are known by 64-bit hashes there.

A-Z count as a-z; words are split at ASCII white space.  Null texts count as empty: they hold the end
only.  Repeated rows are scored alike.  Without training texts every symbol is equally likely.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas.util import hash_array
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorwatch.llm.staging import staged, table, unstage

DEPTH = 6
# Symbol after the last word; no word holds it.
END = b"\n"
SYMBOLS = 256
# Nats by which a context must improve on the shorter one, for each of its symbols.
DIVERGENCE = 3.0
# Part of each known word's count that is given to words by their letters.
DISCOUNT = 0.6
# Words a deal has on average, and occurrences from which a word is common.
DEAL = 1 << 20
COMMON = 1 << 20
# Turns in which the deals are scored, so that only a part of all words is on its way at a time.
TURNS = 2
# Bytes of the texts that are split at a time.
_CHUNK = 1 << 22


def word_ids(words: list[bytes]) -> np.ndarray:
    """A hash of each word; 0 stands for no word."""
    hashes = hash_array(np.array(words, object), categorize=False).view(np.int64)
    return np.where(hashes == 0, 1, hashes)


def split(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """The number of words of each text with its end, and all of them as places in a list of distinct words."""
    words = pc.ascii_split_whitespace(pc.ascii_lower(texts.cast(pa.large_string()).fill_null("")))
    owner, words = pc.list_parent_indices(words), pc.list_flatten(words)
    some = pc.greater(pc.binary_length(words), 0)
    lengths = np.bincount(owner.filter(some).to_numpy(), minlength=len(texts)).astype(np.int64) + 1
    words = words.filter(some).dictionary_encode()
    places, is_word = np.zeros(lengths.sum(), np.int64), np.ones(lengths.sum(), bool)
    is_word[np.cumsum(lengths) - 1] = False
    places[is_word] = words.indices.to_numpy() + 1
    return lengths, places, [END, *words.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)]


def text_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` by about ``_CHUNK`` bytes."""
    held, size = [], 0
    for batch in batches:
        step = max(1, batch.num_rows * _CHUNK // max(1, batch.nbytes))
        for start in range(0, batch.num_rows, step):
            held.append(batch.slice(start, step))
            size += held[-1].nbytes
            if size >= _CHUNK:
                yield pa.concat_batches(held)
                held, size = [], 0
    if held:
        yield pa.concat_batches(held)


def count_words(documents: DataFrame) -> DataFrame:
    """Distinct words of all texts (id, word, trained, others), counted in rows with ``train`` and in the others."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            lengths, places, words = split(chunk.column("text"))
            train = np.repeat(chunk.column("train").to_numpy(zero_copy_only=False), lengths)
            counts = (np.bincount(places[some], minlength=len(words)) for some in (train, ~train))
            yield from pa.table([word_ids(words), pa.array(words, pa.binary()), *counts],
                                names=["id", "word", "trained", "others"]).to_batches(100_000)

    return (documents.select("text", "train").mapInArrow(count, "id long, word binary, trained long, others long")
            .groupBy("id", "word").agg(F.sum("trained").alias("trained"), F.sum("others").alias("others")))


def windows(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For each symbol of each word: the word's place in the list, and the symbol with its context.

    A window is the symbol's byte and up to ``DEPTH`` before it, as one number.
    """
    texts = [b" " + w if w == END else b" %b " % w for w in words]
    data = np.maximum(np.frombuffer(b"".join(texts), np.uint8), 1).astype(np.uint64)
    lengths = np.fromiter(map(len, texts), np.intp, len(texts))
    owner = np.repeat(np.arange(len(texts)), lengths)
    place = np.arange(len(data)) - (np.cumsum(lengths) - lengths)[owner]
    found = data.copy()
    for back in range(1, DEPTH + 1):
        found[back:] |= np.where(place[back:] >= back, data[:-back] << np.uint64(8 * back), np.uint64(0))
    return owner[place > 0], found[place > 0]


def chunks(batches: Iterator[pa.RecordBatch], rows: int = 200_000) -> Iterator[pa.Table]:
    """The rows of ``batches`` in larger tables, over which repeated windows add up."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.num_rows
        if size >= rows:
            yield pa.Table.from_batches(held)
            held, size = [], 0
    if size:
        yield pa.Table.from_batches(held)


def word_grams(words: DataFrame) -> DataFrame:
    """Each symbol of each word with its longest context (id, trained, gram)."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            owner, found = windows(chunk.column("word").to_pylist())
            yield from pa.table({"id": chunk.column("id").to_numpy()[owner], "trained": chunk.column("trained").to_numpy()[owner],
                                 "gram": found.astype(np.int64)}).to_batches(100_000)

    return words.select("id", "word", "trained").mapInArrow(find, "id long, trained long, gram long")


def _last(gram: str, symbols: int) -> Column:
    return F.col(gram).bitwiseAND((1 << 8 * symbols) - 1)


def score_grams(grams: DataFrame) -> DataFrame:
    """log10 probability of the last symbol of each of ``grams`` (gram, n) in its longest context kept.

    ``n`` counts training words, and can be 0.  A kept context's shorter contexts are
    kept too, so that every chain of contexts ends in the empty one.
    """
    levels: list[DataFrame] = []
    for depth in range(DEPTH + 1):
        rows = (grams.where(F.col("gram") >= 1 << 8 * depth).groupBy(_last("gram", depth + 1).alias("gram"))
                .agg(F.sum("n").alias("n"))
                .select("gram", "n", F.shiftright("gram", 8).alias("context"), _last("gram", depth).alias("tail")))
        sums = rows.groupBy("context").agg(F.sum("n").alias("total"), F.count(F.when(F.col("n") > 0, 1)).alias("kinds"))
        rows = rows.join(sums, "context")
        if levels:
            rows = rows.join(levels[-1].select(F.col("gram").alias("tail"), F.col("p").alias("before")), "tail")
        else:
            rows = rows.withColumn("before", F.lit(1 / SYMBOLS))
        size = F.greatest(F.col("total") + F.col("kinds"), F.lit(1))
        levels.append(staged(rows.select(
            "gram", "context", "tail", "n", "before", (F.col("kinds") / size).alias("rest"),
            F.when(F.col("total") > 0, (F.col("n") + F.col("kinds") * F.col("before")) / size)
            .otherwise(F.col("before")).alias("p")), "level", True))
    kept: list[DataFrame] = []
    for depth in range(DEPTH, 0, -1):
        gain = F.sum(F.col("n") * F.ln(F.col("p") / F.col("before")) - DIVERGENCE)
        found = levels[depth].where("n > 0").groupBy("context").agg(gain.alias("gain")).where("gain > 0").select("context")
        if kept:
            found = found.union(kept[-1].select(_last("context", depth))).distinct()
        kept.append(staged(found, "contexts", True))
    scores = [staged(levels[0].select("gram", F.log10("p").alias("log")), "letters", True)]
    for level, contexts in zip(levels[1:], reversed(kept)):
        shorter = scores[-1].select(F.col("gram").alias("tail"), F.col("log").alias("shorter"))
        scores.append(staged(
            level.join(contexts.withColumn("kept", F.lit(True)), "context", "left").join(shorter, "tail")
            .select("gram", F.when(F.col("kept") & (F.col("n") > 0), F.log10("p"))
                    .when(F.col("kept"), F.log10("rest") + F.col("shorter")).otherwise(F.col("shorter")).alias("log")), "letters", True))
        unstage(level, contexts)
    unstage(levels[0])
    result = scores[0]
    for more in scores[1:]:
        result = result.union(more)
    result = staged(result, "letter-scores", True)
    unstage(*scores)
    return result


def score_words(words: DataFrame, tokens: int, kinds: int) -> DataFrame:
    """Per word: id, known, base (log10 of its smoothed share of all tokens) and score."""
    grams = word_grams(words)
    counted = staged(grams.groupBy("gram").agg(F.sum("trained").alias("n")), "grams", True)
    scores = score_grams(counted)
    unstage(counted)
    letters = grams.join(scores, "gram").groupBy("id").agg(F.sum("log").alias("letters"))
    trained = F.col("trained")
    seen = F.greatest(trained - DISCOUNT, F.lit(0.0)) + DISCOUNT * kinds * F.pow(F.lit(10.0), F.col("letters"))
    # A word too long for floating point keeps its letters' score.
    score = F.when(seen > 1e-290, F.log10(seen) - F.log10(F.lit(float(max(tokens, 1))))).otherwise(F.col("letters"))
    found = staged(words.join(letters, "id").select(
        "id", (trained > 0).cast("long").alias("known"),
        F.log10((trained + 0.5) / (tokens + 0.5 * (kinds + 1))).alias("base"),
        (score if tokens else F.col("letters")).alias("score")), "word-scores", True)
    unstage(scores)
    return found


def word_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, dict[str, np.ndarray]]]:
    """Texts (row, text, train) in chunks: their rows, and each word and end with the two words before.

    ``text`` is the place among the rows.  The end mark also stands before the first word, which has no ``first`` (0).
    """
    for chunk in text_chunks(batches):
        lengths, places, words = split(chunk.column("text"))
        ids = word_ids(words)
        before = np.concatenate(([0, ids[0]], ids[places]))
        first = before[:-2].copy()
        first[np.cumsum(lengths) - lengths] = 0
        train = chunk.column("train").to_numpy(zero_copy_only=False).astype(np.int8)
        yield chunk.column("row").to_numpy(), {
            "text": np.repeat(np.arange(len(lengths), dtype=np.int32), lengths), "train": np.repeat(train, lengths),
            "first": first, "second": before[1:-1], "word": before[2:]}


def joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A hash of each pair of hashes."""
    both = a.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + b.view(np.uint64)
    both = (both ^ both >> np.uint64(32)) * np.uint64(0xBF58476D1CE4E5B9)
    return (both ^ both >> np.uint64(29)).view(np.int64)


def run_ids(first: np.ndarray, second: np.ndarray, word: np.ndarray) -> np.ndarray:
    return joined(joined(first, second), word)


class Dealing:
    """Which deal each word goes to, and what it needs to be scored there."""

    def __init__(self, run: dict[str, np.ndarray], common: np.ndarray) -> None:
        self.run, first, second = run, run["first"], run["second"]
        # Without a common word before it, a word needs its own score; else that after the common words.
        self.after_common = np.isin(second, common)
        self.start = np.where(self.after_common & np.isin(first, common), first, 0)
        self.scored = self.after_common & ((self.start != 0) | (first == 0))

    def needs(self) -> np.ndarray:
        needs, some = self.run["word"].copy(), self.after_common
        needs[some] = run_ids(self.start[some], self.run["second"][some], needs[some])
        return needs

    def deals(self, n: int) -> np.ndarray:
        context, some = self.run["second"].copy(), self.after_common
        context[some] = joined(self.run["first"][some], context[some])
        deal = (context.view(np.uint64) % np.uint64(n)).astype(np.int64)
        deal[self.scored] = np.flatnonzero(self.scored) % n
        return deal


def pack(values: np.ndarray) -> bytes:
    return pa.compress(values.tobytes(), "zstd", asbytes=True)


def unpack(column: pa.ChunkedArray, sizes: list[int], kind: type) -> np.ndarray:
    """All numbers of packed arrays of these sizes."""
    width = np.dtype(kind).itemsize
    return np.concatenate([np.zeros(0, kind), *(
        np.frombuffer(pa.decompress(x, n * width, "zstd", asbytes=True), kind) for x, n in zip(column.to_pylist(), sizes))])


def by_deal(deal: np.ndarray, *columns: np.ndarray) -> Iterator[tuple]:
    """Each deal with its part of ``columns``."""
    # Numbers of 16 bits are sorted much faster.
    order = np.argsort(deal.astype(np.int16 if deal.max(initial=0) < 1 << 15 else np.int32), kind="stable")
    deal, columns = deal[order], [c[order] for c in columns]
    starts = np.flatnonzero(np.diff(deal, prepend=-1))
    for start, end in zip(starts, np.append(starts[1:], len(deal))):
        yield int(deal[start]), *(c[start:end] for c in columns)


def common_runs(documents: DataFrame, common: np.ndarray) -> DataFrame:
    """Distinct words after common words (first, second, word, n); ``first`` is 0 where it isn't common."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, run in word_runs(batches):
            dealing = Dealing(run, common)
            rows = {"first": dealing.start, "second": run["second"], "word": run["word"], "n": run["train"].astype(np.int64)}
            found = pa.table({name: values[dealing.after_common] for name, values in rows.items()})
            found = found.group_by(["first", "second", "word"]).aggregate([("n", "sum")])
            yield from found.rename_columns({"n_sum": "n"}).select(list(rows)).to_batches()

    return (documents.mapInArrow(find, "first long, second long, word long, n long")
            .groupBy("first", "second", "word").agg(F.sum("n").alias("n")))


def with_run_ids(runs: DataFrame) -> DataFrame:
    """Scores of runs (known, base, score) by the hash of each run."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = run_ids(*(batch.column(c).to_numpy() for c in ("first", "second", "word")))
            yield pa.RecordBatch.from_arrays([pa.array(ids), *(batch.column(c) for c in ("known", "base", "score"))],
                                             names=["id", "known", "base", "score"])

    return runs.select("first", "second", "word", "known", "base", "score").mapInArrow(
        find, "id long, known long, base double, score double")


def needed(documents: DataFrame, common: np.ndarray, deals: int) -> DataFrame:
    """The ids (deal, id) of the scores that each deal needs."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, run in word_runs(batches):
            dealing = Dealing(run, common)
            found = [(deal, len(ids := np.unique(needs)), pack(ids)) for deal, needs in by_deal(dealing.deals(deals), dealing.needs())]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*found))), names=["deal", "n", "ids"])

    def merge(deal: pa.Table) -> pa.Table:
        ids = np.unique(unpack(deal.column("ids"), deal.column("n").to_pylist(), np.int64))
        return pa.table({"deal": np.full(len(ids), deal.column("deal")[0].as_py()), "id": ids})

    return documents.mapInArrow(find, "deal long, n long, ids binary").groupBy("deal").applyInArrow(merge, "deal long, id long")


_RUN = {"text": np.int32, "train": np.int8, "first": np.int64, "second": np.int64, "word": np.int64}
_SUMS = {"text": np.int32, "tokens": np.int32, "known": np.int32, "base": np.float64, "score": np.float64}


def _packed_schema(columns: dict[str, type]) -> str:
    return ", ".join(["chunk long, rows binary, n_rows long, n long", *(f"{c} binary" for c in columns)])


def dealt(documents: DataFrame, common: np.ndarray, deals: int, turn: int = 0, turns: int = 1) -> DataFrame:
    """The words of all texts whose deal has its ``turn``, packed by deal and chunk of texts.

    One deal of each chunk also has its rows.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for chunk, (rows, run) in enumerate(word_runs(batches), first):
            found, deal = [], Dealing(run, common).deals(deals)
            now = deal % turns == turn
            for deal, *columns in by_deal(deal[now], *(run[c][now] for c in _RUN)):
                found.append((deal, chunk, pack(rows), len(rows), len(columns[0]), *map(pack, columns)))
                rows = rows[:0]
            if found:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*found))), names=["deal", "chunk", "rows", "n_rows", "n", *_RUN])

    return documents.mapInArrow(find, "deal long, " + _packed_schema(_RUN))


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values, and the place of each value among them."""
    coded = pa.array(values).dictionary_encode()
    return coded.dictionary.to_numpy(), coded.indices.to_numpy()


def next_scores(context: np.ndarray, word: np.ndarray, train: np.ndarray, score: np.ndarray) -> np.ndarray:
    """:func:`in_context` for all occurrences of words in whole contexts."""
    runs, run = distinct(joined(context, word))
    at = np.empty(len(runs), np.int64)
    at[run] = np.arange(len(run))
    _, context = distinct(context[at])
    n, score = np.bincount(run, train, len(at)), score[at]
    total, kinds, before = np.bincount(context, n), np.bincount(context, n > 0), 10 ** score
    p = (n + kinds[context] * before) / np.maximum(total + kinds, 1)[context]
    logs = np.log10(np.where(n > 0, p, 1))
    kept = (n > 0) & (n * (logs - score) * log(10) >= DIVERGENCE)
    left = [np.maximum(1 - np.bincount(context, kept * x), 1e-9) for x in (p, before)]
    return np.where(kept, logs, score + np.log10(left[0] / left[1])[context])[run]


def _judge(common: np.ndarray, words: pa.Table, scores: pa.Table) -> pa.Table:
    """Sums over the words that each text has in a deal, packed by chunk."""
    sizes = words.column("n").to_pylist()
    run = {c: unpack(words.column(c), sizes, kind) for c, kind in _RUN.items()}
    dealing, ids = Dealing(run, common), scores.column("id").to_numpy()
    order, (needs, place) = np.argsort(ids), distinct(dealing.needs())
    at = order[np.searchsorted(ids, needs, sorter=order)][place]
    known, base, score = (scores.column(c).to_numpy()[at] for c in ("known", "base", "score"))
    some = ~dealing.after_common
    score[some] = next_scores(run["second"][some], run["word"][some], run["train"][some], score[some])
    some = ~dealing.scored & (run["first"] != 0)
    score[some] = next_scores(joined(run["first"][some], run["second"][some]), run["word"][some], run["train"][some], score[some])
    part = np.repeat(np.arange(len(sizes)), sizes)
    starts = np.flatnonzero((np.diff(part, prepend=-1) != 0) | (np.diff(run["text"], prepend=-1) != 0))
    sums = {"text": run["text"][starts], "tokens": np.diff(starts, append=len(part)),
            **{c: np.add.reduceat(x, starts) for c, x in (("known", known), ("base", base), ("score", score))}}
    ends = np.searchsorted(part[starts], np.arange(len(sizes) + 1))
    found = {c: [pack(sums[c][a:b].astype(kind)) for a, b in zip(ends, ends[1:])] for c, kind in _SUMS.items()}
    return pa.table({**{c: words.column(c) for c in ("chunk", "rows", "n_rows")}, "n": np.diff(ends), **found})


def _add_up(chunk: pa.Table) -> pa.Table:
    """The sums of each row of a chunk."""
    rows = unpack(chunk.column("rows"), chunk.column("n_rows").to_pylist(), np.int64)
    sums = {c: unpack(chunk.column(c), chunk.column("n").to_pylist(), kind) for c, kind in _SUMS.items()}
    text = sums.pop("text")
    return pa.table({"row": rows, **{c: np.bincount(text, x, len(rows)).astype(np.float64 if c in ("base", "score") else np.int64)
                                     for c, x in sums.items()}})


def in_context(rows: DataFrame, *context: str) -> DataFrame:
    """Replace ``score``, the log10 probability of a next word in the shorter context, by that in ``context``.

    ``n`` counts the next word there in training texts.  The context keeps the next words that save their
    cost; the rest scales the shorter context's probabilities of all others.
    """
    whole = Window.partitionBy(*context)
    before = F.pow(F.lit(10.0), F.col("score"))
    rows = rows.withColumns({"__total": F.sum("n").over(whole), "__kinds": F.count(F.when(F.col("n") > 0, 1)).over(whole)})
    rows = rows.withColumn("__p", F.when(F.col("n") > 0, (F.col("n") + F.col("__kinds") * before) / (F.col("__total") + F.col("__kinds"))))
    rows = rows.withColumn("__kept", F.coalesce(
        F.col("n") * (F.ln("__p") - F.col("score") * log(10)) >= DIVERGENCE, F.lit(False)))
    left = [F.greatest(1 - F.coalesce(F.sum(F.when(F.col("__kept"), p)).over(whole), F.lit(0.0)), F.lit(1e-9))
            for p in (F.col("__p"), before)]
    return (rows.withColumn("__rest", F.log10(left[0] / left[1]))
            .withColumn("score", F.when(F.col("__kept"), F.log10("__p")).otherwise(F.col("score") + F.col("__rest")))
            .drop("__total", "__kinds", "__p", "__kept", "__rest"))


def score_runs(runs: DataFrame, words: DataFrame) -> DataFrame:
    """known, base and score of the last word of each distinct run (first, second, word, n)."""
    pairs = runs.groupBy("second", "word").agg(F.sum("n").alias("n")).join(words.withColumnRenamed("id", "word"), "word")
    pairs = staged(in_context(pairs, "second").drop("n"), "pairs")
    rows = runs.join(pairs, ["second", "word"])
    longer = in_context(rows.where("first != 0"), "first", "second")
    return longer.unionByName(rows.where("first = 0")).drop("n")


def score_documents(documents: DataFrame) -> DataFrame:
    """Score ``documents`` (doc_id, text, train) with a model learned where ``train`` is true.

    Returns doc_id, train, n_tokens, n_known, train_tokens, base_score (from word
    shares alone) and score, both the log10 probability of the whole text.
    """
    row = F.xxhash64("doc_id", "text").alias("row")
    texts = documents.select(row, "text", F.coalesce("train", F.lit(False)).alias("train"))
    words = staged(count_words(texts), "words", True)
    tokens, others, kinds = words.agg(F.coalesce(F.sum("trained"), F.lit(0)), F.coalesce(F.sum("others"), F.lit(0)),
                                      F.count(F.when(F.col("trained") > 0, 1))).first()
    # At most one word for each COMMON words of the texts.
    common = np.array([r.id for r in words.where(F.col("trained") + F.col("others") > COMMON).select("id").collect()], np.int64)
    scores = score_words(words, tokens, kinds)
    unstage(words)
    deals, known = (tokens + others) // DEAL + 1, scores
    if len(common):
        runs = staged(common_runs(texts, common), "common-runs", True)
        known = scores.unionByName(with_run_ids(score_runs(runs, scores)))
    sent = staged(needed(texts, common, deals).join(known, "id"), "needed-scores", True)
    unstage(scores, *([runs] if len(common) else []))
    totals, turns = [], min(TURNS, deals)
    for turn in range(turns):
        sums = staged(dealt(texts, common, deals, turn, turns).groupBy("deal")
                      .cogroup(sent.where(F.col("deal") % turns == turn).groupBy("deal")).applyInArrow(
            lambda words, scores: _judge(common, words, scores), _packed_schema(_SUMS)), "sums", True)
        added = sums.groupBy("chunk").applyInArrow(_add_up, "row long, tokens long, known long, base double, score double")
        # Equal rows have equal sums.
        totals.append(staged(added.dropDuplicates(["row"]), "text-sums", True))
        unstage(sums)
    unstage(sent)
    found = reduce(DataFrame.union, totals).groupBy("row").agg(*(F.sum(c).alias(f"__{c}") for c in ("tokens", "known", "base", "score")))
    return documents.select(row, "doc_id", "train").join(found, "row").select(
        "doc_id", "train", F.col("__tokens").alias("n_tokens"), F.col("__known").alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"), F.col("__base").alias("base_score"), F.col("__score").alias("score"))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document, learned without the held-out fifth."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))
    scored = score_documents(table(spark, folder, "documents").select("doc_id", "text", (~held_out).alias("train")))
    return scored.select("doc_id", (~F.col("train")).alias("held_out"), *scored.columns[2:])
