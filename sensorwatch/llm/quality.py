"""Document quality from learned subword vectors.

A word is described by hashed buckets: one for the word and one for each of
its character n-grams.  Every bucket has a learned vector.  A word's vector is
the mean over its buckets, a document's the mean over its words, and a softmax
layer turns that into the probability of good quality.  Training is plain
stochastic gradient descent in numpy on a bounded sample of labelled
documents; scoring runs over every whole text.

Null and empty texts score as a text without words.  Repeated rows get equal
scores.  Without labelled documents every score is 0.5.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorwatch.llm.staging import table

BUCKETS = 1 << 16
GRAMS = (3, 4, 5)
# Labelled documents the model is fitted on at most, taken in hash order.
TRAINING_DOCUMENTS = 2500
KNOWN_WORDS = 500_000
_PRIME = np.uint64(0x100000001B3)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def subwords(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For each feature of ``words``: the index of its word, and its bucket."""
    marked = [b"<%b>" % w for w in words]
    data = np.frombuffer(b"".join(marked), np.uint8).astype(np.uint64) + np.uint64(1)
    lengths = np.fromiter(map(len, marked), np.intp, len(marked))
    owner = np.repeat(np.arange(len(marked)), lengths)
    starts = np.concatenate(([0], np.cumsum(lengths)[:-1]))
    place = np.arange(len(data)) - starts[owner]
    power = np.full(int(lengths.max()), _PRIME)
    power[0] = 1
    whole = np.add.reduceat(data * np.cumprod(power)[place], starts)
    owners, hashes = [np.arange(len(marked))], [whole]
    for n in GRAMS:
        m = len(data) - n + 1
        if m <= 0:
            continue
        gram = np.zeros(m, np.uint64)
        for i in range(n):
            gram = gram * _PRIME + data[i:i + m]
        inside = owner[:m] == owner[n - 1:]
        owners.append(owner[:m][inside])
        hashes.append(gram[inside] + np.uint64(n))
    mixed = np.concatenate(hashes) * _MIX
    return np.concatenate(owners), (mixed >> np.uint64(48)).astype(np.intp)


def words_of(text: str | None) -> list[bytes]:
    """The words of a text, a mark for each that repeats the word before it, and a last mark.

    The last one gives texts without words something to be judged by.
    """
    words = (text or "").encode().split()
    return [b"=" if a == b else b for a, b in pairwise([b"", *words])] + [b""]


def document_buckets(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of a text and the weight of each in its mean vector."""
    counts = Counter(words_of(text))
    owner, bucket = subwords(list(counts))
    share = np.fromiter(counts.values(), float, len(counts)) / counts.total()
    weights = np.bincount(bucket, (share / np.bincount(owner))[owner], BUCKETS)
    used = np.flatnonzero(weights)
    return used, weights[used]


def _features(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([document_buckets(t) for t in texts], columns=["buckets", "weights"])


def fit(documents: list[tuple[np.ndarray, np.ndarray, int]], dimensions: int = 6,
        epochs: int = 4, rate: float = 0.3, seed: int = 7) -> np.ndarray:
    """Train vectors and softmax; return each bucket's part of the log-odds.

    The output layer is linear in the mean vector, so for two classes the model
    folds into one number per bucket.
    """
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1, 1, (BUCKETS, dimensions)) / dimensions
    output = np.zeros((2, dimensions))
    steps, done = max(1, epochs * len(documents)), 0
    for _ in range(epochs):
        for i in random.permutation(len(documents)):
            buckets, weights, label = documents[i]
            mean = weights @ vectors[buckets]
            logits = output @ mean
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[label] -= 1
            step = rate * (1 - done / steps)
            pull = error @ output
            output -= step * np.outer(error, mean)
            # Scaled so that one step moves every document's mean equally far.
            vectors[buckets] -= np.outer(weights * (step / (weights @ weights)), pull)
            done += 1
    return vectors @ (output[1] - output[0])


def train(documents: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> np.ndarray:
    """Fit on at most ``limit`` documents that ``labels`` (doc_id, quality) marks."""
    chosen = (labels.where("doc_id is not null and quality is not null")
              .groupBy("doc_id").agg(F.max("quality").cast("int").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    features = F.pandas_udf(_features, "buckets array<int>, weights array<float>")

    def fit_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = [row for batch in batches for row in batch.itertuples(index=False)]
        rows.sort(key=lambda row: row.doc_id)
        yield pd.DataFrame({"model": [fit([(np.asarray(r.buckets), np.asarray(r.weights), r.quality) for r in rows])]})

    # One task holds the bounded sample, so that it takes no memory of the driver.
    row = (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
           .select("doc_id", "quality", features("text").alias("f"))
           .select("doc_id", "quality", "f.*").repartition(1)
           .mapInPandas(fit_all, "model array<double>").first())
    return np.array(row["model"]) if row else np.zeros(BUCKETS)


def score(text: Column, model: np.ndarray) -> Column:
    """Probability that a text is of good quality, from its words alone."""
    table = model.astype(np.float32)

    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known: dict[bytes, float] = {}

        def learn(words: set[bytes]) -> None:
            if len(known) > KNOWN_WORDS:
                known.clear()
            new = list(words)
            owner, bucket = subwords(new)
            total = np.bincount(owner, table[bucket], len(new))
            known.update(zip(new, (total / np.bincount(owner)).tolist()))

        def one(text: str | None) -> float:
            words = words_of(text)
            try:
                return sum(map(known.__getitem__, words)) / len(words)
            except KeyError:
                learn(set(words))
                return sum(map(known.__getitem__, words)) / len(words)

        for texts in batches:
            odds = np.fromiter(map(one, texts), float, len(texts))
            yield pd.Series(1 / (1 + np.exp(-np.clip(odds, -500, 500))))

    return scores(text)


def held_out(doc_id: str = "doc_id") -> Column:
    """Rows kept from training, chosen by a checksum of the id's text."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def keep_good(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier, fitted on ``labels``, does not reject."""
    return documents.where(score(F.col("text"), train(documents, labels)) >= 0.5)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned without the held-out third."""
    documents = table(spark, folder, "documents")
    labels = table(spark, folder, "labels").where(~held_out())
    model = train(documents, labels)
    return (documents.select("doc_id", held_out().alias("held_out"),
                             score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
