"""Content and boilerplate lines by a linear-chain conditional random field.

Every line is described by a few numbers about its words and characters.  The
field scores each line's label from these and each pair of neighbouring labels,
and Viterbi decoding finds the best labels of a whole text.  A document is kept
if enough of its characters are in content lines and it passes two base rules:
at least 50 words, and no more than half of them in repeated three-word windows.

The field is trained on pages, whose markup tells content from navigation, and on
documents labelled by quality, as bounded samples.  Null and empty texts have no words and fail the base
rules.  Repeated rows are judged alike.  Without training rows every line is content.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorwatch.llm.staging import table

CONTENT_SHARE = 0.5
# Pages and labelled documents the field is trained on at most, each taken in hash order.
TRAINING_TEXTS = 300
# Lines of a text that are trained on in one go.  A longer text is several stretches: all its lines are learned from, but
# not the step from one stretch to the next.
STRETCH = 100
SYMBOLS = re.compile(r"[#*$%&|<>]")
_WHITE = str.maketrans("", "", " \t\n\v\f\r")
_BLOCKS = {"p", "li", "div", "h1", "h2", "h3", "h4", "tr", "br", "footer", "nav", "article", "section", "aside", "header", "td"}
_FRAMES = {"nav", "footer", "aside", "header", "form"}


def features(line: str) -> list[float]:
    """What the field sees of a line; each number is between 0 and 1."""
    words = line.split()
    n, size = max(len(words), 1), max(len(line), 1)
    return [1.0, float(not words), min(len(words), 40) / 40, float(len(words) <= 3), min(size / n, 20) / 20,
            len(SYMBOLS.findall(line)) / size, float("|" in line), min(1.0, line.count("!") / n),
            len(set(words)) / n, float(line.isupper()), float(line.rstrip().endswith((".", "?", "!", ":"))),
            min(1.0, (line.count(",") + line.count(".")) * 5 / n)]


class PageLines(HTMLParser):
    """Lines of a page with 1 for content, and 0 inside navigation, footers and adverts."""

    def __init__(self, html: str) -> None:
        super().__init__()
        self.lines: list[tuple[str, int]] = []
        self.text, self.frames, self.hidden = "", [], False
        self.feed(html)
        self.end_line()

    def end_line(self) -> None:
        if self.text.strip():
            self.lines.append((" ".join(self.text.split()), int(not self.frames)))
        self.text = ""

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in _BLOCKS:
            self.end_line()
        self.hidden = tag in ("script", "style", "title")
        if tag in _FRAMES or tag == "div" and ("class", "ad") in attrs:
            self.frames.append(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCKS:
            self.end_line()
        self.hidden = False
        if self.frames and self.frames[-1] == tag:
            self.frames.pop()

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.text += data


class Field:
    """Label weights (2 x features) and transition scores (2 x 2); label 1 is content."""

    def __init__(self, weights: np.ndarray, moves: np.ndarray) -> None:
        self.weights, self.moves = weights, moves

    @classmethod
    def fit(cls, texts: list[list[tuple[str, int]]], rounds: int = 250, rate: float = 0.1) -> Field:
        """Maximise the labels' likelihood by gradient ascent, all stretches of the texts side by side."""
        width = len(features(""))
        field = cls(np.zeros((2, width)), np.zeros((2, 2)))
        texts = [t for t in texts if t]
        if not texts:
            field.weights[1, 0] = 1.0
            return field
        count = len(texts)
        texts, sizes = zip(*((t[i:i + STRETCH], len(t)) for t in texts for i in range(0, len(t), STRETCH)))
        steps = max(map(len, texts))
        seen = np.zeros((len(texts), steps, width))
        label = np.zeros((len(texts), steps), int)
        real = np.zeros((len(texts), steps))
        for i, text in enumerate(texts):
            seen[i, :len(text)] = [features(line) for line, _ in text]
            label[i, :len(text)] = [y for _, y in text]
            real[i, :len(text)] = 1
        truth = np.eye(2)[label] * real[..., None]
        pairs = np.einsum("ita,itb->itab", truth[:, :-1], truth[:, 1:])
        each = (real / np.array(sizes)[:, None])[..., None] / count  # every text weighs the same
        speed, spread = [0.0, 0.0], [0.0, 0.0]
        for _ in range(rounds):
            score = seen @ field.weights.T * real[..., None]
            move = np.where(real[:, 1:, None, None] > 0, field.moves, 0)
            ahead, back = [score[:, 0]], [np.zeros((len(texts), 2))]
            for t in range(1, steps):
                ahead.append(np.logaddexp.reduce(ahead[-1][:, :, None] + move[:, t - 1], axis=1) + score[:, t])
            for t in range(steps - 1, 0, -1):
                back.append(np.logaddexp.reduce(move[:, t - 1] + (score[:, t] + back[-1])[:, None], axis=2))
            ahead, back = np.stack(ahead, 1), np.stack(back[::-1], 1)
            whole = np.logaddexp.reduce(ahead[:, -1], axis=1)
            single = np.exp(ahead + back - whole[:, None, None]) * real[..., None]
            double = np.exp(ahead[:, :-1, :, None] + move + (score + back)[:, 1:, None] - whole[:, None, None, None])
            gradients = (np.einsum("ita,itf->af", (truth - single) * each, seen) - 1e-4 * field.weights,
                         ((pairs - double * real[:, 1:, None, None]) * each[:, 1:, None]).sum((0, 1)) - 1e-4 * field.moves)
            speed = [0.9 * s + 0.1 * g for s, g in zip(speed, gradients)]
            spread = [0.99 * s + 0.01 * g * g for s, g in zip(spread, gradients)]
            field.weights += rate * speed[0] / (np.sqrt(spread[0]) + 1e-8)
            field.moves += rate * speed[1] / (np.sqrt(spread[1]) + 1e-8)
        return field

    def labels(self, lines: list[str]) -> list[int]:
        """Viterbi decoding: the best sequence of labels."""
        (stay0, to1), (to0, stay1) = self.moves.tolist()
        scores = (np.array([features(line) for line in lines]) @ self.weights.T).tolist()
        (a, b), came = scores[0], []
        for c, d in scores[1:]:
            came.append((int(b + to0 > a + stay0), int(b + stay1 >= a + to1)))
            a, b = max(a + stay0, b + to0) + c, max(a + to1, b + stay1) + d
        label = int(b >= a)
        found = [label]
        for step in reversed(came):
            label = step[label]
            found.append(label)
        return found[::-1]


def train(pages: DataFrame, documents: DataFrame, labels: DataFrame, limit: int = TRAINING_TEXTS) -> Field:
    """Fit the field on all lines of at most ``limit`` pages and as many labelled documents."""
    chosen = pages.where("html is not null").select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(limit)
    marked = (labels.where("quality is not null").select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    lines = F.udf(lambda html: PageLines(html).lines, "array<struct<line string, label int>>")
    html = (pages.join(F.broadcast(chosen), "page_id", "left_semi").where("html is not null")
            .select(lines("html").alias("lines")).collect())
    split = F.filter(F.split("text", "\n"), lambda x: F.trim(x) != "")
    texts = documents.join(F.broadcast(marked), "doc_id").where("text is not null").select(
        F.transform(split, lambda x: F.struct(x.alias("line"), F.col("quality").cast("int").alias("label")))
        .alias("lines")).collect()
    return Field.fit([[(x["line"], x["label"]) for x in row["lines"]] for row in [*html, *texts]])


def repeated(words: list[str]) -> int:
    """Words inside a three-word window that the text has at least twice."""
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    covered, end = 0, 0
    for i, window in enumerate(windows):
        if counts[window] > 1:
            covered += i + 3 - max(end, i)
            end = i + 3
    return covered


def judge(text: Column, field: Field, share: float = CONTENT_SHARE) -> Column:
    """Counts and verdict of a text, as a struct."""
    white = re.compile(r"[^ \t\n\v\f\r]+")

    def one(text: str | None) -> tuple:
        text = text or ""
        words = white.findall(text)
        lines = [line for line in text.split("\n") if line.translate(_WHITE)]
        n, again = len(words), repeated(words)
        failed = n < 50 or 100 * again > 50 * n
        content = 0.0
        if lines:
            size = sum(map(len, lines))
            content = sum(len(x) for x, y in zip(lines, field.labels(lines)) if y) / size
        return (n, sum(map(len, words)), len(SYMBOLS.findall(text)), len(lines) - len(set(lines)), again, failed,
                not failed and content >= share, content)

    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "content_share"]

    def rows(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            yield pd.DataFrame([one(t) for t in batch], columns=names)

    rows.__annotations__ = {"texts": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    return F.pandas_udf(rows, "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
                              "base_failed boolean, kept boolean, content_share double")(text)


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts, base rules and verdict of every document."""
    documents = table(spark, folder, "documents")
    field = train(table(spark, folder, "pages"), documents, table(spark, folder, "labels"))
    return documents.select("doc_id", judge(F.col("text"), field).alias("x")).select("doc_id", "x.*")
