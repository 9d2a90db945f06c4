"""The plain-Python parts against simple versions of the same rules."""

from __future__ import annotations

import bisect
import os
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from sensorwatch.llm.benchmark_leaks import Finder, nearest
from sensorwatch.llm.line_labels import Field, PageLines, repeated
from sensorwatch.llm.near_duplicates import band_rows
from sensorwatch.llm.packing import place
from sensorwatch.llm.shingles import band_keys, shingle_set, signature
from sensorwatch.llm.tokens import Encoder, read_ranks

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def sequences_by_item(lengths: list[int], size: int) -> int:
    """Best fit decreasing, one piece at a time."""
    rooms: list[int] = []
    for length in sorted(lengths, reverse=True):
        i = bisect.bisect_left(rooms, length)
        room = rooms.pop(i) if i < len(rooms) else size
        bisect.insort(rooms, room - length)
    return len(rooms)


@pytest.mark.parametrize(("size", "n"), [(1, 5), (10, 60), (40, 500), (2048, 3000)])
def test_place_is_best_fit_decreasing(size, n):
    lengths = np.random.default_rng(n).integers(1, size + 1, n)
    lengths = np.maximum(lengths // np.random.default_rng(1).integers(1, 8, n), 1).tolist()
    runs = place(dict(Counter(lengths)), size)
    filled: Counter[int] = Counter()
    placed: Counter[int] = Counter()
    for run in runs.itertuples():
        following = runs[(runs["length"] == run.length) & (runs["rank"] > run.rank)]["rank"]
        stop = following.min() if len(following) else lengths.count(run.length)
        for i in range(run.rank, stop):
            sequence = run.sequence + (i - run.rank) // run.each
            assert filled[sequence] == run.offset + (i - run.rank) % run.each * run.length
            filled[sequence] += run.length
            placed[run.length] += 1
    assert placed == Counter(lengths)
    assert max(filled.values()) <= size
    assert len(filled) == sequences_by_item(lengths, size)


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="no tokenizer file")
@pytest.mark.parametrize("text", ["", " ", "  ", "a  b", "a   b", "a \n b", "x\n\n \n y ", "It's  42%\t ñandú 日本", " a  b",
                                  "<|endoftext|> end", "one two three " * 50])
def test_ids_equal_the_tokenizers(text):
    whole = Tokenizer.from_file(TOKENIZER)
    whole.encode_special_tokens = True
    ids = np.frombuffer(Encoder(read_ranks(TOKENIZER)).ids(text), "<u4").tolist()
    assert ids == whole.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("n", [7, 12, 60, 400])
def test_similar_sets_share_a_band(n):
    random = np.random.default_rng(n)
    rows = band_rows(0.85)
    for _ in range(60):
        union = random.integers(0, 2**64, n, dtype=np.uint64)
        shared = int(np.ceil(0.85 * n))
        left, right = np.sort(union[:shared]), np.sort(union)
        assert np.isin(band_keys(signature(left), rows), band_keys(signature(right), rows)).any()


def test_shingles():
    assert len(shingle_set(b"", 3)) == len(shingle_set(b" \n", 3)) == 0
    assert len(shingle_set(b"one two", 3)) == 1
    assert len(shingle_set(b"a b c a b c", 3)) == 3
    assert (shingle_set(b"A  B\tc", 3) == shingle_set(b"a b c", 3)).all()


def distance_to_any_part(item: str, text: str) -> int:
    row = [0] * (len(text) + 1)
    for i, c in enumerate(item, 1):
        row = _next_row(row, i, c, text)
    return min(row)


def _next_row(row: list[int], i: int, c: str, text: str) -> list[int]:
    out = [i]
    for j, d in enumerate(text, 1):
        out.append(min(row[j] + 1, out[-1] + 1, row[j - 1] + (c != d)))
    return out


def test_nearest_is_the_edit_distance():
    random = np.random.default_rng(5)
    for _ in range(200):
        item, text = ("".join(random.choice(list("abc"), n)) for n in (random.integers(1, 12), random.integers(0, 30)))
        assert nearest(item, text)[0] == distance_to_any_part(item, text)


def test_finder_allows_the_budget_and_no_more():
    item = "the quick brown fox jumps over the lazy dog and runs far away"  # 61 characters: 3 edits
    finder = Finder([("x", item)], 0.05)
    assert finder.leaks("so " + item + " end") == [("x", 0, 3 + len(item))]
    edited = item.replace("quick", "quack").replace("lazy", "lzy").replace("far", "fear")
    assert [found[:2] for found in finder.leaks("so " + edited)] == [("x", 3)]
    assert finder.leaks("so " + edited.replace("brown", "brwn")) == []
    assert finder.leaks("") == []


def test_repeated_words():
    assert repeated("a b c d a b c".split()) == 6
    assert repeated("a a a a a".split()) == 5
    assert repeated(["a", "b"]) == repeated([]) == 0


def test_field_learns_from_markup():
    page = ("<title>t</title><nav><li>Home<li>News</nav><article><p>A long line, with many words in it, that ends here."
            "<p>Another one of these long lines, which says a little more.</article><footer>Imprint</footer>")
    lines = PageLines(page).lines
    assert [label for _, label in lines] == [0, 0, 1, 1, 0]
    field = Field.fit([lines] * 5)
    assert field.labels([line for line, _ in lines]) == [0, 0, 1, 1, 0]
    assert Field.fit([]).labels(["any line"]) == [1]
