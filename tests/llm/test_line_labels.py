"""Training of the line field on texts of very different lengths."""

from __future__ import annotations

import time

from sensorwatch.llm import line_labels


def lines(n: int) -> list[tuple[str, int]]:
    found = [("The river rises slowly, and the boats turn home before dark.", 1), ("home | news | login", 0)]
    return [found[i // 3 % 2] for i in range(n)]


def test_one_very_long_text_does_not_slow_training_down():
    start = time.time()
    field = line_labels.Field.fit([lines(6 + i % 9) for i in range(600)] + [lines(10_000)])
    assert time.time() - start < 60
    text = lines(30)
    assert field.labels([line for line, _ in text]) == [label for _, label in text]


def test_the_end_of_a_long_text_is_learned_from():
    # Only after the first stretch are there lines that are no content.
    plain, frame = ("plain words in a plain line here", 1), ("a | b", 0)
    text = [plain] * line_labels.STRETCH + [frame, frame, plain, plain] * 10
    assert line_labels.Field.fit([text] * 3).labels([plain[0], frame[0], frame[0]]) == [1, 0, 0]
