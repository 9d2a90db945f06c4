"""Memory that the words of many texts take while they are dealt."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa

from sensorwatch.llm import suffix_tree


def test_words_are_dealt_in_bounded_memory():
    text = " ".join(f"w{i % 999}" for i in range(20_000))
    rows = 160
    batch = pa.RecordBatch.from_arrays([pa.array(range(rows)), pa.array([text] * rows), pa.array([True] * rows)], names=["row", "text", "train"])
    words = 0
    tracemalloc.start()
    try:
        for _, run in suffix_tree.word_runs(iter([batch])):
            deals = suffix_tree.Dealing(run, np.zeros(0, np.int64)).deals(9)
            words += sum(len(part) for _, part, *_ in suffix_tree.by_deal(deals, *run.values()))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert words == rows * 20_001
    assert peak < 220_000_000, peak
