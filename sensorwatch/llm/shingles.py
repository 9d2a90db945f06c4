"""Hashed word shingles and one-permutation MinHash signatures (numpy only)."""

from __future__ import annotations

import numpy as np
import xxhash

BINS = 256
_MIX = np.uint64(0x9E3779B97F4A7C15)
_ATTEMPTS = 4096
# For every bin, the fixed random order in which an empty one asks others for their value.
_ASK = np.random.default_rng(20).integers(0, BINS, (BINS, _ATTEMPTS), dtype=np.uint8)


def shingle_set(text: bytes, size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's ``size``-word shingles.

    A-Z count as a-z, and words are split at ASCII white space.  A text with fewer words
    is one shingle; a text without words has none.
    """
    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = max(len(words) - size + 1, 1)
    mixed = np.zeros(n, np.uint64)
    for i in range(min(size, len(words))):
        mixed = (mixed ^ hashes[i:i + n]) * _MIX
        mixed ^= mixed >> np.uint64(32)
    mixed.sort()
    return mixed[np.concatenate(([True], mixed[1:] != mixed[:-1]))]


def signature(shingles: np.ndarray) -> np.ndarray:
    """One-permutation MinHash of a sorted, non-empty set, densified.

    The hash's top bits choose the bin, so the first hash of each run is the
    bin's minimum.  An empty bin takes the value of the first filled bin in its
    own random order (optimal densification).
    """
    bins = (shingles >> np.uint64(56)).astype(np.intp)
    first = np.concatenate(([True], bins[1:] != bins[:-1]))
    values, filled = np.zeros(BINS, np.uint64), np.zeros(BINS, bool)
    values[bins[first]] = shingles[first]
    filled[bins[first]] = True
    empty = np.flatnonzero(~filled)
    start, width = 0, 32
    while empty.size and start < _ATTEMPTS:
        asked = _ASK[empty, start:start + width]
        hit = filled[asked]
        found = hit.any(axis=1)
        values[empty[found]] = values[asked[found, hit[found].argmax(axis=1)]]
        empty = empty[~found]
        start, width = start + width, width * 2
    values[empty] = shingles[0]
    return values


def band_keys(values: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key for each band of ``rows`` signature values."""
    bands = len(values) // rows
    parts = values[:bands * rows].reshape(bands, rows)
    keys = np.arange(1, bands + 1, dtype=np.uint64) * _MIX
    for i in range(rows):
        keys = (keys ^ parts[:, i]) * _MIX
        keys ^= keys >> np.uint64(32)
    return keys.view(np.int64)
