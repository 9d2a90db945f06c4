"""Byte-level BPE token ids for whole texts."""

from __future__ import annotations

import json
import re

import numpy as np
import tiktoken

# The published split pattern of this tokenizer family.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A space inside a longer run of white space, which the pattern splits differently.
_RUN = re.compile(r"\s (?:\s|$)")
_KNOWN = 400_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids from a tokenizer's JSON file.

    The file spells bytes as characters: printable Latin-1 characters stand for
    themselves and the others for the characters from U+0100 on.
    """
    with open(path, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    spelled = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}
    return {bytes(map(spelled.__getitem__, token)): i for token, i in vocabulary.items()
            if all(c in spelled for c in token)}


class Encoder(dict):
    """Ids of texts as little-endian unsigned 32-bit bytes.

    A text is cut before each single space, where the tokenizer always cuts
    too, and the ids of every part seen are kept, up to a fixed number.  Strings
    of special tokens count as ordinary text.
    """

    def __init__(self, ranks: dict[bytes, int]) -> None:
        super().__init__()
        self.encoding = tiktoken.Encoding("bytes", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})

    def __missing__(self, part: str) -> bytes:
        ids = np.array(self.encoding.encode_ordinary(" " + part), "<u4").tobytes()
        if len(self) < _KNOWN:
            self[part] = ids
        return ids

    def ids(self, text: str) -> bytes:
        if _RUN.search(text):
            return np.array(self.encoding.encode_ordinary(text), "<u4").tobytes()
        first, *parts = text.split(" ")
        start = np.array(self.encoding.encode_ordinary(first), "<u4").tobytes()
        return start + b"".join(map(self.__getitem__, parts))
