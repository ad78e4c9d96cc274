"""Words and shingles of a text as 64-bit hashes, computed in numpy inside a task.

A word is a maximal run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return, which is how ``bytes.split()``
cuts. Equal words get equal hashes in every task and on every machine.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import xxhash

SLICE_BYTES = 1 << 20
_SPACE = re.compile(rb"[ \t-\r]")
_STEP = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """Remembers word hashes between texts; emptied when it holds ``limit`` words."""

    def __init__(self, limit: int = 200_000):
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


def slices(data: bytes) -> Iterator[bytes]:
    """``data`` in pieces of about a megabyte, cut at white space, so that a
    very long text never exists as one list of words."""
    start = 0
    while len(data) - start > SLICE_BYTES:
        cut = _SPACE.search(data, start + SLICE_BYTES)
        if not cut:
            break
        yield data[start : cut.start()]
        start = cut.start()
    yield data[start:]


def word_hashes(text: bytes | None, known: WordHashes, lower: bool = False) -> np.ndarray:
    """One hash per word of the UTF-8 ``text``, in order; ``lower`` folds A-Z only."""
    parts = []
    for piece in slices(text or b""):
        words = (piece.lower() if lower else piece).split()
        parts.append(np.fromiter(map(known.__getitem__, words), np.uint64, len(words)))
    return np.concatenate(parts)


def mix(h: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values one to one, so that sums and products of hashes spread evenly."""
    h = (h ^ (h >> np.uint64(32))) * _STEP
    return h ^ (h >> np.uint64(29))


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash per run of ``width`` consecutive words, in text order."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = hashes[:n].copy()
    for i in range(1, width):
        out = mix(out) + hashes[i : i + n]
    return mix(out)


def shingle_set(hashes: np.ndarray, width: int = 5) -> np.ndarray:
    """The distinct ``width``-word shingles, sorted; a shorter text is one
    shingle of all its words, and a text without words has none."""
    if 0 < len(hashes) < width:
        return windows(hashes, len(hashes)) + np.uint64(len(hashes))
    return np.unique(windows(hashes, width))
