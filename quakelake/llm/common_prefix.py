"""How far two places of a word sequence continue alike, answered for many pairs at once.

Only suffixes at the places of a difference cover are sorted. Any two places
reach places of the cover together after fewer than ``PERIOD`` words, which are
compared one by one; from there the answer is the smallest common prefix between
the two in sorted order, read from a sparse table.
"""

from __future__ import annotations

import numpy as np

#: Every difference modulo ``PERIOD`` is the difference of two numbers of ``COVER``.
PERIOD = 21
COVER = np.array([0, 1, 4, 14, 16])

_SLOT = np.searchsorted(COVER, np.arange(PERIOD))


def _shifts() -> np.ndarray:
    """For every pair of remainders, the fewest steps that take both into the cover."""
    covered = np.isin(np.arange(2 * PERIOD) % PERIOD, COVER)
    at = np.arange(PERIOD)
    both = covered[at[:, None, None] + at] & covered[at[None, :, None] + at]
    return both.argmax(axis=2)


_SHIFT = _shifts()


class CommonPrefix:
    """Common prefixes of the suffixes of ``words``, whole numbers from 1 whose last one occurs nowhere else."""

    def __init__(self, words: np.ndarray):
        self.words = words
        places = np.arange(0, len(words) + PERIOD, PERIOD)[:, None] + COVER
        self.places = places[places < len(words)]
        levels = self._ranks()
        self.rank = levels.pop()
        self.table = self._sparse_table(self._neighbours(levels))

    def _ranks(self) -> list[np.ndarray]:
        """Order numbers of the covered suffixes by their first 21, 42, 84, ... words, until all differ."""
        bits = int(self.words.max()).bit_length()
        packed = max(1, 63 // bits)
        padded = np.concatenate([self.words, np.zeros(PERIOD + packed, np.int64)])
        keys = []
        for start in range(0, PERIOD, packed):
            key = np.zeros(len(self.places), np.int64)
            for i in range(start, min(start + packed, PERIOD)):
                key = (key << bits) | padded[self.places + i]
            keys.append(key)
        order = np.lexsort(keys[::-1])
        new = np.any([key[order][1:] != key[order][:-1] for key in keys], axis=0)
        levels, step, count = [], len(COVER), len(self.places)
        while True:
            rank = np.empty(count, np.int64)
            rank[order] = np.concatenate([[1], 1 + np.cumsum(new)])
            levels.append(rank)
            if new.all():
                return levels
            following = np.concatenate([rank[step:], np.zeros(min(step, count), np.int64)])
            key = rank * (count + 1) + following
            order = np.argsort(key, kind="stable")
            new = key[order][1:] != key[order][:-1]
            step *= 2

    def _neighbours(self, levels: list[np.ndarray]) -> np.ndarray:
        """Common prefix of each covered suffix and the next one in sorted order."""
        order = np.argsort(self.rank)
        a, b = order[:-1], order[1:]
        for k in reversed(range(len(levels))):
            step = np.where(levels[k][a] == levels[k][b], len(COVER) << k, 0)
            a, b = a + step, b + step
        begun = self.places[a] - self.places[order[:-1]]
        return begun + self._compare(self.places[a], self.places[b], np.full(len(a), PERIOD))

    @staticmethod
    def _sparse_table(values: np.ndarray) -> list[np.ndarray]:
        table = [values]
        while len(table[-1]) > 1 << (len(table) - 1):
            half = 1 << (len(table) - 1)
            table.append(np.minimum(table[-1][:-half], table[-1][half:]))
        return table

    def _compare(self, a: np.ndarray, b: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """Equal words from ``a`` and ``b`` on, at most ``limit``, found one after the other."""
        found, left, i = np.zeros(len(a), np.int64), np.flatnonzero(limit), 0
        while len(left):
            left = left[self.words[a[left] + i] == self.words[b[left] + i]]
            i += 1
            found[left] = i
            left = left[limit[left] > i]
        return found

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the common prefix of the suffixes at ``a`` and ``b``, two different places each."""
        shift = _SHIFT[a % PERIOD, b % PERIOD]
        found = self._compare(a, b, shift)
        on = np.flatnonzero(found == shift)
        a, b = a[on] + shift[on], b[on] + shift[on]
        x, y = (self.rank[p // PERIOD * len(COVER) + _SLOT[p % PERIOD]] - 1 for p in (a, b))
        low, high = np.minimum(x, y), np.maximum(x, y)
        level = np.frexp(high - low)[1] - 1
        for k in np.unique(level):
            at = np.flatnonzero(level == k)
            row = self.table[k]
            found[on[at]] += np.minimum(row[low[at]], row[high[at] - (1 << k)])
        return found
