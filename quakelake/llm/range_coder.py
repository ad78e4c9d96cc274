"""An adaptive range coder for blocks of token ids.

Each id is predicted three ways: by the id that last followed the two ids
before it (order 2), by the one that last followed the previous id (order 1),
and by the frequencies of all ids so far (order 0). The three are mixed with
weights learned from how often each prediction was right at its present
confidence, and the mixture drives an arithmetic coder.

A block starts from an empty model, so it can be read without any other. It is
cut into equal lanes that advance together, one id each at a step: all lanes
share and train one model, and each has its own coder state, so numpy does a
step for thousands of ids at once.
"""

from __future__ import annotations

import zlib

import numpy as np

ID_LIMIT = 1 << 16
_FREQUENCY_BITS, _WEIGHT_BITS, _CONTEXT_BITS = 20, 12, 18
_U = np.uint64
_32, _MASK = _U(32), _U((1 << 32) - 1)


class _Model:
    """What both directions know of a block after the same steps.

    A prediction and its confidence (0 to 7) share one number: ``id * 8 + confidence``.
    """

    def __init__(self, lanes: int):
        self.counts = np.zeros(ID_LIMIT, np.int64)
        self.next1, self.next2 = np.zeros(ID_LIMIT, np.int32), np.zeros(1 << _CONTEXT_BITS, np.int32)
        self.right = np.tile([1.0, 1.0, 2.0], (64, 1))
        self.last = self.before = np.zeros(lanes, np.int64)
        self.recent: list[tuple[np.ndarray, np.ndarray]] = []
        self.steps = 0
        self.refresh()

    def refresh(self) -> None:
        """Turn what was counted into frequencies and weights."""
        if self.recent:
            ids, cases = (np.concatenate(x) for x in zip(*self.recent))
            self.counts += np.bincount(ids, minlength=ID_LIMIT)
            self.right += np.bincount(cases, minlength=256).reshape(64, 4)[:, :3]
            self.recent = []
        counts = self.counts if self.steps else np.ones(ID_LIMIT, np.int64)
        frequency = 1 + counts * ((1 << _FREQUENCY_BITS) - ID_LIMIT) // counts.sum()
        frequency[0] += (1 << _FREQUENCY_BITS) - frequency.sum()
        self.below, self.frequency = (frequency.cumsum() - frequency).astype(np.uint32), frequency.astype(np.uint32)
        self.ids = None
        share = (self.right / self.right.sum(axis=1, keepdims=True)).cumsum(axis=1)[:, :2]
        edges = np.floor(share * ((1 << _WEIGHT_BITS) - 64)) + [1, 2]
        #: Where the interval of each prediction starts and ends, by confidences and prediction.
        self.start = np.column_stack([np.zeros(64), edges, np.zeros(64)]).astype(np.uint64).ravel()
        self.size = np.column_stack([edges[:, 0], edges[:, 1] - edges[:, 0], (1 << _WEIGHT_BITS) - edges[:, 1], np.zeros(64)]).astype(np.uint64).ravel()

    def predict(self) -> None:
        self.context = (self.before * 40503 + self.last * 9973) & ((1 << _CONTEXT_BITS) - 1)
        two, one = self.next2.take(self.context), self.next1.take(self.last)
        self.p2, self.p1, self.c2, self.c1 = two >> 3, one >> 3, two & 7, one & 7
        self.case = (self.c2 * 32 + self.c1 * 4).astype(np.int64)

    def learn(self, ids: np.ndarray, right2: np.ndarray, right1: np.ndarray, cases: np.ndarray) -> None:
        shifted = (ids << 3).astype(np.int32)
        self.next2[self.context] = shifted + np.minimum(self.c2 + 1, 7) * right2
        self.next1[self.last] = shifted + np.minimum(self.c1 + 1, 7) * right1
        self.before, self.last = self.last, ids
        self.recent.append((ids, cases))
        self.steps += 1
        if self.steps & (self.steps - 1) == 0 or self.steps % 64 == 0:
            self.refresh()


def _lanes(n: int) -> int:
    return max(1, min(4096, n // 256))


def _renew(low: np.ndarray, width: np.ndarray) -> np.ndarray:
    """Lanes whose interval is narrower than 32 bits; one that spans a carry is
    cut at it. Their upper 32 bits are settled and can be shifted out."""
    narrow = np.flatnonzero(width <= _MASK)
    a, w = low[narrow], width[narrow]
    spans = (a >> _32) != ((a + w - _U(1)) >> _32)
    width[narrow] = np.where(spans, _U(1 << 32) - (a & _MASK), w) << _32
    return narrow


def encode(ids: np.ndarray) -> bytes:
    """The block of ``ids`` (each under ``ID_LIMIT``) as bytes."""
    n = len(ids)
    if not n:
        return b""
    lanes = _lanes(n)
    steps = -(-n // lanes)
    grid = np.zeros(lanes * steps, np.int64)
    grid[:n] = ids
    grid = np.ascontiguousarray(grid.reshape(lanes, steps).T)
    model, low, width = _Model(lanes), np.zeros(lanes, np.uint64), np.full(lanes, (1 << 64) - 1, np.uint64)
    owners, words = [], []
    for now in grid:
        model.predict()
        right2, right1 = now == model.p2, now == model.p1
        which = (2 - right1) * ~right2
        cases = model.case + which
        unit = width >> _U(_WEIGHT_BITS)
        low += unit * model.start.take(cases)
        width = unit * model.size.take(cases)
        plain = np.flatnonzero(which == 2)
        unit = width.take(plain) >> _U(_FREQUENCY_BITS)
        low[plain] += unit * model.below.take(now.take(plain))
        width[plain] = unit * model.frequency.take(now.take(plain))
        narrow = _renew(low, width)
        owners.append(narrow)
        words.append((low[narrow] >> _32).astype(np.uint32))
        low[narrow] <<= _32
        model.learn(now, right2, right1, cases)
    owners.append(np.arange(lanes))
    words.append(((low + _MASK) >> _32).astype(np.uint32))
    owner = np.concatenate(owners)
    lengths = np.bincount(owner, minlength=lanes).astype("<u4")
    return lengths.tobytes() + np.concatenate(words)[np.argsort(owner, kind="stable")].astype("<u4").tobytes()


def decode(data: bytes, n: int) -> np.ndarray:
    """The ``n`` ids of a block made by ``encode``."""
    if not n:
        return np.empty(0, np.uint32)
    lanes = _lanes(n)
    steps = -(-n // lanes)
    lengths, words = np.frombuffer(data, "<u4", lanes).astype(np.int64), np.frombuffer(data, "<u4", offset=4 * lanes).astype(np.uint64)
    ends = lengths.cumsum()
    words, at = np.append(words, _U(0)), ends - lengths

    def take(which: np.ndarray) -> np.ndarray:
        here, end = at[which], ends[which]
        at[which] = here + 1
        return np.where(here < end, words[np.minimum(here, len(words) - 1)], _U(0))

    everyone = np.arange(lanes)
    code = take(everyone) << _32
    code |= take(everyone)
    model, low, width = _Model(lanes), np.zeros(lanes, np.uint64), np.full(lanes, (1 << 64) - 1, np.uint64)
    grid = np.empty((steps, lanes), np.uint32)
    for step in range(steps):
        model.predict()
        if model.ids is None:
            model.ids = np.repeat(np.arange(ID_LIMIT, dtype=np.uint16), model.frequency.astype(np.int64))
        unit, into = width >> _U(_WEIGHT_BITS), code - low
        which = (into >= unit * model.start.take(model.case + 1)).astype(np.int64) + (into >= unit * model.start.take(model.case + 2))
        cases = model.case + which
        start, width = unit * model.start.take(cases), unit * model.size.take(cases)
        now = np.where(which == 0, model.p2, model.p1).astype(np.int64)
        plain = np.flatnonzero(which == 2)
        unit = width.take(plain) >> _U(_FREQUENCY_BITS)
        found = model.ids.take(((into.take(plain) - start.take(plain)) // unit).astype(np.int64)).astype(np.int64)
        now[plain] = found
        start[plain] += unit * model.below.take(found)
        width[plain] = unit * model.frequency.take(found)
        low += start
        narrow = _renew(low, width)
        low[narrow] <<= _32
        code[narrow] = (code[narrow] << _32) | take(narrow)
        model.learn(now, now == model.p2, now == model.p1, cases)
        grid[step] = now
    return grid.T.reshape(-1)[:n]


def checksum(ids: np.ndarray) -> int:
    """CRC-32 of the ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4").tobytes())
