"""CRC-32 of many short byte spans at once, in numpy.

A checksum is linear: every byte adds, by exclusive or, a value that depends
only on the byte and on its distance from the end of the span, and the length
adds a constant. With the values in a table, all spans of a text are summed in
one pass.
"""

from __future__ import annotations

from functools import cache

import numpy as np

#: Distances from the end that the table holds; longer spans are folded in blocks of this size.
BLOCK = 64
_POLYNOMIAL = 0xEDB88320
_ONES = np.uint32(0xFFFFFFFF)


@cache
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """What a byte adds by distance (row 0 and the last row: nothing), and the constant of every length up to ``BLOCK``."""
    step = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        step = np.where(step & 1, (step >> 1) ^ np.uint32(_POLYNOMIAL), step >> 1).astype(np.uint32)
    rows, register = [step], [_ONES]
    for _ in range(BLOCK):
        rows.append((rows[-1] >> 8) ^ step[rows[-1] & 255])
        register.append((register[-1] >> np.uint32(8)) ^ step[register[-1] & np.uint32(255)])
    nothing = np.zeros(256, np.uint32)
    return np.concatenate([nothing, *rows[:BLOCK], nothing]), np.array(register) ^ _ONES


@cache
def _advance_tables(power: int) -> np.ndarray:
    """What each of the four bytes of a checksum becomes after ``2 ** power`` zero bytes."""
    if power:
        return _advance(_advance_tables(power - 1), power - 1)
    values = np.arange(256, dtype=np.uint32)[None, :] << np.array([[0], [8], [16], [24]], np.uint32)
    step = _tables()[0][256:512]
    return (values >> 8) ^ step[values & 255]


def _advance(values: np.ndarray, power: int) -> np.ndarray:
    t = _advance_tables(power)
    return t[0][values & 255] ^ t[1][(values >> 8) & 255] ^ t[2][(values >> 16) & 255] ^ t[3][values >> 24]


def _long_span(data: np.ndarray) -> int:
    """The checksum of one span of any length, folded from blocks by pairs."""
    table, _ = _tables()
    padded = np.concatenate([np.zeros(-len(data) % BLOCK, np.uint8), data]).reshape(-1, BLOCK)
    values = np.bitwise_xor.reduce(table[np.arange(BLOCK, 0, -1) * 256 + padded], axis=1)
    power = BLOCK.bit_length() - 1
    while len(values) > 1:
        if len(values) % 2:
            values = np.concatenate([np.zeros(1, np.uint32), values])
        values, power = _advance(values[0::2], power) ^ values[1::2], power + 1
    constant = np.array([_ONES])
    for bit in range(len(data).bit_length()):
        if len(data) >> bit & 1:
            constant = _advance(constant, bit)
    return int(values[0] ^ constant[0] ^ _ONES)


def word_and_pair_checksums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """CRC-32 of every word of ``data`` and of every two neighbours with the space between them.

    ``data`` holds UTF-8 words, each followed by one space; it must not be empty.
    """
    table, constants = _tables()
    ends = np.flatnonzero(data == 32)
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = ends - starts

    # Row of the table: one more than the distance from the end, so a word's own space adds nothing.
    row = np.repeat(ends, size + 1) - np.arange(len(data))
    words = np.bitwise_xor.reduceat(table[np.minimum(row, BLOCK + 1) * 256 + data], starts)
    row += np.repeat(np.append(size[1:] + 1, 0), size + 1)
    pairs = np.bitwise_xor.reduceat(table[np.minimum(row, BLOCK + 1) * 256 + data], starts)[:-1] ^ words[1:]

    pair_size = size[:-1] + 1 + size[1:]
    words ^= constants[np.minimum(size, BLOCK)]
    pairs ^= constants[np.minimum(pair_size, BLOCK)]
    for i in np.flatnonzero(size > BLOCK):
        words[i] = _long_span(data[starts[i] : ends[i]])
    for i in np.flatnonzero(pair_size > BLOCK):
        pairs[i] = _long_span(data[starts[i] : ends[i + 1]])
    return words, pairs
