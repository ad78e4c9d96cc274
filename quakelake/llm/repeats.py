"""Stretches of text in which the same words come round again and again.

A run is a stretch of words that repeats with some period at least four times
and that no neighbouring word continues. For every period, places a fixed
number of periods apart are compared with the place one period on; at each of
them the common prefix and suffix give the whole run. The steps grow with the
period, so a text takes little more than time in proportion to its length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quakelake.llm.common_prefix import CommonPrefix
from quakelake.llm.words import WordHashes, slices, word_hashes

#: A run holds its period at least so often, and so many words.
MIN_TIMES = 4
MIN_WORDS = 6

_CHUNK_WORDS = 1 << 17
_MOST_PAIRS = 1 << 20
_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _places(words: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods such that every run has one place whose word and neighbour recur one period on."""
    places, periods, held = [], [], 0
    for period in range(1, longest // MIN_TIMES + 1):
        step = (MIN_TIMES - 1) * period
        found = np.flatnonzero(words[1:-period:step] == words[1 + period :: step]) * step + 1
        if len(found):
            places.append(found)
            periods.append(period)
            held += len(found)
        if held > _MOST_PAIRS:
            yield np.concatenate(places), np.repeat(periods, [len(x) for x in places])
            places, periods, held = [], [], 0
    if held:
        yield np.concatenate(places), np.repeat(periods, [len(x) for x in places])


def _distinct(runs: np.ndarray) -> np.ndarray:
    """Each stretch (start, end, period) once, with its smallest period, by start."""
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    return runs[np.concatenate([[True], np.any(runs[1:, :2] != runs[:-1, :2], axis=1)])[: len(runs)]]


def find_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """Rows (start, end, period) of all runs in ``words``.

    ``words`` are numbers from 1. The first and the last one, and any that
    part two texts, occur only once. No text has more than ``longest`` words.
    """
    forward = backward = None
    found = np.empty((0, 3), np.int64)
    for at, period in _places(words, longest):
        near = (words[at + 1] == words[np.minimum(at + 1 + period, len(words) - 1)]) | (words[at - 1] == words[at - 1 + period])
        at, period = at[near], period[near]
        if not len(at):
            continue
        forward = forward or CommonPrefix(words)
        backward = backward or CommonPrefix(words[::-1])
        end = at + period + forward(at, at + period)
        start = at - backward(len(words) - at, len(words) - at - period)
        long = end - start >= np.maximum(MIN_WORDS, MIN_TIMES * period)
        found = _distinct(np.concatenate([found, np.column_stack([start, end, period])[long]]))
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _without_repeats(text: bytes, kept: np.ndarray) -> bytes:
    """The kept words of a text, joined by single spaces."""
    parts, at = [], 0
    for piece in slices(text):
        words = piece.split()
        part = b" ".join(compress(words, kept[at : at + len(words)].tolist()))
        at += len(words)
        if part:
            parts.append(part)
    return b" ".join(parts)


def _collapse(texts: list[bytes], hashes: list[np.ndarray]) -> tuple[list[list[tuple]], list[bytes]]:
    """The runs of every text, and every text without them."""
    sizes = np.array([len(h) for h in hashes])
    starts = np.cumsum(sizes + 1) - sizes
    numbers = np.unique(np.concatenate(hashes), return_inverse=True)[1]
    words = np.empty(starts[-1] + sizes[-1] + 1, np.int64)
    parted = np.concatenate([[0], starts + sizes])
    inside = np.ones(len(words), bool)
    inside[parted] = False
    words[inside] = numbers + 1
    words[parted] = len(numbers) + 1 + np.arange(len(parted))

    runs = find_runs(words, int(sizes.max()))
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 1], -1)
    kept = np.cumsum(change) == 0
    first = np.searchsorted(runs[:, 0], np.append(starts, len(words)))
    found = [[(s - starts[i], e - s, p) for s, e, p in runs[first[i] : first[i + 1]].tolist()] for i in range(len(texts))]
    return found, [_without_repeats(t, kept[s : s + n]) for t, s, n in zip(texts, starts, sizes)]


def _collapsed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known = WordHashes()

    def done(ids: pa.Array, texts: list[bytes], hashes: list[np.ndarray]) -> pa.RecordBatch:
        runs, rest = _collapse(texts, hashes)
        rows = [[{"start": s, "length": n, "period": p} for s, n, p in found] for found in runs]
        return pa.RecordBatch.from_arrays([ids, pa.array(rows, _RUNS), pa.array(rest, pa.string())], ["doc_id", "runs", "text"])

    for batch in batches:
        texts, hashes, size, first = [], [], 0, 0
        for text in batch.column(1):
            texts.append(text.as_py() or b"")
            hashes.append(word_hashes(texts[-1], known))
            size += len(hashes[-1])
            if size >= _CHUNK_WORDS:
                yield done(batch.column(0).slice(first, len(texts)), texts, hashes)
                first += len(texts)
                texts, hashes, size = [], [], 0
        if texts:
            yield done(batch.column(0).slice(first), texts, hashes)


def collapse_repeats(docs: DataFrame) -> DataFrame:
    """Find the runs of every document and keep only their first period.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    one row per row of ``docs``: ``doc_id``, ``runs`` (start counted in words
    from 0, length and smallest period of each, by start and period) and
    ``text`` (the words that stay, joined by single spaces).

    Null and blank texts have no runs and give an empty text. Rows that repeat
    a doc_id are treated on their own. An empty table gives an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(_collapsed, "doc_id long, runs array<struct<start: long, length: long, period: long>>, text string")


def run_report(docs: DataFrame) -> DataFrame:
    """One row per document with its number of runs, its longest run, and
    digests of all runs and of the text without repeats.

    The longest run is the first of equal length, then the one with the
    smallest period; without runs its columns are null. ``exponent_milli`` is
    how often the period fits into the run, in thousandths.
    """
    found = collapse_repeats(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start.cast("string"), r.length.cast("string"), r.period.cast("string")), F.lit("\n")))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-longest.start).alias("start"),
        longest.length.alias("length"),
        (-longest.period).alias("period"),
        F.floor(1000 * longest.length / -longest.period).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
