"""Quality rules: gradient-boosted trees over document statistics.

The trees are trained on a bounded sample of labelled documents and kept as
numpy node arrays, so a batch of documents is scored with a few array steps per
tree. Statistics of junk (symbols, repeated lines and words, capitals) carry a
monotonic constraint: more of them can never raise a document's score.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quakelake.llm.words import WordHashes, windows, word_hashes
from quakelake.session import read_table

#: At most this many labelled documents train the trees.
TRAINING_ROWS = 10_000
#: With fewer labels of either kind, trees are held closer to no opinion.
ENOUGH_PER_CLASS = 20

_BYTE_KINDS = ("space", "upper", "lower", "digit", "symbol", "mark", "lead", "continuation", "control")


def _byte_table() -> np.ndarray:
    kind = {name: i for i, name in enumerate(_BYTE_KINDS)}
    table = np.full(256, kind["control"], np.uint8)
    table[33:127] = kind["mark"]
    table[[32, *range(9, 14)]] = kind["space"]
    table[65:91], table[97:123], table[48:58] = kind["upper"], kind["lower"], kind["digit"]
    table[list(b"#*$%&|<>")] = kind["symbol"]
    table[128:192], table[192:] = kind["continuation"], kind["lead"]
    return table


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip(b" \t\n\v\f\r")]
    return len(lines) - len(set(lines))


def repeated_words(hashes: np.ndarray) -> int:
    """Words that lie in a three-word window found twice or more in the text."""
    grams = windows(hashes, 3)
    _, which, times = np.unique(grams, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(times[which] > 1) if len(grams) else np.empty(0, int)
    covered = np.zeros(len(hashes), bool)
    for i in range(3):
        covered[starts + i] = True
    return int(covered.sum())


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def statistics(texts: Iterable[bytes | None], known: WordHashes) -> np.ndarray:
    """One row per text: the ``COUNTS``, then characters by kind, lines and distinct words."""
    table, rows = _byte_table(), []
    for text in texts:
        text = text or b""
        kinds = sum(
            (np.bincount(table[np.frombuffer(text, np.uint8, min(1 << 20, len(text) - at), at)], minlength=len(_BYTE_KINDS)) for at in range(0, len(text), 1 << 20)),
            np.zeros(len(_BYTE_KINDS), np.int64),
        )
        count = dict(zip(_BYTE_KINDS, kinds.tolist()))
        hashes = word_hashes(text, known)
        chars = len(text) - count["continuation"] - count["space"]
        rows.append((len(hashes), chars, count["symbol"], repeated_lines(text), repeated_words(hashes), count["upper"], count["digit"], count["mark"], count["lead"], text.count(b"\n") + 1, len(np.unique(hashes))))
    return np.array(rows, np.int64).reshape(-1, 11)


#: Features of the trees and how the score may move as each one grows.
FEATURES = {
    "words": 0,
    "word_length": 0,
    "symbol_share": -1,
    "repeated_line_share": -1,
    "repeated_word_share": -1,
    "capital_share": -1,
    "digit_share": 0,
    "mark_share": 0,
    "accent_share": 0,
    "line_length": 0,
    "distinct_share": 0,
}


def features(stats: np.ndarray) -> np.ndarray:
    """The ``FEATURES`` of every row of ``statistics``: sizes and shares."""
    s = stats.astype(float)
    words, chars, lines = (np.maximum(s[:, i], 1) for i in (0, 1, 9))
    return np.column_stack([s[:, 0], chars / words, s[:, 2] / chars, s[:, 3] / lines, s[:, 4] / words, s[:, 5] / chars, s[:, 6] / chars, s[:, 7] / chars, s[:, 8] / chars, s[:, 0] / lines, s[:, 10] / words])


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees of one depth; node ``i`` has the children ``2i+1`` and ``2i+2``."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of good quality for every row of ``x``."""
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(x), int)
            while node.size and node[0] < len(feature):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def train(x: np.ndarray, good: np.ndarray, directions: np.ndarray, trees: int = 40, depth: int = 3, rate: float = 0.2, bins: int = 64) -> BoostedTrees:
    """Boosted trees for a logistic loss that respect ``directions`` (-1, 0 or 1 per feature).

    A split on a constrained feature is taken only if its sides are in order,
    and the middle between them bounds all leaves below, so the order holds for
    the whole tree. The fewer labels the rarer class has, the smaller are the
    leaves and the less the balance of the classes counts.
    """
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
    binned = np.column_stack([np.searchsorted(e, column, "left") for e, column in zip(edges, x.T)])
    share = good.mean()
    ridge = max(1.0, ENOUGH_PER_CLASS / (len(good) * min(share, 1 - share)))
    base = float(np.log(share / (1 - share))) / ridge
    total, inner = np.full(len(x), base), 2**depth - 1
    feature, threshold, leaf = np.zeros((trees, inner), int), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1))

    def value(g, h):
        return g / (h + ridge)

    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        gradient, weight = good - p, p * (1 - p)
        node, bounds = np.zeros(len(x), int), {0: (-np.inf, np.inf)}
        for k in range(inner):
            rows, (low, high) = np.flatnonzero(node == k), bounds[k]
            best, split = 1e-6, None
            all_g, all_h = gradient[rows].sum(), weight[rows].sum()
            for f, e in enumerate(edges):
                if not len(e) or not len(rows):
                    continue
                g, h = (np.bincount(binned[rows, f], v[rows], len(e) + 1).cumsum()[:-1] for v in (gradient, weight))
                left, right = np.clip(value(g, h), low, high), np.clip(value(all_g - g, all_h - h), low, high)
                gain = g * left - (h + ridge) * left**2 / 2 + (all_g - g) * right - (all_h - h + ridge) * right**2 / 2
                gain[(right - left) * directions[f] < 0] = -np.inf
                gain[np.minimum(h, all_h - h) < 1 / ridge] = -np.inf
                if gain.max() - all_g**2 / (all_h + ridge) / 2 > best:
                    at = int(gain.argmax())
                    best, split = gain[at] - all_g**2 / (all_h + ridge) / 2, (f, at, left[at], right[at])
            bounds[2 * k + 1] = bounds[2 * k + 2] = (low, high)
            if split:
                f, at, left, right = split
                feature[t, k], threshold[t, k] = f, edges[f][at]
                if directions[f]:
                    middle = (left + right) / 2
                    lower, upper = (low, middle), (middle, high)
                    bounds[2 * k + 1], bounds[2 * k + 2] = (lower, upper) if directions[f] > 0 else (upper, lower)
            node[rows] = 2 * k + 1 + (x[rows, feature[t, k]] > threshold[t, k])
        for k in range(inner + 1):
            rows = node == inner + k
            leaf[t, k] = rate * np.clip(value(gradient[rows].sum(), weight[rows].sum()), *bounds[inner + k])
        total += leaf[t, node - inner]
    return BoostedTrees(base, feature, threshold, leaf)


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> BoostedTrees | None:
    """Train on at most ``max_rows`` labelled documents, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1); of contradicting labels
    the lower counts. None if no document has a label of one of the classes.
    """
    chosen = (
        labels.filter("doc_id is not null and quality is not null")
        .groupBy(F.col("doc_id").alias("id"))
        .agg(F.min("quality").alias("good"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_rows)
    )
    texts = docs.select(F.col("doc_id").alias("id"), F.col("text").cast("binary").alias("text"))
    schema = "id long, good double, stats array<long>"

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            stats = statistics((x.as_py() for x in batch.column("text")), known)
            yield pa.RecordBatch.from_arrays([batch.column("id").cast(pa.int64()), batch.column("good").cast(pa.float64()), pa.array(list(stats), pa.list_(pa.int64()))], ["id", "good", "stats"])

    # The chosen labels are at most max_rows pairs of numbers, so every task can hold them.
    rows = texts.join(F.broadcast(chosen), "id").mapInArrow(measure, schema).toPandas().drop_duplicates("id").sort_values("id")
    if rows.good.nunique() < 2:
        return None
    return train(features(np.array(rows.stats.tolist())), rows.good.to_numpy(), np.array(list(FEATURES.values())))


def base_failed(n_words: Column | np.ndarray, n_repeat_words: Column | np.ndarray) -> Column | np.ndarray:
    """Under 50 words, or over half of the words in repeated three-word windows."""
    return (n_words < 50) | (100 * n_repeat_words > 50 * n_words)


def _judge(texts: Iterable[bytes | None], known: WordHashes, trees: BoostedTrees | None, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    stats = statistics(texts, known)
    failed = base_failed(stats[:, 0], stats[:, 4])
    score = trees.score(features(stats)) if trees else np.where(failed, 0.0, 1.0)
    return stats, failed, score, ~failed & (score >= threshold)


def assess(docs: DataFrame, trees: BoostedTrees | None, threshold: float = 0.5) -> DataFrame:
    """One row per row of ``docs`` with its counts, ``base_failed``, ``score`` and ``kept``.

    Needs ``doc_id`` and ``text``; other columns are ignored. A null or blank
    text has no words and fails. Without ``trees`` only the base rules decide.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            stats, failed, score, kept = _judge((x.as_py() for x in batch.column(1)), known, trees, threshold)
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(stats[:, i]) for i in range(len(COUNTS))), pa.array(failed), pa.array(kept), pa.array(score)], ["doc_id", *COUNTS, "base_failed", "kept", "score"])

    schema = ", ".join(["doc_id long", *(f"{x} long" for x in COUNTS), "base_failed boolean", "kept boolean", "score double"])
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")).mapInArrow(judge, schema)


def keep_good(docs: DataFrame, trees: BoostedTrees | None, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that ``assess`` keeps, with all their columns."""
    at = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            *_, kept = _judge((x.as_py() for x in batch.column(at).cast(pa.binary())), known, trees, threshold)
            yield batch.filter(pa.array(kept))

    return docs.mapInArrow(keep, docs.schema)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every row of ``documents``, judged by trees trained on ``labels``."""
    docs = read_table(spark, tables_dir, "documents")
    return assess(docs, fit(docs, read_table(spark, tables_dir, "labels")))
