"""Draws the documents that look most like a target collection.

Words and pairs of neighbouring words are hashed into buckets. A bucket's gain
compares how common it is in the target with how common it is in the documents,
and a document's weight is the mean gain of its features. Adding random noise
with a Gumbel distribution to the weights and taking the highest sums draws
documents without replacement, with chances in proportion to their importance.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quakelake.llm.crc import word_and_pair_checksums
from quakelake.llm.tables import stored
from quakelake.llm.words import slices
from quakelake.session import read_table

BUCKETS = 10_000
#: Shorter documents are weighed but never drawn.
MIN_WORDS = 20
#: Share of the documents long enough that is drawn.
PERCENT = 25
SEED = 7

#: Bytes to words: A-Z become a-z, digits and everything beyond ASCII stay, all else separates.
_WORD_BYTES = bytes(b if b >= 128 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))
_CHUNK_BYTES = 1 << 20


def _pieces(texts: Iterable[bytes | None]) -> Iterator[tuple[int, bytes, bool]]:
    """Rows (number of the text, its words joined by spaces, whether the first word was there before).

    A very long text comes in pieces, each starting with the last word of the one before.
    """
    for row, text in enumerate(texts):
        last = []
        for piece in slices((text or b"").translate(_WORD_BYTES)):
            words = b" ".join(last + piece.split())
            if words:
                yield row, words, bool(last)
                last = [words[words.rfind(b" ") + 1 :]]


def _chunks(texts: Iterable[bytes | None]) -> Iterator[list[tuple[int, bytes, bool]]]:
    chunk, size = [], 0
    for piece in _pieces(texts):
        chunk.append(piece)
        size += len(piece[1])
        if size >= _CHUNK_BYTES:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def feature_buckets(texts: Iterable[bytes | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The features of all texts in parts: the number of the text and the bucket of each feature."""
    for chunk in _chunks(texts):
        rows, words, carried = zip(*chunk)
        counts = np.array([w.count(b" ") + 1 for w in words])
        piece = np.repeat(np.arange(len(chunk)), counts)
        single, pair = word_and_pair_checksums(np.frombuffer(b" ".join(words) + b" ", np.uint8))
        new = np.ones(len(piece), bool)
        new[(np.cumsum(counts) - counts)[np.array(carried)]] = False
        together = piece[1:] == piece[:-1]
        crc = np.concatenate([single[new], pair[together]])
        yield np.array(rows)[np.concatenate([piece[new], piece[1:][together]])], (crc % BUCKETS).astype(np.int64)


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for _, buckets in feature_buckets(x.as_py() for x in batch.column(0)):
            counts += np.bincount(buckets, minlength=BUCKETS)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all ``text`` fall into each bucket."""
    found = texts.select(F.col("text").cast("binary")).mapInArrow(_count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(BUCKETS)
    for row in found.collect():  # never more than BUCKETS rows
        counts[row.bucket] = row.n
    return counts


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousand times the log ratio of a bucket's share in the target to its share in the documents."""
    ratio = (target + 1) * (documents.sum() + BUCKETS) / ((documents + 1) * (target.sum() + BUCKETS))
    return np.floor(1000 * np.log(ratio))


def weights(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """Rows (doc_id, n_words, n_features, weight), one for each of ``docs``."""

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            count, total = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows)
            for rows, buckets in feature_buckets(x.as_py() for x in batch.column(1)):
                count += np.bincount(rows, minlength=batch.num_rows)
                total += np.bincount(rows, gains[buckets], batch.num_rows)
            mean = total.astype(np.int64) // np.maximum(count, 1)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array((count + 1) // 2), pa.array(count), pa.array(mean)], ["doc_id", "n_words", "n_features", "weight"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def importance(spark: SparkSession, docs: DataFrame, target: DataFrame, percent: int = PERCENT, seed: int = SEED) -> DataFrame:
    """Weigh every document by its likeness to ``target`` and draw ``percent`` of them.

    ``docs`` needs ``doc_id`` and ``text``, ``target`` needs ``text``; other
    columns are ignored. Returns one row per row of ``docs``: ``doc_id``,
    ``n_features``, ``weight``, ``score`` (weight with noise that depends only
    on ``seed`` and doc_id) and ``rank`` (1 for the highest score, null for
    documents not drawn).

    Null texts and texts without words have no features, weigh 0 and are never
    drawn. Equal scores are ranked by doc_id. Rows that repeat a doc_id are
    drawn on their own. Without documents the result is empty; without target
    texts rare words weigh most.
    """
    found = weights(docs, bucket_gains(bucket_counts(docs), bucket_counts(target)))
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("long") + 0.5) / (1 << 32)
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    scored = stored(spark, found.withColumn("score", F.col("weight") + noise), "resampling/scores")

    # Scores are whole numbers in a narrow range, so their counts give every score's first rank.
    long_enough = F.col("n_words") >= MIN_WORDS
    by_score = scored.filter(long_enough).groupBy("score").agg(F.count("*").alias("n"))
    above = F.sum("n").over(Window.orderBy(F.desc("score"))) - F.col("n")
    firsts = by_score.select(F.col("score").alias("at"), above.alias("above"), F.floor(F.sum("n").over(Window.partitionBy()) * percent / 100).alias("wanted"))
    firsts = firsts.filter("above < wanted")
    place = F.row_number().over(Window.partitionBy("score", "above").orderBy(F.asc_nulls_last("doc_id"), "n_features", "weight"))
    ranked = scored.join(F.broadcast(firsts), long_enough & (F.col("score") == F.col("at")), "left").withColumn("place", F.col("above") + place)
    return ranked.select("doc_id", "n_features", "weight", "score", F.when(F.col("place") <= F.col("wanted"), F.col("place")).alias("rank"))


def resample(spark: SparkSession, docs: DataFrame, target: DataFrame, percent: int = PERCENT, seed: int = SEED) -> DataFrame:
    """The rows of ``docs`` whose doc_id ``importance`` draws, with all their columns."""
    drawn = importance(spark, docs, target, percent, seed).filter("rank is not null").select(F.col("doc_id").alias("_drawn")).distinct()
    return docs.join(drawn, docs["doc_id"] == drawn["_drawn"], "left_semi")


def document_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ``documents``, drawn by their likeness to the ``benchmark`` texts."""
    return importance(spark, read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
