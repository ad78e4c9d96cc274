"""Benchmark decontamination: test items found inside training documents.

An item is leaked by a document that holds at least 80 percent of the item's
five-word shingles. Items are short and documents long, so the two sets are
never alike; what can be searched is whether the item's own min-hashes are
members of the document's set. Each item is represented by the shingles that
are its minima under a few permutations. If a document holds a share c of the
item, each representative is in the document with probability c. Items are
partitioned by size: small ones are represented by all of their shingles, larger
ones by a fixed number of minima, so long items don't fill the index.

Documents that hold a representative are then checked exactly: their distinct
shingles are matched with all shingles of the candidate items.

Everything is DataFrame functions; words are lower-cased and stripped of
everything but letters and digits, so punctuation and line breaks hide nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quakelake.llm.tables import stored
from quakelake.session import read_table

WIDTH = 5
MIN_PERCENT = 80
#: Items with at most this many shingles are represented by all of them.
SMALL_ITEM = 8
#: Larger items are represented by their minima under this many permutations.
PERMUTATIONS = 12
#: Up to this many index rows (two numbers each) are sent to every executor.
BROADCAST_ROWS = 1_000_000


def words(text: Column) -> Column:
    """The lower-case runs of letters, marks and digits of ``text``."""
    plain = F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}\p{N}]+", " "))
    return F.when(plain == "", F.array().cast("array<string>")).otherwise(F.split(plain, " "))


def shingles(text: Column, *widths: int) -> Column:
    """One hash per window of five consecutive words of ``text``, or of the given ``widths``; none for a shorter text."""
    hashed = F.transform(words(text), lambda w: F.xxhash64(w))

    def windows(list_: Column, width: int) -> Column:
        return F.when(
            F.size(list_) >= width,
            F.transform(F.sequence(F.lit(1), F.size(list_) - width + 1), lambda i: F.xxhash64(*[F.element_at(list_, i + k) for k in range(width)])),
        ).otherwise(F.array().cast("array<bigint>"))

    # A one-element transform names the word hashes, so they are computed once.
    return F.transform(F.array(hashed), lambda list_: F.concat(*[windows(list_, w) for w in widths or [WIDTH]]))[0]


def item_shingles(items: DataFrame) -> DataFrame:
    """Rows (item_id, shingle, n_shingles, width): the distinct shingles of every
    item. An item under five words is one shingle of all its words."""
    text, width = F.col("text"), F.least(F.size(words(F.col("text"))), F.lit(WIDTH))
    short = F.coalesce(*[F.when(F.col("width") == w, shingles(text, w)) for w in range(1, WIDTH)], shingles(text))
    sets = items.select("item_id", "text", width.alias("width")).select("item_id", "width", F.array_distinct(short).alias("all"))
    return sets.select("item_id", F.explode("all").alias("shingle"), F.size("all").alias("n_shingles"), "width")


def representatives(items: DataFrame) -> DataFrame:
    """Rows (item_id, shingle) to look for in documents, by the item's size partition."""
    small = items.filter(F.col("n_shingles") <= SMALL_ITEM).select("item_id", "shingle")
    minima = [F.min_by("shingle", F.xxhash64(F.lit(i), "shingle")) for i in range(PERMUTATIONS)]
    large = items.filter(F.col("n_shingles") > SMALL_ITEM).groupBy("item_id").agg(F.array_distinct(F.array(*minima)).alias("all"))
    return small.union(large.select("item_id", F.explode("all")))


def _small(df: DataFrame) -> DataFrame:
    """``df``, sent to every executor if it was counted to be small enough."""
    return F.broadcast(df) if df.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else df


def leaks(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, min_percent: int = MIN_PERCENT) -> DataFrame:
    """Pairs (doc_id, item_id) where a document holds at least ``min_percent`` of
    an item's shingles, with ``n_shared`` and ``n_shingles`` of the item.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and
    ``text``; other columns are ignored. Null texts hold nothing, and items
    without words are in nothing. Items under five words are found where all
    their words follow each other. Rows without an id are skipped, and rows that
    repeat an id count as one document or item.
    """
    items = stored(spark, item_shingles(benchmark.filter("item_id is not null")), "decontamination/items")
    index = stored(spark, representatives(items).distinct(), "decontamination/index")
    texts = docs.filter("doc_id is not null").select("doc_id", "text")
    # At most five widths, and for ordinary items only one.
    held_shingles = shingles(F.col("text"), *sorted({WIDTH, *(r["width"] for r in items.select("width").distinct().collect())}))
    found = texts.select("doc_id", F.explode(held_shingles).alias("shingle"))
    candidates = stored(spark, found.join(_small(index.select("shingle").distinct()), "shingle").distinct().join(index, "shingle").select("doc_id", "item_id").distinct(), "decontamination/candidates")
    suspects = _small(candidates.select("doc_id").distinct())
    held = texts.join(suspects, "doc_id", "left_semi").select("doc_id", F.explode(F.array_distinct(held_shingles)).alias("shingle"))
    shared = held.join(_small(items), "shingle").groupBy("doc_id", "item_id", "n_shingles").agg(F.count_distinct("shingle").alias("n_shared"))
    return shared.join(candidates, ["doc_id", "item_id"], "left_semi").filter(100 * F.col("n_shared") >= min_percent * F.col("n_shingles")).select("doc_id", "item_id", "n_shared", "n_shingles")


def clean(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, min_percent: int = MIN_PERCENT) -> DataFrame:
    """The rows of ``docs`` that leak no item, with all their columns.

    Items under five words are common in ordinary text, so no document goes for them."""
    benchmark = benchmark.filter(F.size(words(F.col("text"))) >= WIDTH)
    leaked = stored(spark, leaks(spark, docs, benchmark, min_percent).select(F.col("doc_id").alias("_leaked")).distinct(), "decontamination/leaked")
    return docs.join(_small(leaked), docs["doc_id"] == leaked["_leaked"], "left_anti")


def leaked_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items of ``benchmark`` found in ``documents``."""
    return leaks(spark, read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
