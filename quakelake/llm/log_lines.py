"""Line de-duplication with a log-template tree.

Lines that documents share are often not equal: a date, a version or a name
changes. As in log parsing, every line goes down a tree of fixed depth: by its
number of words, then by its leading words, with fields that hold digits
already general. Among the lines of a leaf, a word stays in the template if
enough documents have it at its place, and becomes general if not. Templates
that recur across documents are dropped from all but the first of them.

Short lines have no general fields but those that hold digits, and these only
beside two other words. They must recur more often than their words would meet
by chance.

Equal lines are one row before anything is compared, so a line that a third of
all documents share costs no more than a rare one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quakelake.llm.tables import discard, small, stored
from quakelake.session import read_table

LEADING_WORDS = 3
#: In shorter lines only fields that hold digits can be general.
MIN_WORDS = 5
#: A shorter line keeps its digits unless it has this many words without any.
MIN_PLAIN_WORDS = 2
#: A template recurs if at least this many documents have it.
MIN_DOCUMENTS = 5
#: At least this share of a template's words must be fixed.
MIN_FIXED_PERCENT = 70
#: A short line recurs if, besides, it has this many times the documents expected by chance.
CHANCE_FACTOR = 3
#: Up to this many recurring lines (a few numbers each) are sent to every executor.
BROADCAST_ROWS = 1_000_000
FIELD = "<*>"
# Tried only where a word starts, so a very long word is read once.
_HOLDS_DIGIT = r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D0-9]*+[0-9][^\x20\x09-\x0D]*+"


def _n_words(line: Column) -> Column:
    """Words of a line that has single spaces between them."""
    return F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit(""))) + 1


def placed_lines(docs: DataFrame) -> DataFrame:
    """Every line of ``docs`` (doc_id, version, text) that has a word: rows (doc_id,
    version, place, line, n_words, leaf, key), where ``place`` counts from 0.

    Lines have single spaces between their words, and words that hold a digit are
    general fields. A short line with fewer than two other words keeps its digits.
    """
    lines = docs.select("doc_id", "version", F.posexplode(F.split("text", "\n")).alias("place", "line")).filter(F.col("line").rlike(r"[^\x20\x09-\x0D]"))
    # Most white space is a single space already, and most lines hold no digit.
    words = F.trim(F.regexp_replace("line", r"[\x09-\x0D][\x20\x09-\x0D]*+|\x20[\x20\x09-\x0D]++", " "))
    lines = lines.withColumn("line", words).withColumn("n_words", _n_words(F.col("line")))
    general = F.when(F.col("line").rlike("[0-9]"), F.regexp_replace("line", _HOLDS_DIGIT, FIELD)).otherwise(F.col("line"))
    plain = F.size(F.filter(F.split("general", " "), lambda w: w != FIELD))
    line = F.when((F.col("n_words") >= MIN_WORDS) | (plain >= MIN_PLAIN_WORDS), F.col("general")).otherwise(F.col("line"))
    leaf = F.xxhash64("n_words", F.substring_index("line", " ", LEADING_WORDS))
    return lines.withColumn("general", general).withColumn("line", line).drop("general").select("*", leaf.alias("leaf"), F.xxhash64("line").alias("key"))


def _sent(df: DataFrame) -> DataFrame:
    """``df``, sent to every executor if it was counted to be small enough."""
    return F.broadcast(df) if small(df, BROADCAST_ROWS) else df


def short_templates(lines: DataFrame, min_documents: int) -> DataFrame:
    """Rows (key, template) of the short ``lines`` that recur beyond chance."""
    counted = lines.filter(F.col("n_words") < MIN_WORDS).groupBy("key", "line").agg(F.count_distinct("doc_id").alias("documents"))
    words = counted.select("key", "documents", F.explode(F.split("line", " ")).alias("word"))
    common = words.groupBy("word").agg(F.sum("documents").alias("having"))
    totals = counted.agg(F.sum("documents").alias("lines"), F.sum(F.col("documents") * F.size(F.split("line", " "))).alias("words"))
    chance = (
        words.filter(F.col("documents") >= min_documents)
        .join(common, "word")
        .crossJoin(F.broadcast(totals))
        .groupBy("key", "documents", "lines")
        .agg(F.exp(F.sum(F.log(F.col("having") / F.col("words")))).alias("share"))
    )
    return chance.filter(F.col("documents") >= min_documents + CHANCE_FACTOR * F.col("lines") * F.col("share")).select("key", F.col("key").alias("template"))


def long_templates(spark: SparkSession, lines: DataFrame, min_documents: int) -> DataFrame:
    """Rows (key, template) of the ``lines`` of five words and more whose leaf enough documents share."""
    long = lines.filter(F.col("n_words") >= MIN_WORDS)
    counted = long.select("leaf", "doc_id").distinct().groupBy("leaf").agg(F.count("*").alias("documents"))
    shared = stored(spark, counted.filter(F.col("documents") >= min_documents).select("leaf"), "log-lines/leaves")

    # One row per different line, with the number of documents that have it.
    found = long.select("leaf", "key", "line", "doc_id").join(_sent(shared), "leaf")
    different = stored(spark, found.groupBy("leaf", "key", "line").agg(F.count_distinct("doc_id").alias("documents")), "log-lines/different")
    at = different.select("leaf", "key", "documents", F.posexplode(F.split("line", " ")).alias("place", "word"))
    fixed = at.groupBy("leaf", "place", "word").agg(F.sum("documents").alias("having")).filter(F.col("having") >= min_documents).select("leaf", "place", "word", F.lit(True).alias("fixed"))
    word = F.when(F.col("fixed") & (F.col("word") != FIELD), F.col("word")).otherwise(FIELD)
    return (
        at.join(fixed, ["leaf", "place", "word"], "left")
        .groupBy("leaf", "key")
        .agg(F.sort_array(F.collect_list(F.struct("place", word.alias("word")))).alias("words"))
        .filter(100 * F.size(F.filter("words", lambda w: w["word"] != FIELD)) >= MIN_FIXED_PERCENT * F.size("words"))
        .select("key", F.xxhash64("leaf", F.col("words.word")).alias("template"))
    )


def recurring_lines(spark: SparkSession, docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Rows (doc_id, version, place) of the lines to drop from each text of ``docs`` (doc_id, version, text)."""
    lines = stored(spark, placed_lines(docs), "log-lines/lines")
    templates = stored(spark, long_templates(spark, lines, min_documents).union(short_templates(lines, min_documents)), "log-lines/templates")
    placed = stored(spark, lines.select("doc_id", "version", "place", "key").join(_sent(templates), "key").drop("key"), "log-lines/placed")
    discard(spark, lines)
    documents = placed.select("template", "doc_id").distinct().groupBy("template").agg(F.count("*").alias("documents"), F.min("doc_id").alias("first"))
    recurring = stored(spark, documents.filter(F.col("documents") >= min_documents).select("template", "first"), "log-lines/recurring")
    return placed.join(_sent(recurring), "template").filter("doc_id != first").select("doc_id", "version", "place")


def _without(lines: Column, drop: Column) -> Column:
    """The text of ``lines`` whose places are not in ``drop``."""
    places = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), drop)
    return F.array_join(F.transform(places, lambda i: F.get(lines, i)), "\n")


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``text`` without recurring lines, and ``n_dropped``.

    Needs ``doc_id`` and ``text``; other columns are ignored. The document with
    the smallest id keeps its recurring lines, so nothing is lost altogether.
    Null texts stay null, and rows without a doc_id stay as they are. Rows that
    repeat a doc_id count as one document.
    """
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("version"))
    known = texts.filter("doc_id is not null")
    drops = recurring_lines(spark, known, min_documents).groupBy("doc_id", "version").agg(F.collect_set("place").alias("drop"))
    joined = texts.join(drops, ["doc_id", "version"], "left")
    kept = F.transform(F.array(F.split("text", "\n")), lambda lines: _without(lines, F.col("drop")))[0]
    return joined.select(
        "doc_id",
        F.when(F.col("drop").isNull(), F.col("text")).otherwise(kept).alias("text"),
        F.when(F.col("drop").isNull(), 0).otherwise(F.size("drop")).cast("long").alias("n_dropped"),
    )


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ``documents`` without the lines that recur across them."""
    return drop_recurring_lines(spark, read_table(spark, tables_dir, "documents"))
