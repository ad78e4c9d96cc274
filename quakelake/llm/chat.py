"""Chat formatting of logged conversations, without the snapshots that longer ones repeat.

A log that saves a conversation after every turn holds each of its prefixes
too. Every turn hashes with its number, and the hashes of the turns so far
combine into a rolling prefix hash. A conversation whose last hash is the prefix
hash of a longer one is a snapshot of it and is dropped; of equal conversations
the one with the smallest id stays. What is left is rendered as chat text.

Turns are handled in blocks of ``BLOCK_TURNS``, so a conversation of any length
spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quakelake.llm.tables import stored
from quakelake.session import read_table

BLOCK_TURNS = 256
TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


def _turns(conversations: DataFrame) -> DataFrame:
    turn = F.coalesce(F.col("turn").cast("long"), F.lit(0).cast("long"))
    role, text = F.coalesce(F.lower("role"), F.lit("unknown")), F.coalesce(F.col("text"), F.lit(""))
    return conversations.filter("conv_id is not null").select("conv_id", turn.alias("turn"), F.floor(turn / BLOCK_TURNS).alias("part"), role.alias("role"), text.alias("text"))


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """Rows (conv_id, part, turn, prefix, last): the hash of all turns up to this one, and the last turn's number."""
    hashed = turns.select("conv_id", "part", "turn", F.xxhash64("turn", "role", "text").alias("hash")).distinct()
    one = hashed.groupBy("conv_id", "part", "turn").agg(F.bit_xor("hash").alias("hash"))
    blocks = one.groupBy("conv_id", "part").agg(F.bit_xor("hash").alias("all"), F.max("turn").alias("end"))
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("conv_id", "part", F.coalesce(F.bit_xor("all").over(earlier), F.lit(0)).alias("before"), F.max("end").over(Window.partitionBy("conv_id")).alias("last"))
    sofar = Window.partitionBy("conv_id", "part").orderBy("turn").rowsBetween(Window.unboundedPreceding, 0)
    return one.join(blocks, ["conv_id", "part"]).select("conv_id", "part", "turn", F.col("before").bitwiseXOR(F.bit_xor("hash").over(sofar)).alias("prefix"), "last")


def longest_conversations(prefixes: DataFrame) -> DataFrame:
    """The conv_ids that no longer or equal conversation repeats."""
    whole = prefixes.filter("turn = last").groupBy("turn", "prefix").agg(F.min("conv_id").alias("conv_id"))
    inner = prefixes.filter("turn < last").select("turn", "prefix").distinct()
    return whole.join(inner, ["turn", "prefix"], "left_anti").select("conv_id")


def rendered(role: Column, text: Column) -> Column:
    """One turn as chat text. Markers inside a text are broken up, so it can't start a turn of its own."""
    plain = F.replace(text, F.lit("<|im_"), F.lit("<| im_"))
    return F.concat(F.lit(TURN_START), role, F.lit("\n"), plain, F.lit(TURN_END + "\n"))


def format_chats(spark: SparkSession, conversations: DataFrame) -> DataFrame:
    """The conversations that are no snapshot of another, as chat text.

    Needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. Returns (conv_id, part, n_turns, text); a conversation of over
    ``BLOCK_TURNS`` turns has several parts. Their texts, joined in the order of
    ``part`` with nothing between, are the whole conversation.

    Repeated rows count once. A null role is ``unknown``, a null text is empty, a
    null turn is turn 0; different rows with one turn number follow each other by
    role and text. Rows without a conv_id are skipped.
    """
    turns = _turns(conversations)
    prefixes = stored(spark, prefix_hashes(turns), "chat/prefixes")
    parts = prefixes.select("conv_id", "part").distinct().join(longest_conversations(prefixes), "conv_id", "left_semi")
    ordered = F.sort_array(F.collect_set(F.struct("turn", "role", "text")))
    return (
        turns.join(parts, ["conv_id", "part"], "left_semi")
        .groupBy("conv_id", "part")
        .agg(ordered.alias("turns"))
        .select("conv_id", "part", F.size("turns").cast("long").alias("n_turns"), F.array_join(F.transform("turns", lambda t: rendered(t["role"], t["text"])), "").alias("text"))
    )


def conversation_chats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chat text of all ``conversations``."""
    return format_chats(spark, read_table(spark, tables_dir, "conversations"))
