"""Groups of keys that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quakelake.session import stored


def components(links: DataFrame) -> DataFrame:
    """Rows (key, group) for every key of ``links`` (a, b): the smallest key that
    links lead to.

    Every round joins the keys' neighbours to the smallest key around them, first
    those after it, then those before it, which halves long chains. A round only
    groups and joins links, so no group is ever held in one place. Null keys and
    links of a key to itself are ignored."""
    edges = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "components/links")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        # Larger neighbours of a key go to the smallest key around it.
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        # Then a key and its smaller neighbours go to the smallest of these.
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a")
        moved = small.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = stored(moved.union(small.select("a", F.col("least").alias("b"))).distinct(), "components/links")
        # Unchanged links are stars around the smallest key of their group.
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("key"), F.col("b").alias("group")).union(edges.select("b", "b").distinct())
        before = state
