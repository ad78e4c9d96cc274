"""Resolves the different ids under which networks list the same event."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quakelake.operators.components import components
from quakelake.session import stored


def event_keys(features: DataFrame) -> DataFrame:
    """One row per id of the landed features or their lists of ids.

    Each feature states that its ``id`` and the comma-separated ``properties.ids``
    name one event; the statements of all rows hold together. Returns ``id``,
    ``event_key`` (the event's smallest id), ``n_ids`` of the event and ``landed``,
    true if a feature has the id as its own. Empty items and NULLs name nothing."""
    listed = F.filter(F.split("properties.ids", ","), lambda item: item != "")
    statements = features.select("id", F.coalesce(listed, F.array().cast("array<string>")).alias("listed")).distinct()
    named = statements.select(F.coalesce("id", F.get("listed", F.lit(0))).alias("a"), "id", "listed").where("a is not null")
    # A statement links its first id to all others; ids without others link to themselves.
    links = named.select("a", "id", F.explode(F.concat(F.array("a"), "listed")).alias("b"))
    links = stored(links.select("a", "b", F.col("b").eqNullSafe(F.col("id")).alias("own")), "identity/links")
    ids = links.groupBy(F.col("b").alias("id")).agg(F.max("own").alias("landed"))
    groups = components(links.select("a", "b")).withColumnRenamed("key", "id")
    keyed = stored(ids.join(groups, "id", "left").select("id", F.coalesce("group", "id").alias("event_key"), "landed"), "identity/keys")
    sizes = keyed.groupBy("event_key").agg(F.count("*").alias("n_ids"))
    return keyed.join(sizes, "event_key").select("id", "event_key", "n_ids", "landed")
