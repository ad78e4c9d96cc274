"""The enriched events as they were known at any past moment."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quakelake.functions.columns import coordinate, epoch_millis_to_timestamp, significance_class, utc_timestamp
from quakelake.operators.geocode import reverse_geocode
from quakelake.session import stored


def _known(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


def versions(features: DataFrame, places: DataFrame) -> DataFrame:
    """Every version of every event with the period in which it was the current one.

    A landed feature is known from ``landed_at`` on. The current version of an event is
    the known one with the greatest ``updated``, and of equal ones the first that landed
    (then the greatest magnitude, significance, time, longitude, latitude; missing
    values lose). ``valid_to`` is NULL for the versions that are current today. Missing
    coordinates and times are 0, as in the cleaned log; ``country_code`` and
    ``sig_class`` are those of the gold table.

    Repeated landings of a revision are reduced to the first before anything is sorted,
    so only an event's real revisions come together."""
    p, lon, lat = F.col("properties"), coordinate("geometry.coordinates", 0), coordinate("geometry.coordinates", 1)
    values = [p["mag"].alias("mag"), p["sig"].alias("sig"), p["time"].alias("time"), lon.alias("longitude"), lat.alias("latitude")]
    order = [(-F.unix_micros("landed_at")).alias("first"), _known(p["mag"]).alias("o1"), p["sig"].alias("o2"), p["time"].alias("o3"), _known(lon).alias("o4"), _known(lat).alias("o5")]
    row = F.struct(*order, F.struct("landed_at", *values).alias("row"))
    revisions = features.groupBy("id", p["updated"].alias("updated")).agg(F.max(row)["row"].alias("row"))
    # Of revisions that land together only the newest is ever current.
    landings = revisions.groupBy("id", F.col("row.landed_at").alias("valid_from")).agg(F.max(F.struct("updated", "row")).alias("newest"))

    in_order = Window.partitionBy("id").orderBy("valid_from")
    oldest = F.lit(-(2**63))
    updated = F.coalesce("newest.updated", oldest)
    before = F.max(updated).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    current = landings.withColumn("replaces", before.isNull() | (updated > before)).where("replaces")
    found = stored(
        current.select(
            "id",
            "valid_from",
            F.lead("valid_from").over(in_order).alias("valid_to"),
            epoch_millis_to_timestamp("newest.updated").alias("updated"),
            epoch_millis_to_timestamp(F.coalesce("newest.row.time", F.lit(0))).alias("time"),
            F.coalesce("newest.row.longitude", F.lit(0.0)).alias("longitude"),
            F.coalesce("newest.row.latitude", F.lit(0.0)).alias("latitude"),
            "newest.row.mag",
            "newest.row.sig",
        ),
        "history/versions",
    )
    return reverse_geocode(found, places).withColumn("sig_class", significance_class("sig"))


def as_known_at(versions: DataFrame, moment: str | dt.date | dt.datetime) -> DataFrame:
    """The gold table as it was known at ``moment`` (UTC): one version per event that had landed by then."""
    at = utc_timestamp(moment)
    return versions.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).drop("valid_from", "valid_to")


def as_known_when(rows: DataFrame, versions: DataFrame, moment: str, key: str = "id") -> DataFrame:
    """Adds to every row the version of its event that was current at the row's own
    ``moment``, as struct ``known`` (NULL if the event had not landed yet).

    Rows meet only the versions of their own event."""
    facts = versions.select(F.col(key).alias("_key"), "valid_from", "valid_to", F.struct(*[c for c in versions.columns if c != key]).alias("known"))
    valid = (F.col("valid_from") <= F.col(moment)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col(moment)))
    return rows.join(facts, (F.col(key) == F.col("_key")) & valid, "left").drop("_key", "valid_from", "valid_to")
