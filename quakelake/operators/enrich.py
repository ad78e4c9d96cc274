"""Enrichment of cleaned events into gold rows, and the gold reports.

Gold = newest revision per event, kept after a start time, with the country of
the nearest gazetteer place and a significance class. The only shuffle is the
de-duplication by id (partially aggregated before the exchange); the country
join broadcasts a size-checked candidate index, so events stay where they are.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quakelake.functions.columns import CLASS_HIGH, SIG_HIGH, SIG_LOW, significance_class, utc_date
from quakelake.operators.clean import cap_rows, time_window
from quakelake.operators.dedupe import latest_in_window, latest_revisions
from quakelake.operators.geocode import PLANAR, reverse_geocode
from quakelake.schemas import GOLD_COLUMNS

Instant = str | dt.date | dt.datetime


def classify_significance(
    df: DataFrame,
    low: int = SIG_LOW,
    high: int = SIG_HIGH,
    null_class: str | None = CLASS_HIGH,
    sig: str = "sig",
    out: str = "sig_class",
) -> DataFrame:
    """Add the significance band of ``sig`` as ``out`` (see ``significance_class``)."""
    return df.withColumn(out, significance_class(sig, low, high, null_class))


def to_gold(
    silver: DataFrame,
    places: DataFrame,
    start: Instant | None = None,
    end: Instant | None = None,
    limit: int | None = None,
    metric: str = PLANAR,
    dedupe: bool = True,
) -> DataFrame:
    """Cleaned log to gold rows, one per kept event id.

    Revisions are reduced first, since a newer revision can move ``time``
    across the window bound; then the window ``start < time <= end`` is
    applied, optionally capped at ``limit`` rows in (time, id) order. With a
    window, only events with a revision inside it are reduced (see
    ``latest_in_window``). The candidate index is built from the cells of the
    raw rows (those inside the window when there is one), so the
    de-duplicated events are computed once, inside the join's stage.
    """
    cells = silver
    if start is None:
        events = latest_revisions(silver) if dedupe else silver
    else:
        window = time_window(start, end)
        events = latest_in_window(silver, window) if dedupe else silver.where(window)
        # Every kept event is a revision inside the window, so the window's rows cover its cells.
        cells = silver.where(window)
    if limit is not None:
        events = cap_rows(events, limit)
    gold = reverse_geocode(events, places, metric=metric, cells_from=cells)
    return classify_significance(gold).select(*GOLD_COLUMNS)


def country_class_report(
    silver: DataFrame,
    places: DataFrame,
    start: Instant,
    end: Instant | None = None,
    metric: str = PLANAR,
) -> DataFrame:
    """Events per (country, class) in the window, from the cleaned log.

    Only the columns the report reads travel through the de-duplication
    shuffle; among differing rows that tie on ``updated`` any one may win, so
    dropping the other columns first does not change what is counted."""
    needed = silver.select("id", "longitude", "latitude", "sig", "mag", "time", "updated")
    window = time_window(start, end)
    events = latest_in_window(needed, window)
    located = reverse_geocode(events, places, metric=metric, cells_from=needed.where(window))
    return gold_report(classify_significance(located))


def gold_report(gold: DataFrame, by: Sequence[str] = ("country_code", "sig_class")) -> DataFrame:
    """Event count and largest magnitude and significance per group."""
    return gold.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_events"),
        F.max("mag").alias("max_mag"),
        F.max("sig").alias("max_sig"),
    )


def gold_report_by_day(gold: DataFrame) -> DataFrame:
    """Per UTC event date and class: count, largest and mean magnitude, largest significance."""
    return (
        gold.withColumn("event_date", utc_date("time"))
        .groupBy("event_date", "sig_class")
        .agg(
            F.count(F.lit(1)).alias("n_events"),
            F.max("mag").alias("max_mag"),
            F.max("sig").alias("max_sig"),
            F.avg("mag").alias("mean_mag"),
        )
    )


def rolling_activity(gold: DataFrame, days: int = 7, by: str = "country_code") -> DataFrame:
    """Per group and UTC event date with events: that day's event count and
    largest magnitude, and both over the trailing ``days`` days (the date and
    the ``days - 1`` before it; days without events count as zero).

    Rows are first reduced to one per (group, date) by a partially aggregated
    group-by, so the window sees one row per group and active day: a group
    holding a third of all events is still only a few thousand rows in its
    window partition, whatever the data size."""
    daily = (
        gold.withColumn("event_date", utc_date("time"))
        .groupBy(by, "event_date")
        .agg(F.count(F.lit(1)).alias("n_events"), F.max("mag").alias("max_mag"))
    )
    trailing = Window.partitionBy(by).orderBy(F.unix_date("event_date")).rangeBetween(-(days - 1), 0)
    return daily.select(
        by,
        "event_date",
        "n_events",
        "max_mag",
        F.sum("n_events").over(trailing).alias(f"n_events_{days}d"),
        F.max("max_mag").over(trailing).alias(f"max_mag_{days}d"),
    )


def magnitude_quantiles(
    df: DataFrame,
    by: str = "country_code",
    quantiles: Sequence[float] = (0.5, 0.9, 0.99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate magnitude quantiles per group with a mergeable sketch.

    ``percentile_approx`` keeps a bounded-size summary per group and task,
    merged after the shuffle, so a group holding a third of all rows never
    gathers its values in one place. Its rank error is at most ``1/accuracy``
    of the group size. ``n`` is the exact row count.
    """
    mag = F.col("mag").cast("double")
    rows = df.where(F.col("mag").isNotNull())
    q = F.percentile_approx(mag, list(quantiles), accuracy)
    names = [f"p{round(p * 100)}" for p in quantiles]
    out = rows.groupBy(by).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select(by, "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
