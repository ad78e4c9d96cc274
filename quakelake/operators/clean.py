"""Row-level cleaning of landed features into the cleaned event log.

Every step is a narrow projection or filter: no shuffle, and Catalyst collapses
the chain into one projection over the scan, pruning the nested fields it does
not read.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quakelake.functions.columns import (
    coordinate,
    epoch_millis_to_timestamp,
    utc_timestamp,
)
from quakelake.schemas import FLOAT_COLUMNS, SILVER_COLUMNS

FILL_COLUMNS = ("longitude", "latitude", "time")


def flatten_features(features: DataFrame) -> DataFrame:
    """Pick the eleven cleaned fields out of nested features, renaming ``place``.

    Coordinates are taken by position (longitude, latitude, depth) and are
    NULL, never an error, when the geometry, the array or the element is
    missing. Times stay epoch milliseconds; every other field is dropped."""
    coords = F.col("geometry.coordinates")
    return features.select(
        F.col("id").cast("string").alias("id"),
        coordinate(coords, 0).cast("double").alias("longitude"),
        coordinate(coords, 1).cast("double").alias("latitude"),
        coordinate(coords, 2).cast("double").alias("elevation"),
        F.col("properties.title").alias("title"),
        F.col("properties.place").alias("place_description"),
        F.col("properties.sig").cast("bigint").alias("sig"),
        F.col("properties.mag").cast("double").alias("mag"),
        F.col("properties.magType").alias("magType"),
        F.col("properties.time").cast("bigint").alias("time"),
        F.col("properties.updated").cast("bigint").alias("updated"),
    )


def fill_missing(df: DataFrame, cols: Sequence[str] = FILL_COLUMNS, value: int = 0) -> DataFrame:
    """Replace NULL with ``value`` in ``cols`` only. NaN is left alone, unlike
    ``fillna``; an empty ``cols`` changes nothing."""
    if not cols:
        return df
    types = dict(df.dtypes)
    return df.withColumns(
        {c: F.coalesce(F.col(c), F.lit(value).cast(types[c])) for c in cols}
    )


def to_timestamps(df: DataFrame, cols: Sequence[str] = ("time", "updated")) -> DataFrame:
    """Convert epoch-millisecond columns to timestamps, exact to the millisecond."""
    return df.withColumns({c: epoch_millis_to_timestamp(c) for c in cols})


def to_silver(features: DataFrame) -> DataFrame:
    """Landed features to cleaned rows: flatten, zero-fill coordinates and
    time, convert times. Keeps the row count (duplicates and revisions stay)."""
    return to_timestamps(fill_missing(flatten_features(features)))


def events_after(
    df: DataFrame,
    start: str | dt.date | dt.datetime,
    end: str | dt.date | dt.datetime | None = None,
    time_col: str = "time",
) -> DataFrame:
    """Keep rows with ``start < time`` and, when given, ``time <= end``.

    The half-open bounds make consecutive windows tile with no row twice. A
    date means its midnight UTC. The comparison is against a typed literal, so
    it is pushed down to the Parquet scan."""
    return df.where(time_window(start, end, time_col))


def time_window(
    start: str | dt.date | dt.datetime,
    end: str | dt.date | dt.datetime | None = None,
    time_col: str = "time",
) -> Column:
    """The predicate ``start < time`` (and ``time <= end`` when given)."""
    cond = F.col(time_col) > utc_timestamp(start)
    if end is not None:
        cond = cond & (F.col(time_col) <= utc_timestamp(end))
    return cond


def lookback_start(run_date: dt.date | str | None = None, days: int = 1) -> dt.datetime:
    """Midnight UTC ``days`` before ``run_date`` (default: today in UTC)."""
    if run_date is None:
        run_date = dt.datetime.now(dt.timezone.utc).date()
    elif isinstance(run_date, str):
        run_date = dt.date.fromisoformat(run_date)
    elif isinstance(run_date, dt.datetime):
        run_date = run_date.date()
    d = run_date - dt.timedelta(days=days)
    return dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc)


def events_since(df: DataFrame, run_date: dt.date | str | None = None, days: int = 1) -> DataFrame:
    """Events strictly after midnight UTC ``days`` before the run date."""
    return events_after(df, lookback_start(run_date, days))


def cap_rows(df: DataFrame, n: int = 200, order_by: Sequence[str] = ("time", "id")) -> DataFrame:
    """The first ``n`` rows in a total order (planned as a top-k, not a sort)."""
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in order_by]).limit(n)


def require_not_null(df: DataFrame, cols: Sequence[str] = ("sig_class",)) -> DataFrame:
    """Drop rows with a NULL in any of ``cols`` (the serving NOT NULL rule)."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def narrow_floats(df: DataFrame, cols: Sequence[str] = tuple(FLOAT_COLUMNS)) -> DataFrame:
    """Cast doubles to the nearest 32-bit float (round half to even; NaN and
    NULL kept) for the serving table."""
    return df.withColumns({c: F.col(c).cast("float") for c in cols})
