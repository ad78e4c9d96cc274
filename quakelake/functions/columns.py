"""Column expressions shared by every tier.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Significance bands: below LOW is Low, below HIGH is Moderate, else High.
SIG_LOW = 100
SIG_HIGH = 500
# Class names, exactly as published.
CLASS_LOW = "Low"
CLASS_MODERATE = "Moderate"
CLASS_HIGH = "High"

MICROS_PER_DAY = 86_400_000_000

# A decimal number, optionally signed, with an optional exponent.
_DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def coordinate(coords: str | Column, i: int) -> Column:
    """Element ``i`` (zero-based) of a coordinate array; NULL when the array is
    NULL or too short, never an error. Order is longitude, latitude, depth."""
    return F.get(col_of(coords), F.lit(i))


def epoch_millis_to_timestamp(c: str | Column) -> Column:
    """Exact conversion of epoch milliseconds to a timestamp (no floating point)."""
    return F.timestamp_millis(col_of(c))


def timestamp_to_epoch_millis(c: str | Column) -> Column:
    return F.unix_millis(col_of(c))


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(col_of(ts))
    days = F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_date_of_millis(ms: str | Column) -> Column:
    """The UTC calendar date of an epoch-millisecond value."""
    days = F.floor(col_of(ms) / F.lit(86_400_000)).cast("int")
    return F.date_from_unix_date(days)


def utc_timestamp(value: str | dt.date | dt.datetime) -> Column:
    """A timestamp literal in UTC. A date (or ``YYYY-MM-DD`` text) means its midnight."""
    if isinstance(value, str):
        text = value.strip().replace("T", " ")
        value = dt.datetime.fromisoformat(text) if len(text) > 10 else dt.date.fromisoformat(text)
    if isinstance(value, dt.datetime):
        stamp = value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)
    else:
        stamp = dt.datetime(value.year, value.month, value.day, tzinfo=dt.timezone.utc)
    return F.lit(stamp)


def significance_class(
    sig: str | Column = "sig",
    low: int = SIG_LOW,
    high: int = SIG_HIGH,
    null_class: str | None = CLASS_HIGH,
) -> Column:
    """Band significance: Low below ``low``, Moderate below ``high``, else High.

    A NULL significance gets ``null_class`` (High, as the published rule has
    it; ``None`` gives NULL so a NOT NULL sink can drop the row)."""
    s = col_of(sig)
    return (
        F.when(s.isNull(), F.lit(null_class).cast("string"))
        .when(s < low, F.lit(CLASS_LOW))
        .when(s < high, F.lit(CLASS_MODERATE))
        .otherwise(F.lit(CLASS_HIGH))
    )


def valid_coordinates(lat: str | Column, lon: str | Column) -> Column:
    """True when both are numbers (not NULL, not NaN) inside the globe's ranges."""
    la, lo = col_of(lat), col_of(lon)
    return (
        la.isNotNull()
        & lo.isNotNull()
        & ~F.isnan(la)
        & ~F.isnan(lo)
        & la.between(-90.0, 90.0)
        & lo.between(-180.0, 180.0)
    )


def parse_decimal(text: str | Column) -> Column:
    """A double from text that reads fully as a decimal number after trimming
    spaces; NULL for anything else (words, hex, NaN, infinity)."""
    t = F.trim(col_of(text))
    return F.when(t.rlike(_DECIMAL_TEXT), t.try_cast("double"))


def coerce_latitude(text: str | Column) -> Column:
    v = parse_decimal(text)
    return F.when(v.between(-90.0, 90.0), v)


def coerce_longitude(text: str | Column) -> Column:
    v = parse_decimal(text)
    return F.when(v.between(-180.0, 180.0), v)


def split_bucket(key: str | Column, seed: int = 42, buckets: int = 100) -> Column:
    """A reproducible bucket in [0, buckets): the first 8 hex digits of
    md5('<seed>:<key>') read as an unsigned integer, modulo ``buckets``.

    It depends only on the key, so every row of one id lands on the same side
    of a split whatever the partitioning or row order."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), col_of(key).cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % buckets).cast("int")


def unit_vector(lat: str | Column, lon: str | Column) -> list[Column]:
    """A point of the globe, given in degrees, as x, y and z on the unit sphere."""
    phi, lam = F.radians(col_of(lat)), F.radians(col_of(lon))
    return [F.cos(phi) * F.cos(lam), F.cos(phi) * F.sin(lam), F.sin(phi)]
