"""Column-level functions: coordinates, times, classes and casts."""

from quakelake.functions.columns import (
    CLASS_HIGH,
    CLASS_LOW,
    CLASS_MODERATE,
    coerce_latitude,
    coerce_longitude,
    coordinate,
    epoch_millis_to_timestamp,
    parse_decimal,
    significance_class,
    split_bucket,
    timestamp_to_epoch_millis,
    utc_date,
    utc_date_of_millis,
    utc_timestamp,
    valid_coordinates,
)

__all__ = [
    "CLASS_HIGH",
    "CLASS_LOW",
    "CLASS_MODERATE",
    "coerce_latitude",
    "coerce_longitude",
    "coordinate",
    "epoch_millis_to_timestamp",
    "parse_decimal",
    "significance_class",
    "split_bucket",
    "timestamp_to_epoch_millis",
    "utc_date",
    "utc_date_of_millis",
    "utc_timestamp",
    "valid_coordinates",
]
