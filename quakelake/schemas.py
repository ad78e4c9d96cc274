"""Declared schemas for every tier, so no job pays for (or drifts through) inference."""

from __future__ import annotations

from pyspark.sql import types as T

# The fields of one GeoJSON feature that the cleaned tier reads.
FEATURE_PROPERTIES = T.StructType(
    [
        T.StructField("mag", T.DoubleType()),
        T.StructField("place", T.StringType()),
        T.StructField("time", T.LongType()),
        T.StructField("updated", T.LongType()),
        T.StructField("sig", T.LongType()),
        T.StructField("magType", T.StringType()),
        T.StructField("title", T.StringType()),
    ]
)

FEATURE_GEOMETRY = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("coordinates", T.ArrayType(T.DoubleType())),
    ]
)

# One landed feature (bronze): id, geometry and properties.
FEATURE = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("geometry", FEATURE_GEOMETRY),
        T.StructField("properties", FEATURE_PROPERTIES),
    ]
)

# Landed features as a Parquet table keeps them.
BRONZE = T.StructType([*FEATURE.fields, T.StructField("ingest_date", T.DateType()), T.StructField("landed_at", T.TimestampType())])

# One landed feed element with the response it came from (bronze landing
# records); ``feature`` is the element's JSON text with every field kept.
LANDING = T.StructType(
    [
        T.StructField("feed", T.StringType()),
        T.StructField("request_id", T.LongType()),
        T.StructField("id", T.StringType()),
        T.StructField("feature", T.StringType()),
        T.StructField("ingest_date", T.DateType()),
    ]
)

# The cleaned event log (silver), in column order.
SILVER_COLUMNS = [
    "id",
    "longitude",
    "latitude",
    "elevation",
    "title",
    "place_description",
    "sig",
    "mag",
    "magType",
    "time",
    "updated",
]

SILVER = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("elevation", T.DoubleType()),
        T.StructField("title", T.StringType()),
        T.StructField("place_description", T.StringType()),
        T.StructField("sig", T.LongType()),
        T.StructField("mag", T.DoubleType()),
        T.StructField("magType", T.StringType()),
        T.StructField("time", T.TimestampType()),
        T.StructField("updated", T.TimestampType()),
    ]
)

# Enriched events (gold): the cleaned columns plus country and class.
GOLD_COLUMNS = SILVER_COLUMNS + ["country_code", "sig_class"]

GOLD = T.StructType(
    list(SILVER.fields)
    + [
        T.StructField("country_code", T.StringType()),
        T.StructField("sig_class", T.StringType()),
    ]
)

# The four columns the serving table stores as 32-bit floats.
FLOAT_COLUMNS = ["longitude", "latitude", "elevation", "mag"]

SERVING = T.StructType(
    [
        T.StructField(f.name, T.FloatType()) if f.name in FLOAT_COLUMNS else f
        for f in GOLD.fields
    ]
)
