"""Audits of the landed (bronze) features, one row per window date or event.

Each report is one grouped aggregation: Spark combines rows inside every map
task before the exchange, so a date or id holding a third of all rows sends
one partial row per task, never its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quakelake.functions.columns import coordinate, utc_date_of_millis


def _count_if(cond) -> F.Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def current_landing(bronze: DataFrame) -> DataFrame:
    """Bronze as date reruns leave it: per (ingest_date, id) the most recently
    landed row, with the number of rows landed for that pair."""
    best = F.max(
        F.struct(
            F.col("landed_at"),
            F.col("properties.updated").alias("updated"),
            F.col("properties.mag").alias("mag"),
            F.col("properties.sig").alias("sig"),
        )
    ).alias("_best")
    return bronze.groupBy("ingest_date", "id").agg(best, F.count(F.lit(1)).alias("n_rows")).select(
        "ingest_date", "id", "_best.landed_at", "_best.updated", "_best.mag", "_best.sig", "n_rows"
    )


def revision_history(bronze: DataFrame) -> DataFrame:
    """Per event id: rows, distinct revisions and times, and how far the
    magnitude and revision time moved across its landings.

    Distinct counts are exact; they are computed as a second aggregation over
    the (id, value) pairs, so no set of values is held per id."""
    p = bronze.select(
        "id",
        "landed_at",
        F.col("properties.updated").alias("updated"),
        F.col("properties.time").alias("time"),
        F.col("properties.mag").alias("mag"),
    )
    base = p.groupBy("id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("updated").alias("first_updated"),
        F.max("updated").alias("last_updated"),
        (F.max("mag") - F.min("mag")).alias("mag_range"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
    )
    versions = p.where(F.col("updated").isNotNull()).select("id", "updated").distinct()
    versions = versions.groupBy("id").agg(F.count(F.lit(1)).alias("n_versions"))
    times = p.where(F.col("time").isNotNull()).select("id", "time").distinct()
    times = times.groupBy("id").agg(F.count(F.lit(1)).alias("n_times"))
    return (
        base.join(versions, "id", "left")
        .join(times, "id", "left")
        .select(
            "id",
            "n_rows",
            F.coalesce("n_versions", F.lit(0)).alias("n_versions"),
            "first_updated",
            "last_updated",
            "mag_range",
            F.coalesce("n_times", F.lit(0)).alias("n_times"),
            "first_landed",
            "last_landed",
        )
    )


def duplicate_row_audit(bronze: DataFrame) -> DataFrame:
    """Per window date: rows, distinct rows over every column (nested fields
    included, NULLs equal), duplicates, distinct ids and ids landed twice."""
    cols = bronze.columns
    rows_per_value = bronze.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    distinct_rows = rows_per_value.groupBy("ingest_date").agg(F.count(F.lit(1)).alias("n_distinct_rows"))
    per_id = bronze.groupBy("ingest_date", "id").agg(F.count(F.lit(1)).alias("_n"))
    ids = per_id.groupBy("ingest_date").agg(
        F.sum("_n").alias("n_rows"),
        F.count(F.lit(1)).alias("n_ids"),
        F.count_if(F.col("_n") > 1).alias("n_repeated_ids"),
    )
    return ids.join(distinct_rows, "ingest_date").select(
        "ingest_date",
        "n_rows",
        "n_distinct_rows",
        (F.col("n_rows") - F.col("n_distinct_rows")).alias("n_duplicate_rows"),
        "n_ids",
        "n_repeated_ids",
    )


def late_arrival_report(bronze: DataFrame, late_days: int = 2) -> DataFrame:
    """Per window date: rows landed more than ``late_days`` after the window
    closed, the longest landing delay in days, and rows whose event time falls
    on another UTC date."""
    window_end = F.unix_date(F.date_add("ingest_date", 1)).cast("long") * F.lit(86_400_000_000)
    delay_us = F.unix_micros("landed_at") - window_end
    time = F.col("properties.time")
    outside = time.isNotNull() & (utc_date_of_millis(time) != F.col("ingest_date"))
    return bronze.groupBy("ingest_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(delay_us > F.lit(late_days * 86_400_000_000)).alias("n_late"),
        (F.max(delay_us) / F.lit(86_400_000_000.0)).alias("max_delay_days"),
        F.count_if(outside).alias("n_outside"),
    )


def coordinate_checks(bronze: DataFrame) -> DataFrame:
    """Flags per landed row describing what is wrong with its coordinates."""
    coords = F.col("geometry.coordinates")
    lon, lat = coordinate(coords, 0), coordinate(coords, 1)
    return bronze.withColumns(
        {
            "_no_coords": coords.isNull(),
            "_short": coords.isNotNull() & (F.size(coords) < 3),
            "_null_element": coords.isNotNull() & (lon.isNull() | lat.isNull()),
            "_out_of_range": lon.isNotNull()
            & lat.isNotNull()
            & ~(lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0)),
        }
    )


def unusable_coordinates(checked: DataFrame) -> DataFrame:
    """Rows of ``coordinate_checks`` output whose coordinates cannot be geocoded,
    with the reason, for the quarantine."""
    reason = (
        F.when(F.col("_no_coords"), F.lit("no_coords"))
        .when(F.col("_null_element"), F.lit("null_element"))
        .when(F.col("_out_of_range"), F.lit("out_of_range"))
    )
    return checked.withColumn("reason", reason).where(F.col("reason").isNotNull()).drop(
        "_no_coords", "_short", "_null_element", "_out_of_range"
    )


def bronze_quality(checked: DataFrame) -> DataFrame:
    """Per window date: counts of coordinate problems and missing key properties."""
    return checked.groupBy("ingest_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        _count_if(F.col("_no_coords")).alias("n_no_coords"),
        _count_if(F.col("_short")).alias("n_short"),
        _count_if(F.col("_null_element")).alias("n_null_element"),
        _count_if(F.col("_out_of_range")).alias("n_out_of_range"),
        F.count_if(F.col("properties.mag").isNull()).alias("n_null_mag"),
        F.count_if(F.col("properties.sig").isNull()).alias("n_null_sig"),
        F.count_if(F.col("properties.time").isNull()).alias("n_null_time"),
        F.count_if(F.col("properties.updated").isNull()).alias("n_null_updated"),
    )


def distinct_events_per_day(bronze: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC event date: exact row count and an estimate of distinct ids.

    ``approx_count_distinct`` keeps a HyperLogLog++ sketch per group and task;
    sketches merge after the shuffle, so memory per group is fixed whatever
    the day's volume. ``rsd`` is the relative standard deviation."""
    time = F.col("properties.time")
    return (
        bronze.where(time.isNotNull())
        .withColumn("event_date", utc_date_of_millis(time))
        .groupBy("event_date")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.approx_count_distinct("id", rsd).alias("n_ids"))
    )
