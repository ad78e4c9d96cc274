"""Named queries over a folder of tables (``<tables_dir>/<name>.parquet``).

Each function takes ``(spark, tables_dir)`` plus keyword parameters with the
documented defaults, runs one job or report over the whole tables, and
returns a DataFrame. Jobs that write output put it in a new folder below the
shared ``spark.checkpoint.dir`` and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quakelake.functions import columns as C
from quakelake.operators import aftershocks, audit, catalogue, clean, enrich, hazard, history, identity, rates, runs, swarms
from quakelake.operators.dedupe import latest_revisions
from quakelake.operators.geocode import HAVERSINE, PLANAR, nearest_place, reverse_geocode
from quakelake.plans import jobs
from quakelake.schemas import BRONZE, GOLD_COLUMNS, SERVING, SILVER_COLUMNS
from quakelake.session import read_table, run_dir, stored
from quakelake.sources import layout, storage
from quakelake.streaming import incremental

REPORT_START = "2024-01-15"
GOLD_START = "2025-05-29"


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def _bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed features with their declared schema."""
    return spark.read.schema(BRONZE).parquet(f"{tables_dir.rstrip('/')}/quake_features.parquet")


# ---------------------------------------------------------------- reports


def country_significance_report(spark: SparkSession, tables_dir: str, start: str = REPORT_START) -> DataFrame:
    """Events per country and significance class since ``start``: newest
    revision per event, nearest-place country, significance band."""
    return enrich.country_class_report(_t(spark, tables_dir, "event_log"), _t(spark, tables_dir, "places"), start)


def gold_report_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC event date and class: count, largest and mean magnitude, largest significance."""
    log = _t(spark, tables_dir, "event_log").select("id", "sig", "mag", "time", "updated")
    return enrich.gold_report_by_day(enrich.classify_significance(latest_revisions(log)))


def country_activity_rolling(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    """Per nearest-place country and UTC event date: events that day and over
    the trailing ``days`` days, from the newest revision of every event."""
    log = _t(spark, tables_dir, "event_log").select("id", "latitude", "longitude", "mag", "time", "updated")
    located = reverse_geocode(latest_revisions(log), _t(spark, tables_dir, "places"), cells_from=log)
    return enrich.rolling_activity(located, days=days)


def magnitude_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile magnitude per country."""
    return enrich.magnitude_quantiles(_t(spark, tables_dir, "serving_events"))


def distinct_events_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct event ids per UTC event day, with exact row counts."""
    return audit.distinct_events_per_day(_t(spark, tables_dir, "quake_features"))


def magnitude_frequency_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often events of each size occur per country: completeness magnitude
    and the two parameters of the magnitude-frequency law."""
    return catalogue.magnitude_frequency(_t(spark, tables_dir, "event_log"), _t(spark, tables_dir, "places"))


def place_exposure_report(spark: SparkSession, tables_dir: str, radius_km: float = 100.0) -> DataFrame:
    """Every town's events within ``radius_km``: number, largest magnitude, latest time."""
    return catalogue.place_exposure(_t(spark, tables_dir, "event_log"), _t(spark, tables_dir, "places"), radius_km)


def aftershock_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Independent events and aftershocks, each aftershock with the strongest event that explains it."""
    return aftershocks.catalogue(_t(spark, tables_dir, "event_log"))


def swarm_clusters(spark: SparkSession, tables_dir: str, radius_km: float = 25.0, days: float = 7.0, min_events: int = 5) -> DataFrame:
    """Groups of events that are dense in both space and time."""
    return swarms.clusters(_t(spark, tables_dir, "event_log"), radius_km, days, min_events)


def hazard_map(spark: SparkSession, tables_dir: str, k: int = 5, min_km: float = 100.0) -> DataFrame:
    """Event density in one-degree cells, smoothed more widely where events are sparse."""
    return hazard.density(_t(spark, tables_dir, "event_log"), k, min_km)


def event_identity_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ids under which networks list the same event, resolved to one key."""
    return identity.event_keys(_t(spark, tables_dir, "quake_features"))


def gold_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every enriched event with the period in which it was the current one."""
    return history.versions(_bronze(spark, tables_dir), _t(spark, tables_dir, "places"))


def sketch_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and magnitude quantiles per country and month, quarter and year, from stored daily summaries."""
    summaries = stored(rates.daily_summaries(_t(spark, tables_dir, "event_log"), _t(spark, tables_dir, "places")), "daily_summaries")
    return rates.period_report(summaries)


def rate_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dates on which a country's number of events per day changed lastingly."""
    return rates.rate_changes(_t(spark, tables_dir, "event_log"), _t(spark, tables_dir, "places"))


def silver_curve_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the cleaned log by place and time, and report how many files a region or a quarter opens."""
    path = run_dir(spark, "silver_curve_layout")
    layout.write_by_place_and_time(_t(spark, tables_dir, "event_log").select(*SILVER_COLUMNS), path)
    return layout.file_report(spark, path)


# ---------------------------------------------------------------- geocoding


def reverse_geocode_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest place (planar degrees) for every cleaned event row."""
    events = _t(spark, tables_dir, "event_log").select("id", "latitude", "longitude")
    return nearest_place(events, _t(spark, tables_dir, "places"), metric=PLANAR).select(
        "id", "latitude", "longitude", "place_id", "country_code"
    )


def reverse_geocode_haversine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest place by great-circle distance, with the distance in degrees of arc."""
    events = _t(spark, tables_dir, "event_log").select("id", "latitude", "longitude")
    return nearest_place(events, _t(spark, tables_dir, "places"), metric=HAVERSINE, distance_as="distance_deg").select(
        "id", "latitude", "longitude", "place_id", "country_code", "distance_deg"
    )


def reverse_geocode_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest place's name, region and country for each de-duplicated event."""
    log = _t(spark, tables_dir, "event_log").select("id", "latitude", "longitude", "updated")
    events = latest_revisions(log)
    attrs = {"name": "city", "admin1": "admin1", "cc": "country_code"}
    out = nearest_place(events, _t(spark, tables_dir, "places"), attributes=attrs, cells_from=log)
    return out.select("id", "place_id", "city", "admin1", "country_code")


def reverse_geocode_bundled_gazetteer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest town of the offline geocoder's own place list for every cleaned
    event row, by that geocoder's measure: straight-line distance on degrees."""
    events = _t(spark, tables_dir, "event_log").select("id", "latitude", "longitude")
    return nearest_place(events, _t(spark, tables_dir, "places_bundled"), metric=PLANAR).select(
        "id", "latitude", "longitude", "place_id", "country_code"
    )


def country_code_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country of raw landed coordinates, latitude first, without zero-filling."""
    bronze = _t(spark, tables_dir, "quake_features")
    coords = F.col("geometry.coordinates")
    rows = bronze.select(
        "id",
        "landed_at",
        F.get(coords, F.lit(1)).alias("latitude"),
        F.get(coords, F.lit(0)).alias("longitude"),
    )
    return reverse_geocode(rows, _t(spark, tables_dir, "places")).select(
        "id", "landed_at", "latitude", "longitude", "country_code"
    )


# ---------------------------------------------------------------- cleaning


def flatten_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eleven cleaned fields of every landed feature, times still epoch ms."""
    return clean.flatten_features(_t(spark, tables_dir, "quake_features"))


def fill_missing(spark: SparkSession, tables_dir: str, cols=clean.FILL_COLUMNS) -> DataFrame:
    """Zero-fill missing coordinates and event time, before time conversion."""
    flat = clean.flatten_features(_t(spark, tables_dir, "quake_features"))
    return clean.fill_missing(flat, cols).select("id", "longitude", "latitude", "elevation", "time", "updated")


def coordinate_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coordinates by position, NULL for short or missing arrays."""
    bronze = _t(spark, tables_dir, "quake_features")
    coords = F.col("geometry.coordinates")
    return bronze.select(
        "id",
        "landed_at",
        F.when(coords.isNotNull(), F.size(coords)).alias("n_coords"),
        *[F.get(coords, F.lit(i)).alias(n) for i, n in enumerate(("longitude", "latitude", "elevation"))],
    )


def epoch_millis_to_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event and revision times converted exactly from epoch milliseconds."""
    bronze = _t(spark, tables_dir, "quake_features")
    return bronze.select(
        "id",
        F.col("properties.time").alias("time_ms"),
        F.col("properties.updated").alias("updated_ms"),
        C.epoch_millis_to_timestamp("properties.time").alias("time"),
        C.epoch_millis_to_timestamp("properties.updated").alias("updated"),
    )


def bronze_to_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean every landed feature and append the rows to a new cleaned log."""
    out = run_dir(spark, "bronze_to_silver")
    features = _bronze(spark, tables_dir)
    storage.write_silver(clean.to_silver(features), f"{out}/silver")
    return storage.read_silver(spark, f"{out}/silver")


def dedupe_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest revision of every event in the cleaned log."""
    return latest_revisions(_t(spark, tables_dir, "event_log")).select(*SILVER_COLUMNS)


def events_in_window(
    spark: SparkSession, tables_dir: str, start: str = "2024-07-01", end: str | None = "2025-06-30"
) -> DataFrame:
    """Cleaned rows with ``start < time <= end``."""
    return clean.events_after(_t(spark, tables_dir, "event_log"), start, end).select(*SILVER_COLUMNS)


def lookback_window(spark: SparkSession, tables_dir: str, run_date: str | None = "2025-12-31", days: int = 7) -> DataFrame:
    """Cleaned rows since midnight UTC ``days`` before ``run_date``."""
    return clean.events_since(_t(spark, tables_dir, "event_log"), run_date, days).select(*SILVER_COLUMNS)


def significance_class_query(
    spark: SparkSession, tables_dir: str, low: int = 100, high: int = 500, null_class: str | None = "High"
) -> DataFrame:
    """The significance band of every cleaned row."""
    log = _t(spark, tables_dir, "event_log")
    return log.select("id", "updated", "sig", C.significance_class("sig", low, high, null_class).alias("sig_class"))


def require_not_null(spark: SparkSession, tables_dir: str, cols=("sig_class",)) -> DataFrame:
    """Rows whose class (NULL for NULL significance) is known."""
    classed = significance_class_query(spark, tables_dir, null_class=None)
    return clean.require_not_null(classed, cols)


def narrow_floats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned log with its four doubles as 32-bit floats."""
    return clean.narrow_floats(_t(spark, tables_dir, "event_log")).select(*SILVER_COLUMNS)


def cap_rows(spark: SparkSession, tables_dir: str, n: int = 200) -> DataFrame:
    """The first ``n`` de-duplicated events in (time, id) order."""
    return clean.cap_rows(latest_revisions(_t(spark, tables_dir, "event_log")), n).select(*SILVER_COLUMNS)


def processing_time_stamp(spark: SparkSession, tables_dir: str, now: dt.datetime | None = None) -> DataFrame:
    """One processing time on every serving row."""
    from quakelake.operators.scoring import stamp

    return stamp(_t(spark, tables_dir, "serving_events").select("id", "sig_class"), now)


def rows_to_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every serving row as one JSON object text, NULLs explicit."""
    from quakelake.operators.scoring import to_json_records

    serving = _t(spark, tables_dir, "serving_events").select(*GOLD_COLUMNS)
    return to_json_records(serving)


# ---------------------------------------------------------------- tiers and jobs


def silver_rebuild_from_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the cleaned log from all of bronze, newest revision per event."""
    path = f"{run_dir(spark, 'silver_rebuild')}/silver"
    jobs.rebuild_silver(_bronze(spark, tables_dir), path)
    return spark.read.parquet(path).select(*SILVER_COLUMNS, "event_date")


def silver_compact_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest revision per event, partitioned by event date."""
    path = f"{run_dir(spark, 'silver_compact')}/silver"
    jobs.compact_silver(_t(spark, tables_dir, "event_log"), path)
    return spark.read.parquet(path).select(*SILVER_COLUMNS, "event_date")


def silver_to_gold(spark: SparkSession, tables_dir: str, start: str = GOLD_START) -> DataFrame:
    """Enrich the cleaned log after ``start`` and publish CSV and serving rows."""
    out = run_dir(spark, "silver_to_gold")
    return jobs.silver_to_gold(
        spark, _t(spark, tables_dir, "event_log"), _t(spark, tables_dir, "places"), start, out
    ).select(*GOLD_COLUMNS)


def serving_upsert_latest(spark: SparkSession, tables_dir: str, start: str = GOLD_START) -> DataFrame:
    """Merge the enriched events after ``start`` into the serving table, one row per id."""
    gold = enrich.to_gold(_t(spark, tables_dir, "event_log"), _t(spark, tables_dir, "places"), start)
    batch = clean.narrow_floats(gold)
    merged = jobs.upsert_serving(_t(spark, tables_dir, "serving_events"), batch)
    return jobs.replace_table(merged, f"{run_dir(spark, 'serving')}/serving")


def serving_upsert_by_day(spark: SparkSession, tables_dir: str, start: str = GOLD_START) -> DataFrame:
    """The serving merge on a table kept by event date: the given serving
    table is loaded as the first batch, then the enriched events after
    ``start`` are merged, rewriting only the days they touch. The rows equal
    those of ``serving_upsert_latest``."""
    root = run_dir(spark, "serving_by_day")
    incremental.upsert_serving_days(spark, _t(spark, tables_dir, "serving_events"), root, 0)
    gold = enrich.to_gold(_t(spark, tables_dir, "event_log"), _t(spark, tables_dir, "places"), start)
    incremental.upsert_serving_days(spark, clean.narrow_floats(gold), root, 1)
    return incremental.current(spark, root, "serving").select(*SERVING.fieldNames())


def daily_run(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    """One scheduled day end to end; by default the day after the latest feed window."""
    responses = _t(spark, tables_dir, "feed_responses")
    if run_date is None:
        latest = responses.agg(F.max("start_date")).first()[0]
        run_date = latest + dt.timedelta(days=1)
    run = jobs.daily_run(spark, responses, _t(spark, tables_dir, "places"), run_date, run_dir(spark, "daily_run"))
    return run.gold.select(*GOLD_COLUMNS)


# ---------------------------------------------------------------- bronze audits


def bronze_current_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze as date reruns leave it: the latest landing per (date, id)."""
    return audit.current_landing(_t(spark, tables_dir, "quake_features"))


def revision_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each event was revised across its landings."""
    return audit.revision_history(_t(spark, tables_dir, "quake_features"))


def duplicate_row_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact duplicate rows and repeated ids per window date."""
    return audit.duplicate_row_audit(_t(spark, tables_dir, "quake_features"))


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late and out-of-window landings per window date."""
    return audit.late_arrival_report(_t(spark, tables_dir, "quake_features"))


def bronze_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coordinate and property problems per window date; unusable rows are
    written to a quarantine folder for review."""
    checked = audit.coordinate_checks(_t(spark, tables_dir, "quake_features"))
    audit.unusable_coordinates(checked).write.mode("overwrite").parquet(
        f"{run_dir(spark, 'bronze_quarantine')}/rows"
    )
    return audit.bronze_quality(checked)


# ---------------------------------------------------------------- feed responses


def feed_ingest_window(
    spark: SparkSession, tables_dir: str, start: str | None = None, end: str | None = None
) -> DataFrame:
    """Land the feed windows whose start date lies in ``[start, end]`` (default:
    every window in the table) as bronze JSON by window date; unusable
    responses are quarantined and windows without a usable response reported
    next to the landing."""
    responses = _t(spark, tables_dir, "feed_responses")
    if start is None or end is None:
        lo, hi = _date_range(responses)
        start, end = start or lo, end or hi
    out = run_dir(spark, "feed_landing")
    landing = jobs.land_feed_windows(spark, responses, start, end, f"{out}/bronze", f"{out}/quarantine")
    landing.uncovered.write.mode("overwrite").parquet(f"{out}/uncovered")
    return landing.landed


def _date_range(responses: DataFrame) -> tuple[dt.date, dt.date]:
    row = responses.agg(F.min("start_date").alias("lo"), F.max("start_date").alias("hi")).first()
    return row["lo"], row["hi"]


def feed_window_scan(
    spark: SparkSession, tables_dir: str, start: str | None = None, end: str | None = None
) -> DataFrame:
    """The authoritative response body of every one-day window of every feed in
    ``[start, end)`` (default: every window in the table). Windows without a
    usable response are written to an error report."""
    from quakelake.sources.feed import scan_recorded_feed

    responses = _t(spark, tables_dir, "feed_responses")
    if start is None or end is None:
        lo, hi = _date_range(responses)
        start, end = start or lo, end or hi + dt.timedelta(days=1)
    scan = scan_recorded_feed(responses, start, end)
    scan.errors.write.parquet(f"{run_dir(spark, 'feed_errors')}/windows")
    return scan.answers


def missing_feed_windows(
    spark: SparkSession, tables_dir: str, start: str | None = None, end: str | None = None
) -> DataFrame:
    """One-day windows without a usable response, per feed, in ``[start, end]``
    (default: the table's first to last window date)."""
    responses = _t(spark, tables_dir, "feed_responses")
    if start is None or end is None:
        lo, hi = _date_range(responses)
        start, end = start or lo, end or hi
    return runs.missing_windows(responses, start, end)


# ---------------------------------------------------------------- run history


def run_latest_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest attempt of every stage of every feed window."""
    return runs.stage_status(_t(spark, tables_dir, "ingest_runs"))


def ingest_restart_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First stage to rerun for every unfinished feed window."""
    return runs.restart_plan(_t(spark, tables_dir, "ingest_runs"))


# ---------------------------------------------------------------- classifier


def train_score_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train once, score every row, write predictions and the run summary."""
    run = jobs.train_score_report(spark, _t(spark, tables_dir, "serving_events"), run_dir(spark, "classifier"))
    return run.predictions.select(
        "id", "sig_class", (~F.col("is_train")).alias("in_holdout"), "ml_prediction"
    )
