"""Incremental jobs on Structured Streaming.

Each job reads landed files as a stream with a declared schema, keeps its
progress in a checkpoint and runs as a bounded catch-up
(``trigger(availableNow=True)``): it processes everything landed since the
last committed batch and stops. A restart resumes after the last committed
batch, so rows are neither lost nor repeated.

* ``ingest``: landed features -> cleaned rows, appended to the cleaned log. Each
  micro-batch has a folder of its own, which a replay replaces, so streams and
  plain appends can share one log.
* ``gold``: cleaned rows -> one enriched row per event id, newest revision
  winning.
* ``upsert_serving_days``: the serving merge on a table kept by event date
  the same way, for batches that arrive outside a stream.
* ``country_counts``: the same upsert, plus event counts and largest magnitude
  per (country, class), so a revision that moves an event counts only in its
  new group.
* ``country_activity``: the same upsert, plus hourly summaries per country, from
  which ``activity_sessions`` reads bursts of events.
* ``high_significance``: one alert per event that any revision put in class High.

How the gold table is kept
--------------------------
Gold is stored by UTC event date. A micro-batch touches only some dates: the
dates of its own events and the dates where older revisions of those events
live (a revision may move an event to another day). Only those dates are
rewritten, into a folder named by the next version; a manifest (a small Parquet
log) records, per date, which folder holds its current rows. Readers take, per
date, the entry with the greatest version. Versions belong to the table, not to
a checkpoint: a new stream on an existing table continues them. The manifest
also names the stream and batch of each version, and is written last and in one
file; a replayed batch that it already lists is skipped, and one that it does
not list is built anew. The cost of a batch is its own size, one scan of the
``id`` and ``day`` columns, and the rows of the dates it touches, not the
whole table.

Counts are kept the same way, as per-date partial aggregates (count and
maximum per country and class); the running totals are a tiny aggregate over
those.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quakelake.functions.columns import SIG_HIGH, utc_date
from quakelake.operators.catalogue import newest_events
from quakelake.operators.clean import to_silver
from quakelake.operators.dedupe import BROADCAST_MAX_KEYS, latest_per_key
from quakelake.operators.enrich import to_gold
from quakelake.operators.geocode import reverse_geocode
from quakelake.schemas import GOLD, GOLD_COLUMNS, SERVING, SILVER
from quakelake.sources import storage

MANIFEST = "_manifest"
MANIFEST_SCHEMA = "table string, version long, stream string, batch_id long, day date, path string"
GOLD_STATE = T.StructType(list(GOLD.fields) + [T.StructField("day", T.DateType())])
SERVING_STATE = T.StructType(list(SERVING.fields) + [T.StructField("day", T.DateType())])
ACTIVITY_STATE = T.StructType([SERVING_STATE[c] for c in ("id", "updated", "time")] + [GOLD_STATE[c] for c in ("mag", "latitude", "longitude", "country_code", "day")])
HOURLY_ACTIVITY = "day date, country_code string, started_at timestamp, ended_at timestamp, n_events long, max_mag double"
DAILY_COUNTS = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("sig_class", T.StringType()),
        T.StructField("n_events", T.LongType()),
        T.StructField("max_mag", T.DoubleType()),
    ]
)
_SCHEMAS = {"gold": GOLD_STATE, "serving": SERVING_STATE, "counts": DAILY_COUNTS, "events": ACTIVITY_STATE, "activity": HOURLY_ACTIVITY}
# Rows without an event time are kept under this day.
NO_DAY = dt.date(1970, 1, 1)
# Stream name in the manifest of batches that arrive outside a stream.
SINGLE_BATCHES = "batches"


def ingest(spark: SparkSession, landing: str, silver: str, checkpoint: str, schema: T.StructType) -> None:
    """Clean every feature landed under ``landing`` since the last run and
    append it to the cleaned Parquet log at ``silver``."""

    def append(batch: DataFrame, batch_id: int, stream: str) -> None:
        storage.write_silver_batch(to_silver(batch), silver, stream, batch_id)

    _catch_up(spark, spark.readStream.schema(schema).parquet(landing), checkpoint, append)


def _catch_up(spark: SparkSession, stream: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int, str], None]) -> None:
    """Give ``handler`` every new micro-batch with its number and the id that the
    checkpoint keeps for its stream."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        handler(batch, batch_id, spark.read.json(f"{checkpoint}/metadata").first()["id"])

    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# ---------------------------------------------------------------- manifest


def _manifest(spark: SparkSession, root: str) -> DataFrame:
    try:
        return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{root}/{MANIFEST}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], MANIFEST_SCHEMA)


def _current_paths(spark: SparkSession, root: str, table: str) -> dict[dt.date, str | None]:
    """Per day, the folder of its current rows (None when the day is empty).
    One entry per day: metadata bounded by the number of days, not rows."""
    log = _manifest(spark, root).where(F.col("table") == table)
    latest = log.groupBy("day").agg(F.max(F.struct("version", "path")).alias("_v"))
    return {r["day"]: r["path"] for r in latest.select("day", "_v.path").collect()}


def _committed_days(spark: SparkSession, root: str, table: str, stream: str, batch_id: int) -> set[dt.date] | None:
    """The days that this batch rewrote, or None if it is not in the manifest."""
    log = _manifest(spark, root).where((F.col("table") == table) & (F.col("stream") == stream) & (F.col("batch_id") == batch_id))
    return {r["day"] for r in log.select("day").collect()} - {None} if log.count() else None


def _read(spark: SparkSession, paths, schema: T.StructType) -> DataFrame:
    live = sorted(p for p in paths if p)
    if not live:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*live)


def current(spark: SparkSession, root: str, table: str = "gold") -> DataFrame:
    """The committed state of ``table``."""
    df = _read(spark, _current_paths(spark, root, table).values(), _SCHEMAS[table])
    return df.drop("day")


def _commit_days(
    spark: SparkSession, df: DataFrame, root: str, table: str, stream: str, batch_id: int, days: set[dt.date]
) -> None:
    """Write ``df`` (rows of ``days`` only) as the next version of those days
    and record them in the manifest; a day left without rows is recorded as
    empty, and a batch without any day as done."""
    version = (_manifest(spark, root).agg(F.max("version")).first()[0] or 0) + 1
    folder = f"{root}/{table}/v={version:012d}"
    df = df.persist()
    try:
        written = {r["day"] for r in df.select("day").distinct().collect()}
        # Rebalancing by day keeps each day's rows in few tasks, so a batch
        # writes about one file per day instead of one per task and day;
        # adaptive execution splits a day too large for one task.
        by_day = df.withColumn("part_day", F.col("day")).hint("rebalance", "part_day")
        by_day.write.mode("overwrite").partitionBy("part_day").parquet(folder)
    finally:
        df.unpersist()
    entries = [(table, version, stream, batch_id, d, f"{folder}/part_day={d.isoformat()}" if d in written else None) for d in sorted(days)]
    entries = entries or [(table, version, stream, batch_id, None, None)]
    # One file, so readers see the whole batch or nothing of it.
    spark.createDataFrame(entries, MANIFEST_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/{MANIFEST}")


# ---------------------------------------------------------------- gold


def _gold_rows(batch: DataFrame, places: DataFrame) -> DataFrame:
    return to_gold(batch, places).select(*GOLD_COLUMNS)


def _merge_batch(
    spark: SparkSession,
    batch: DataFrame,
    places: DataFrame,
    root: str,
    stream: str,
    batch_id: int,
    table: str = "gold",
    enrich: Callable[[DataFrame, DataFrame], DataFrame] = _gold_rows,
) -> set[dt.date]:
    """Upsert one enriched micro-batch into ``table``; returns the days it rewrote."""
    done = _committed_days(spark, root, table, stream, batch_id)
    if done is not None:
        return done
    schema = _SCHEMAS[table]
    enriched = enrich(batch, places).withColumn("day", F.coalesce(utc_date("time"), F.lit(NO_DAY))).persist()
    try:
        paths = _current_paths(spark, root, table)
        previous = _read(spark, paths.values(), schema)
        # Days of the batch's own rows and of older revisions of its events.
        ids = enriched.select("id")
        if enriched.count() <= BROADCAST_MAX_KEYS:
            ids = F.broadcast(ids)  # the table's ids stay where they are
        moved = previous.select("id", "day").join(ids, "id", "left_semi").select("day")
        days = {r["day"] for r in enriched.select("day").union(moved).distinct().collect()}
        touched = _read(spark, [paths.get(d) for d in days], schema)
        merged = latest_per_key(touched.unionByName(enriched), "id", "updated")
        _commit_days(spark, merged, root, table, stream, batch_id, days)
    finally:
        enriched.unpersist()
    return days


# ---------------------------------------------------------------- serving


def upsert_serving_days(spark: SparkSession, batch: DataFrame, root: str, batch_id: int) -> set[dt.date]:
    """Merge a batch of serving rows into the serving table kept by event date
    at ``root``; returns the days it rewrote.

    The rule is the serving merge's: one row per id, greatest ``updated``
    winning (NULL loses), a batch row beating a table row on equal
    ``updated``. Like gold, only the days of the batch's rows and of the
    rows its ids replace are rewritten; every other day stays where it is. A
    ``batch_id`` that was merged before is not merged again. The first batch into an empty table reduces
    its own rows by id, so loading an existing serving table as batch 0
    leaves one row per id."""
    done = _committed_days(spark, root, "serving", SINGLE_BATCHES, batch_id)
    if done is not None:
        return done
    rows = batch.select(*SERVING.fieldNames())
    rows = rows.withColumn("day", F.coalesce(utc_date("time"), F.lit(NO_DAY))).persist()
    try:
        paths = _current_paths(spark, root, "serving")
        previous = _read(spark, paths.values(), SERVING_STATE)
        keys = rows.select(F.col("id").alias("_key")).distinct()
        moved = previous.join(keys, previous["id"].eqNullSafe(keys["_key"]), "left_semi").select("day")
        days = {r["day"] for r in rows.select("day").union(moved).distinct().collect()}
        touched = _read(spark, [paths.get(d) for d in days], SERVING_STATE)
        both = touched.withColumn("_from_batch", F.lit(False)).unionByName(rows.withColumn("_from_batch", F.lit(True)))
        merged = latest_per_key(both, "id", "updated", prefer="_from_batch").drop("_from_batch")
        _commit_days(spark, merged, root, "serving", SINGLE_BATCHES, batch_id, days)
    finally:
        rows.unpersist()
    return days


def _run(spark: SparkSession, landing: str, checkpoint: str, handler: Callable[[DataFrame, int, str], None], files_per_batch: int | None = None) -> None:
    reader = spark.readStream.schema(SILVER).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    _catch_up(spark, reader.parquet(landing), checkpoint, handler)


def gold(spark: SparkSession, landing: str, places: DataFrame, root: str, checkpoint: str, files_per_batch: int | None = None) -> None:
    """Keep the enriched gold table at ``root`` up to date with the cleaned
    rows landed under ``landing``. A long backlog is worked off in batches of
    ``files_per_batch`` files, each committed on its own; by default in one."""

    def upsert(batch: DataFrame, batch_id: int, stream: str) -> None:
        _merge_batch(spark, batch, places, root, stream, batch_id)

    _run(spark, landing, checkpoint, upsert, files_per_batch)


# ---------------------------------------------------------------- counts


def _daily_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("day", "country_code", "sig_class").agg(
        F.count(F.lit(1)).alias("n_events"), F.max("mag").alias("max_mag")
    )


def running_counts(spark: SparkSession, root: str) -> DataFrame:
    """Events and largest magnitude per (country, class) over the current gold,
    from the per-day partial aggregates."""
    daily = _read(spark, _current_paths(spark, root, "counts").values(), DAILY_COUNTS)
    return daily.groupBy("country_code", "sig_class").agg(
        F.sum("n_events").cast("bigint").alias("n_events"), F.max("max_mag").alias("max_mag")
    )


def _aggregate_days(spark: SparkSession, root: str, source: str, table: str, aggregate: Callable[[DataFrame], DataFrame], days: set[dt.date], stream: str, batch_id: int) -> None:
    """Aggregate the ``days`` of ``source`` that a batch rewrote anew into ``table``."""
    if _committed_days(spark, root, table, stream, batch_id) is None:
        paths = _current_paths(spark, root, source)
        rows = _read(spark, [paths.get(d) for d in days], _SCHEMAS[source])
        _commit_days(spark, aggregate(rows), root, table, stream, batch_id, days)


def country_counts(spark: SparkSession, landing: str, places: DataFrame, root: str, checkpoint: str) -> None:
    """Maintain event counts and largest magnitude per (country, class) over
    the newest revision of every event landed under ``landing``: after each
    gold upsert, only the days it rewrote get new partial aggregates."""

    def upsert(batch: DataFrame, batch_id: int, stream: str) -> None:
        days = _merge_batch(spark, batch, places, root, stream, batch_id)
        _aggregate_days(spark, root, "gold", "counts", _daily_counts, days, stream, batch_id)

    _run(spark, landing, checkpoint, upsert)


# ---------------------------------------------------------------- activity


def _activity_rows(batch: DataFrame, places: DataFrame) -> DataFrame:
    """The newest revision of every event of a batch with its country."""
    return reverse_geocode(newest_events(batch), places).select(*[c for c in ACTIVITY_STATE.names if c != "day"])


def _hourly(events: DataFrame) -> DataFrame:
    """Events per country and UTC hour, without those whose time is missing."""
    hour = F.floor(F.unix_micros("time") / 3_600_000_000)
    hours = events.where(F.unix_micros("time") != 0).groupBy("day", "country_code", hour.alias("hour"))
    return hours.agg(F.min("time").alias("started_at"), F.max("time").alias("ended_at"), F.count("*").alias("n_events"), F.max("mag").alias("max_mag")).drop("hour")


def country_activity(spark: SparkSession, landing: str, places: DataFrame, root: str, checkpoint: str) -> None:
    """Keep hourly summaries per country of the events landed under ``landing``.

    A batch summarises anew only the days that it changes. Late rows and revisions that
    move an event count like any other; a replayed batch changes nothing."""

    def upsert(batch: DataFrame, batch_id: int, stream: str) -> None:
        days = _merge_batch(spark, batch, places, root, stream, batch_id, "events", _activity_rows)
        _aggregate_days(spark, root, "events", "activity", _hourly, days, stream, batch_id)

    _run(spark, landing, checkpoint, upsert)


def activity_sessions(spark: SparkSession, root: str, quiet_hours: float = 6.0) -> DataFrame:
    """The bursts of events per country, each ended by at least ``quiet_hours`` (one or
    more) without any: first and last event, number of events and largest magnitude.

    Events of one hour always belong together, so only the hourly summaries are put in
    order, at most 24 rows per country and day however many events there were."""
    if quiet_hours < 1:
        raise ValueError("activity is kept by the hour: quiet_hours must be 1 or more")
    in_order = Window.partitionBy("country_code").orderBy("started_at")
    quiet = F.unix_micros("started_at") - F.unix_micros(F.lag("ended_at").over(in_order))
    begins = F.when(quiet < int(quiet_hours * 3_600_000_000), 0).otherwise(1)
    hours = current(spark, root, "activity").withColumn("begins", begins)
    bursts = hours.withColumn("burst", F.sum("begins").over(in_order)).groupBy("country_code", "burst")
    return bursts.agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("n_events").alias("n_events"), F.max("max_mag").alias("max_mag")).drop("burst")


# ---------------------------------------------------------------- alerts


def _alert_parts(first_high_at: Column, max_mag: Column, high: Column, newest: Column) -> list[Column]:
    return [
        F.min(first_high_at).alias("first_high_at"),
        F.max(max_mag).alias("max_mag"),
        F.max(high).alias("high"),
        F.max(newest).alias("newest"),
    ]


def high_significance(spark: SparkSession, landing: str, root: str, checkpoint: str) -> None:
    """Note at ``root`` what the cleaned rows landed since the last run say
    about events of class High; ``alerts`` reads the notes.

    A note holds only minima and maxima per event, so notes can be merged in any
    order and any number of times: late rows, replayed batches and new
    checkpoints change nothing, and a batch never reads earlier ones."""
    high = F.coalesce(F.col("sig") >= SIG_HIGH, F.lit(True))
    mag = F.when(high & ~F.isnan("mag"), F.col("mag"))

    def note(batch: DataFrame, batch_id: int, stream: str) -> None:
        newest = F.struct("updated", high.alias("high"))
        notes = batch.groupBy("id").agg(*_alert_parts(F.when(high, F.col("updated")), mag, high, newest))
        notes.write.mode("overwrite").parquet(f"{root}/{stream}/{batch_id:012d}")

    _run(spark, landing, checkpoint, note)


def alerts(spark: SparkSession, root: str) -> DataFrame:
    """One alert per event that any revision put in class High: when it first
    was, its largest magnitude there, and whether its newest revision took it back."""
    schema = "id string, first_high_at timestamp, max_mag double, high boolean, newest struct<updated: timestamp, high: boolean>"
    notes = spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(root)
    merged = notes.groupBy("id").agg(*_alert_parts(*map(F.col, ("first_high_at", "max_mag", "high", "newest"))))
    return merged.where("high").select("id", "first_high_at", "max_mag", (~F.col("newest.high")).alias("retracted"))
