"""End-to-end jobs: each reads its inputs, writes its outputs, and returns a
DataFrame over what it wrote (read back from storage, so the result does not
depend on re-running the job's lineage).

Output locations are arguments; callers on a cluster pass folders below the
shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quakelake.functions.columns import utc_date
from quakelake.operators.classifier import (
    FittedClassifier,
    fit_classifier,
    score,
    with_split,
)
from quakelake.operators.clean import narrow_floats, require_not_null, to_silver
from quakelake.operators.dedupe import BROADCAST_MAX_KEYS, latest_per_key, latest_revisions
from quakelake.operators.enrich import Instant, to_gold
from quakelake.operators.feed import (
    WINDOW_KEYS,
    explode_features,
    features_to_flat,
    latest_usable,
    rejection_reason,
    window_winners,
)
from quakelake.operators.scoring import run_summary, stamp, to_json_records
from quakelake.schemas import SERVING, SILVER_COLUMNS
from quakelake.session import ensure_checkpoint_dir
from quakelake.sources import storage

VERSIONS = "version long, path string"


def rebuild_silver(features: DataFrame, path: str) -> None:
    """Rebuild the cleaned log from the whole bronze archive: clean, keep the
    newest revision of every id, and replace the table, partitioned by event date."""
    latest = latest_revisions(to_silver(features))
    storage.write_partitioned(latest.withColumn("event_date", utc_date("time")), path)


def compact_silver(silver: DataFrame, path: str) -> None:
    """Materialise the newest revision of every event, partitioned by event
    date, replacing any earlier compaction; later time filters then prune."""
    latest = latest_revisions(silver)
    storage.write_partitioned(latest.withColumn("event_date", utc_date("time")), path)


def serving_rows(gold: DataFrame) -> DataFrame:
    """Gold rows as the serving table stores them: 32-bit floats, and no row
    that breaks its NOT NULL rule on the class."""
    return require_not_null(narrow_floats(gold)).select(*SERVING.fieldNames())


def silver_to_gold(
    spark: SparkSession,
    silver: DataFrame,
    places: DataFrame,
    start: Instant,
    out_dir: str,
    end: Instant | None = None,
    jdbc: dict | None = None,
) -> DataFrame:
    """Enrich the cleaned log after ``start`` and publish it. Gold is written
    once as CSV and read back for the serving append, so the geocoding runs
    once per run."""
    gold = to_gold(silver, places, start, end)
    csv_path = f"{out_dir}/gold_csv"
    storage.write_gold(gold, csv_path)
    written = storage.read_gold(spark, csv_path)
    served = serving_rows(written)
    if jdbc is not None:
        storage.write_jdbc(served, jdbc["url"], jdbc["table"], jdbc["properties"])
    else:
        served.write.mode("append").parquet(f"{out_dir}/serving")
    return written


def upsert_serving(
    target: DataFrame,
    batch: DataFrame,
    target_unique: bool = False,
    max_broadcast_keys: int = BROADCAST_MAX_KEYS,
) -> DataFrame:
    """Merge a batch of serving rows into the serving table: one row per id,
    greatest ``updated`` winning (NULL loses), a batch row beating a table row
    on equal ``updated``. Merging the same batch again changes nothing.

    With ``target_unique`` (the target already holds one row per id, as every
    table this merge writes does), only the batch's ids can change. Their ids
    are written to the shared checkpoint folder and counted; up to
    ``max_broadcast_keys`` they are broadcast, the target rows of those ids
    are merged with the batch, and every other target row passes through
    without a shuffle. Otherwise, or beyond the limit, the whole table is
    reduced by id."""
    cols = SERVING.fieldNames()
    target = target.select(*cols)
    if target_unique:
        ensure_checkpoint_dir(batch.sparkSession)
        keys = batch.select(F.col("id").alias("_key")).distinct().checkpoint()
        if keys.count() <= max_broadcast_keys:
            side = F.broadcast(keys)
            same = target["id"].eqNullSafe(side["_key"])
            touched = target.join(side, same, "left_semi")
            untouched = target.join(side, same, "left_anti")
            return _merge(touched, batch.select(*cols)).unionByName(untouched)
    return _merge(target, batch.select(*cols))


def _merge(target: DataFrame, batch: DataFrame) -> DataFrame:
    cols = target.columns
    both = target.withColumn("_from_batch", F.lit(False)).unionByName(batch.withColumn("_from_batch", F.lit(True)))
    return latest_per_key(both, "id", "updated", prefer="_from_batch").select(*cols)


def replace_table(df: DataFrame, root: str) -> DataFrame:
    """Replace the table at ``root`` and return it read back.

    The rows go to a folder of their own. Then one small file names that folder
    as the current version, so readers see the old table or the new one, never
    a part of either, and a run that fails halfway changes nothing. Only one writer
    at a time is allowed: of two, one would be lost."""
    spark = df.sparkSession
    _, version = _current_version(spark, root)
    path = f"{root}/rows/{uuid.uuid4().hex}"
    df.write.parquet(path)
    spark.createDataFrame([(version + 1, path)], VERSIONS).coalesce(1).write.mode("append").parquet(f"{root}/versions")
    return current_table(spark, root)


def current_table(spark: SparkSession, root: str) -> DataFrame:
    """The table that ``replace_table`` last put at ``root``."""
    path, _ = _current_version(spark, root)
    return spark.read.parquet(path)


def _current_version(spark: SparkSession, root: str) -> tuple[str | None, int]:
    try:
        versions = spark.read.schema(VERSIONS).parquet(f"{root}/versions")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None, 0
    newest = versions.orderBy(F.desc("version"), F.desc("path")).first()
    return newest["path"], newest["version"]


def window_features(responses: DataFrame) -> DataFrame:
    """Flat features of the authoritative response of every window, with
    ``ingest_date`` = the window's start date and the raw feature text."""
    chosen = latest_usable(responses).withColumn("ingest_date", F.col("start_date"))
    return explode_features(chosen, keep=("ingest_date", "request_id"))


QUARANTINE_SCHEMA = (
    "request_id bigint, feed string, end_date date, requested_at timestamp, "
    "http_status int, reason string, start_date date"
)


@dataclass
class Landing:
    landed: DataFrame
    quarantine: DataFrame
    uncovered: DataFrame


def land_feed_windows(
    spark: SparkSession,
    responses: DataFrame,
    start: dt.date | str,
    end: dt.date | str,
    bronze_root: str,
    quarantine_root: str,
) -> Landing:
    """Land every feed window whose ``start_date`` lies in ``[start, end]``.

    The latest usable response of each (feed, start_date, end_date) window
    (HTTP 200, a JSON object body; latest ``requested_at``, ties to the larger
    ``request_id``) is exploded into its features array, each element kept
    whole, and landed as JSON Lines under ``ingest_date=<start_date>``,
    replacing earlier landings of those dates only. Unusable responses go to
    the quarantine with their reason (also replaced per date). Returns the
    landed records read back for the range, the quarantined responses, and
    the windows that had no usable response."""
    start = dt.date.fromisoformat(start) if isinstance(start, str) else start
    end = dt.date.fromisoformat(end) if isinstance(end, str) else end
    in_range = responses.where(F.col("start_date").between(F.lit(start), F.lit(end)))

    # Every response is classified once; the classification (no body) is
    # written to the shared folder and serves the winners, the quarantine and
    # the coverage report, so bodies are parsed again only to be landed.
    ensure_checkpoint_dir(spark)
    checked = in_range.select(
        *WINDOW_KEYS, "request_id", "requested_at", "http_status", rejection_reason().alias("reason")
    ).checkpoint()
    ok = F.col("reason").isNull()
    winners = window_winners(checked, usable_when=ok)
    chosen = latest_usable(in_range, winners=winners).withColumn("ingest_date", F.col("start_date"))
    storage.write_landing(explode_features(chosen, keep=("ingest_date", "feed", "request_id")), bronze_root)

    (
        checked.where(~ok)
        .select("request_id", "feed", "start_date", "end_date", "requested_at", "http_status", "reason")
        .write.partitionBy("start_date")
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .parquet(quarantine_root)
    )

    uncovered = (
        checked.groupBy(*WINDOW_KEYS)
        .agg(
            F.count(F.lit(1)).alias("n_attempts"),
            F.max(ok).alias("_covered"),
            F.max(F.struct("requested_at", "request_id", "http_status")).alias("_last"),
        )
        .where(~F.col("_covered"))
        .select("feed", "start_date", "end_date", "n_attempts", F.col("_last.http_status").alias("last_status"))
    )
    in_dates = F.col("ingest_date").between(F.lit(start), F.lit(end))
    landed = storage.read_landing(spark, bronze_root).where(in_dates)
    quarantine = (
        spark.read.schema(QUARANTINE_SCHEMA).parquet(quarantine_root)
        .where(F.col("start_date").between(F.lit(start), F.lit(end)))
    )
    return Landing(landed.select("ingest_date", "feed", "request_id", "id", "feature"), quarantine, uncovered)


def clean_flat(flat: DataFrame) -> DataFrame:
    """Zero-fill and time conversion for flat features (epoch ms to timestamps)."""
    from quakelake.operators.clean import fill_missing, to_timestamps

    return to_timestamps(fill_missing(flat.select(*SILVER_COLUMNS)))


@dataclass
class DailyRun:
    params: dict
    gold: DataFrame


def daily_run(
    spark: SparkSession,
    responses: DataFrame,
    places: DataFrame,
    run_date: dt.date | str,
    out_dir: str,
    jdbc: dict | None = None,
) -> DailyRun:
    """One scheduled day: land the previous day's windows of every feed in
    bronze (replacing that date), append their cleaned rows to the event log,
    enrich the window's events and publish them (CSV and serving table).
    Returns the run parameters (the run's exit value, also written as one JSON
    record to ``parameters``) and the gold rows."""
    run_date = dt.date.fromisoformat(run_date) if isinstance(run_date, str) else run_date
    start = run_date - dt.timedelta(days=1)
    bronze_path, silver_path = f"{out_dir}/bronze", f"{out_dir}/silver"
    todays = responses.where(F.col("start_date") == F.lit(start))
    landed = window_features(todays)
    storage.write_bronze(landed, bronze_path, fmt="parquet")
    bronze = spark.read.parquet(bronze_path).where(F.col("ingest_date") == F.lit(start))
    storage.write_silver(clean_flat(features_to_flat(bronze)), silver_path)
    batch = clean_flat(features_to_flat(bronze))
    gold = silver_to_gold(spark, batch, places, start, out_dir, jdbc=jdbc)
    params = {
        "start_date": start.isoformat(),
        "end_date": run_date.isoformat(),
        "bronze": bronze_path,
        "silver": silver_path,
        "gold": f"{out_dir}/gold_csv",
    }
    record = spark.createDataFrame([(json.dumps(params, sort_keys=True),)], "value string")
    record.coalesce(1).write.text(f"{out_dir}/parameters")
    return DailyRun(params, gold)


@dataclass
class ClassifierRun:
    fitted: FittedClassifier
    predictions: DataFrame
    summary: DataFrame
    summary_json: str
    prediction_path: str


def train_score_report(
    spark: SparkSession,
    serving: DataFrame,
    out_dir: str,
    now: dt.datetime | None = None,
) -> ClassifierRun:
    """Train once on the complete training split, score every row, overwrite
    the predictions table (with ``processing_time``) and build the run
    summary from the table as written, so its timestamp is the stored
    ``processing_time``."""
    now = now or dt.datetime.now(dt.timezone.utc)
    split = with_split(serving)
    fitted = fit_classifier(split.where(F.col("is_train")))
    scored = score(fitted, split)
    path = f"{out_dir}/predictions"
    storage.write_predictions(stamp(scored, now), path)
    predictions = spark.read.parquet(path)
    summary = run_summary(predictions, ~F.col("is_train"), F.lit(now).cast("timestamp"), path)
    text = to_json_records(summary, key=None).first()["json"]
    return ClassifierRun(fitted, predictions, summary, text, path)
