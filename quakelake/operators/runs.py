"""Scheduler run history and feed coverage: what ran, what failed, what is missing.

All reports are grouped aggregations keyed by feed window, so the work per
window is a handful of partial aggregates and never a sort of its attempts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quakelake.operators.feed import HTTP_OK, is_json_object

STAGES = ("bronze", "silver", "gold", "ml")
WINDOW = ("feed", "start_date", "end_date")
SUCCEEDED = "succeeded"
NOT_STARTED = "not_started"


def _succeeded(status: str = "status") -> F.Column:
    return F.coalesce(F.lower(F.col(status)) == F.lit(SUCCEEDED), F.lit(False))


def stage_status(runs: DataFrame) -> DataFrame:
    """Per window and stage: the latest attempt (greatest started_at, ties to
    the larger run_id) with its lower-cased status and duration in seconds,
    the number of attempts and whether any attempt succeeded."""
    latest = F.max(F.struct("started_at", "run_id", "ended_at", "status")).alias("_last")
    agg = runs.groupBy(*WINDOW, "stage").agg(
        latest,
        F.count(F.lit(1)).alias("n_attempts"),
        F.max(_succeeded()).alias("ever_succeeded"),
    )
    duration = (F.unix_micros("_last.ended_at") - F.unix_micros("_last.started_at")) / F.lit(1e6)
    return agg.select(
        *WINDOW,
        "stage",
        F.col("_last.run_id").alias("run_id"),
        F.lower("_last.status").alias("status"),
        duration.alias("duration_s"),
        "n_attempts",
        "ever_succeeded",
    )


def restart_plan(runs: DataFrame, stages: tuple[str, ...] = STAGES) -> DataFrame:
    """Per window with unfinished stages: the first stage, in pipeline order,
    that never succeeded, with its last status ('not_started' if never tried)
    and its number of attempts."""
    per_stage = stage_status(runs)
    known = per_stage.where(F.col("stage").isin(*stages))
    by_window = known.groupBy(*WINDOW).agg(
        *[
            F.max(F.when(F.col("stage") == s, F.struct("ever_succeeded", "status", "n_attempts"))).alias(s)
            for s in stages
        ]
    )
    windows = runs.select(*WINDOW).distinct()
    by_window = windows.join(by_window, list(WINDOW), "left")

    def done(s: str) -> F.Column:
        return F.coalesce(F.col(f"{s}.ever_succeeded"), F.lit(False))

    first = F.lit(None).cast("string")
    for s in reversed(stages):
        first = F.when(~done(s), F.lit(s)).otherwise(first)
    pick = None
    for s in stages:
        cond = F.col("stage") == F.lit(s)
        pick = F.when(cond, F.col(s)) if pick is None else pick.when(cond, F.col(s))
    planned = by_window.withColumn("stage", first).where(F.col("stage").isNotNull()).withColumn("_s", pick)
    return planned.select(
        *WINDOW,
        "stage",
        F.coalesce(F.col("_s.status"), F.lit(NOT_STARTED)).alias("last_status"),
        F.coalesce(F.col("_s.n_attempts"), F.lit(0)).cast("bigint").alias("attempts"),
    )


def missing_windows(
    responses: DataFrame,
    start: dt.date | str,
    end: dt.date | str,
) -> DataFrame:
    """One-day windows ``[d, d + 1)`` of every feed, ``start <= d <= end``, that
    have no usable response (HTTP 200 and a JSON object body), with the number
    of responses of any kind and the status of the latest one.

    Every feed's days are generated from the feed list by ``sequence``, so the
    grid of windows is made without a join."""
    start = dt.date.fromisoformat(start) if isinstance(start, str) else start
    end = dt.date.fromisoformat(end) if isinstance(end, str) else end
    days = F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias("start_date")
    grid = responses.select("feed").distinct().select("feed", days)
    one_day = responses.where(F.col("end_date") == F.date_add("start_date", 1))
    ok = F.coalesce(F.col("http_status") == F.lit(HTTP_OK), F.lit(False)) & is_json_object("body")
    seen = one_day.groupBy("feed", "start_date").agg(
        F.count(F.lit(1)).alias("n_attempts"),
        F.max(ok).alias("_covered"),
        F.max(F.struct("requested_at", "request_id", "http_status")).alias("_last"),
    )
    return (
        grid.join(seen, ["feed", "start_date"], "left")
        .where(~F.coalesce(F.col("_covered"), F.lit(False)))
        .select(
            "feed",
            "start_date",
            F.coalesce("n_attempts", F.lit(0)).cast("bigint").alias("n_attempts"),
            F.col("_last.http_status").cast("int").alias("last_status"),
        )
    )
