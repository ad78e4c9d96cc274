"""Reports over a scored table: views, filters, the top-k high-risk list and
the one-record run summary.

A scored table has the serving columns plus ``ml_prediction`` (the decoded
predicted class). Everything here is a filter, a partial aggregate or an
ordered limit (each task keeps only its best k rows), so no report gathers
the table in one place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quakelake.functions.columns import CLASS_HIGH
from quakelake.operators.classifier import complete

TOP_K = 5


def prediction_view(scored: DataFrame) -> DataFrame:
    """Each event's title beside its rule class and its predicted class."""
    return scored.select("title", "sig_class", "ml_prediction")


def high_risk(scored: DataFrame, label: str = CLASS_HIGH) -> DataFrame:
    """Events predicted as ``label`` (exact match): title, magnitude, place."""
    return scored.where(F.col("ml_prediction") == F.lit(label)).select(
        "title", F.col("mag").cast("double").alias("mag"), "place_description"
    )


def _disagree() -> Column:
    return F.coalesce(F.col("sig_class") != F.col("ml_prediction"), F.lit(False))


def discrepancies(scored: DataFrame) -> DataFrame:
    """Rows where the rule class and the predicted class are both known and differ."""
    return scored.where(_disagree()).select("id", "title", "sig_class", "ml_prediction")


def discrepancy_count(scored: DataFrame) -> DataFrame:
    """One row: the number of disagreeing rows over the whole scored table."""
    return scored.agg(F.count_if(_disagree()).alias("discrepancies"))


def top_high_risk(scored: DataFrame, k: int = TOP_K, label: str = CLASS_HIGH) -> DataFrame:
    """The ``k`` predicted-``label`` events with the largest magnitudes (NULL
    last, then id, then title), ranked 1..k.

    Planned as a take-ordered: every task keeps its best k rows and one task
    merges them, so the work in one place is bounded by k times the tasks."""
    order = [F.desc_nulls_last("mag"), F.asc_nulls_last("id"), F.asc_nulls_last("title")]
    top = (
        scored.where(F.col("ml_prediction") == F.lit(label))
        .select("id", "title", F.col("mag").cast("double").alias("mag"), "place_description")
        .orderBy(*order)
        .limit(k)
    )
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "rank", "id", "title", "mag", "place_description"
    )


def stamp(df: DataFrame, now: dt.datetime | None = None, col: str = "processing_time") -> DataFrame:
    """Add one processing time to every row: ``now``, or the query's start
    time, which Spark evaluates once per query, so every row gets the same."""
    value = F.current_timestamp() if now is None else F.lit(now).cast("timestamp")
    return df.withColumn(col, value)


def run_summary(
    scored: DataFrame,
    holdout: Column,
    now: dt.datetime | Column,
    prediction_path: str,
    k: int = TOP_K,
) -> DataFrame:
    """The one-record run summary: ``timestamp``, ``accuracy`` on complete
    holdout rows (NULL when there are none), ``high_risk_events`` (up to k
    predicted-High rows, largest magnitude first), ``discrepancies`` and
    ``prediction_path``.

    The measures come from one pass of partial aggregates and one ordered
    limit; the two one-row results are merged by a union and an aggregate,
    not a join."""
    hit = F.coalesce(F.col("ml_prediction") == F.col("sig_class"), F.lit(False))
    judged = holdout & complete()
    event = "struct<title:string,mag:double,place_description:string>"
    counts = scored.agg(
        F.count_if(judged).alias("_n"),
        F.count_if(judged & hit).alias("_hits"),
        F.count_if(_disagree()).alias("discrepancies"),
    ).select(
        (F.col("_hits") / F.nullif(F.col("_n"), F.lit(0))).alias("accuracy"),
        "discrepancies",
        F.lit(None).cast(f"array<struct<rank:int,e:{event}>>").alias("_events"),
    )
    top = top_high_risk(scored, k).select(
        F.lit(None).cast("double").alias("accuracy"),
        F.lit(None).cast("bigint").alias("discrepancies"),
        F.array(
            F.struct(
                F.col("rank"),
                F.struct("title", "mag", "place_description").cast(event).alias("e"),
            )
        ).alias("_events"),
    )
    merged = counts.unionByName(top).agg(
        F.max("accuracy").alias("accuracy"),
        F.max("discrepancies").alias("discrepancies"),
        F.flatten(F.collect_list("_events")).alias("_events"),
    )
    ts = now if isinstance(now, Column) else F.lit(now).cast("timestamp")
    return merged.select(
        ts.alias("timestamp"),
        "accuracy",
        F.transform(F.array_sort("_events"), lambda x: x["e"]).alias("high_risk_events"),
        F.coalesce("discrepancies", F.lit(0)).cast("bigint").alias("discrepancies"),
        F.lit(prediction_path).alias("prediction_path"),
    )


def to_json_records(df: DataFrame, key: str | None = "id", out: str = "json") -> DataFrame:
    """Each row as one JSON object text with every column as a key; NULL
    values are written as explicit nulls and timestamps as ISO-8601 text with
    their UTC offset, to the microsecond."""
    options = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    text = F.to_json(F.struct(*[F.col(c) for c in df.columns]), options).alias(out)
    return df.select(key, text) if key else df.select(text)
