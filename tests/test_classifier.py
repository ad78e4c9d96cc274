"""The significance classifier on the serving table."""

import datetime as dt

import pytest
from quakelake.plans import jobs, queries
from quakelake.session import run_dir


def test_train_score_report_writes_once_and_summarises(spark, tables):
    now = dt.datetime(2025, 6, 1, 12, 0, 0, tzinfo=dt.timezone.utc)
    serving = spark.read.parquet(f"{tables}/serving_events.parquet")
    run = jobs.train_score_report(spark, serving, run_dir(spark, "test-classifier"), now)
    assert run.predictions.count() == serving.count()
    summary = run.summary.first()
    stamped = run.predictions.select("processing_time").distinct().collect()
    assert len(stamped) == 1 and summary["timestamp"] == stamped[0]["processing_time"]
    assert summary["accuracy"] >= 0.90 and len(summary["high_risk_events"]) <= 5
    assert '"prediction_path"' in run.summary_json
