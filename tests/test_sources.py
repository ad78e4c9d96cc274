"""Sources and sinks: the feed data source, archive re-landing, and the
nearest-place join's shuffle path."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F
from quakelake.operators.geocode import HAVERSINE, PLANAR, nearest_place
from quakelake.plans import jobs
from quakelake.sources import feed as feed_source
from quakelake.sources import storage


@pytest.mark.parametrize("metric", [PLANAR, HAVERSINE])
def test_shuffle_join_path_equals_broadcast_path(spark, tables, metric):
    events = spark.read.parquet(f"{tables}/event_log.parquet").select("id", "latitude", "longitude")
    places = spark.read.parquet(f"{tables}/places.parquet")
    broadcast = sorted(nearest_place(events, places, metric=metric).collect())
    # With automatic broadcasting off, an index over the limit is joined by a shuffle.
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = nearest_place(events, places, metric=metric, broadcast_max_candidates=0)
        shuffled_rows = sorted(shuffled.collect())
        plan = shuffled._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert "BroadcastHashJoin" not in plan
    assert broadcast == shuffled_rows


def test_feed_data_source_reads_one_window_per_task(spark, tmp_path):
    # Made-up recorded responses, one file per window start date.
    folder = tmp_path / "feed"
    folder.mkdir()
    for day in ("2025-05-28", "2025-05-29"):
        body = {"type": "FeatureCollection", "features": [{"id": f"ev-{day}", "properties": {"mag": 2}}]}
        (folder / f"{day}.json").write_text(json.dumps(body))
    feed_source.register(spark)
    df = (
        spark.read.format("quake_feed")
        .option("endpoint", f"file://{folder}")
        .option("feed", "test")
        .option("start", "2025-05-28")
        .option("end", "2025-05-30")
        .load()
    )
    assert df.rdd.getNumPartitions() == 2
    rows = sorted(df.collect())
    assert [r["ingest_date"] for r in rows] == [dt.date(2025, 5, 28), dt.date(2025, 5, 29)]
    assert all(r["http_status"] == 200 and json.loads(r["body"])["features"] for r in rows)


def test_feed_data_source_raises_on_a_bad_body(spark, tmp_path):
    folder = tmp_path / "bad"
    folder.mkdir()
    (folder / "2025-05-28.json").write_text('{"features": [')  # made-up cut-off body
    feed_source.register(spark)
    df = (
        spark.read.format("quake_feed")
        .option("endpoint", f"file://{folder}")
        .option("start", "2025-05-28")
        .option("end", "2025-05-29")
        .load()
    )
    with pytest.raises(Exception):
        df.collect()


def test_recorded_feed_reports_windows_without_usable_response(spark):
    schema = "request_id long, feed string, start_date date, end_date date, requested_at timestamp, http_status int, body string"
    rows = [
        (1, "f", dt.date(2025, 1, 1), dt.date(2025, 1, 2), dt.datetime(2025, 1, 2), 200, '{"features": []}'),
        (2, "f", dt.date(2025, 1, 2), dt.date(2025, 1, 3), dt.datetime(2025, 1, 3), 503, "<html/>"),
    ]
    scan = feed_source.scan_recorded_feed(spark.createDataFrame(rows, schema), "2025-01-01", "2025-01-03")
    assert [r["request_id"] for r in scan.answers.collect()] == [1]
    assert [(r["start_date"], r["n_attempts"]) for r in scan.errors.collect()] == [(dt.date(2025, 1, 2), 1)]


def test_archive_relanding_replaces_only_that_date(spark, tmp_path):
    schema = "request_id long, feed string, start_date date, end_date date, requested_at timestamp, http_status int, body string"

    def responses(request_id, day, ids):
        body = json.dumps({"features": [{"id": i, "geometry": {"coordinates": ["1.5", 2]}} for i in ids]})
        return (request_id, "f", day, day + dt.timedelta(days=1), dt.datetime(2025, 1, 10), 200, body)

    d1, d2 = dt.date(2025, 1, 1), dt.date(2025, 1, 2)
    root = str(tmp_path / "archive")
    first = spark.createDataFrame([responses(1, d1, ["a"]), responses(2, d2, ["b"])], schema)
    storage.write_bronze(jobs.window_features(first), root, fmt="parquet")
    again = spark.createDataFrame([responses(3, d2, ["c", "d"])], schema)
    storage.write_bronze(jobs.window_features(again), root, fmt="parquet")
    back = spark.read.parquet(root).select("ingest_date", "id", F.get_json_object("feature", "$.id").alias("raw_id"))
    got = sorted((r["ingest_date"], r["id"]) for r in back.collect())
    assert got == [(d1, "a"), (d2, "c"), (d2, "d")]
    assert os.path.isdir(os.path.join(root, "ingest_date=2025-01-01"))


def _responses(spark, rows):
    schema = (
        "request_id bigint, feed string, start_date date, end_date date, requested_at timestamp, "
        "http_status int, content_type string, body string"
    )
    return spark.createDataFrame(rows, schema)


def _body(*features):
    return json.dumps({"type": "FeatureCollection", "features": list(features)})


def test_landing_with_nothing_to_land_writes_nothing(spark, tmp_path):
    d = dt.date(2025, 3, 1)
    empty = _responses(spark, [(1, "all", d, d + dt.timedelta(days=1), dt.datetime(2025, 3, 2), 200, "application/json", _body())])
    landing = jobs.land_feed_windows(spark, empty, d, d, str(tmp_path / "bronze"), str(tmp_path / "quarantine"))
    assert landing.landed.count() == 0
    assert not any(p.name.startswith("ingest_date=") for p in (tmp_path / "bronze").iterdir())
