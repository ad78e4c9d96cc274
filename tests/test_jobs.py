"""What jobs leave behind besides their rows, and values of queries without
reference SQL. All rows here are made up for the tests."""

import datetime as dt
import glob
import json
import math

from quakelake.operators import enrich
from quakelake.plans import jobs
from quakelake.sources import storage

UTC = dt.timezone.utc


def test_replaced_table_is_current_and_survives_a_failed_run(spark, tmp_path):
    root = str(tmp_path / "serving")
    assert jobs.replace_table(spark.range(3), root).count() == 3
    assert jobs.replace_table(spark.range(5), root).count() == 5
    spark.range(9).write.parquet(f"{root}/rows/unfinished")  # written, but never named as current
    assert jobs.current_table(spark, root).count() == 5


def test_daily_run_leaves_its_parameters_and_gold(spark, tmp_path):
    feature = {"type": "Feature", "id": "aa1", "geometry": {"type": "Point", "coordinates": [1.0, 2.0, 3.0]}, "properties": {"mag": 4, "sig": 500, "time": 1714608000000, "updated": 1714608000001}}
    body = json.dumps({"type": "FeatureCollection", "features": [feature]})
    day = dt.date(2024, 5, 2)
    responses = spark.createDataFrame(
        [(1, "f", day, day + dt.timedelta(days=1), dt.datetime(2024, 5, 3, tzinfo=UTC), 200, "application/json", body)],
        "request_id long, feed string, start_date date, end_date date, requested_at timestamp, http_status int, content_type string, body string",
    )
    places = spark.createDataFrame([(1, "t", "x", "AA", 2.0, 1.0)], "place_id long, name string, admin1 string, cc string, lat double, lon double")
    run = jobs.daily_run(spark, responses, places, "2024-05-03", str(tmp_path))
    # The event happened at midnight, and the window is open at its start.
    assert run.gold.count() == 0
    [path] = glob.glob(f"{tmp_path}/parameters/part-*")
    with open(path, encoding="utf-8") as file:
        assert json.load(file) == run.params
    assert storage.read_silver(spark, run.params["silver"]).first()["mag"] == 4.0


def test_two_appends_of_a_batch_double_the_log(spark, tmp_path):
    row = ("a", 1.0, 2.0, 3.0, "t", "p", 5, 1.5, "ml", dt.datetime(2024, 1, 1, tzinfo=UTC), None)
    log = spark.createDataFrame([row], storage.SILVER)
    for _ in range(2):
        storage.write_silver(log, str(tmp_path / "log"))
    assert [tuple(r)[:9] for r in storage.read_silver(spark, str(tmp_path / "log")).collect()] == [row[:9]] * 2


def test_gold_report_by_day_values(spark):
    at = dt.datetime(2024, 1, 1, 23, 59, tzinfo=UTC)
    rows = [("a", 50, 1.0, at), ("b", 60, 2.0, at), ("c", 700, 5.0, at), ("d", 70, 3.0, at + dt.timedelta(minutes=1))]
    events = enrich.classify_significance(spark.createDataFrame(rows, "id string, sig long, mag double, time timestamp"))
    report = {(r["event_date"], r["sig_class"]): (r["n_events"], r["max_mag"], r["mean_mag"], r["max_sig"]) for r in enrich.gold_report_by_day(events).collect()}
    assert report == {
        (dt.date(2024, 1, 1), "Low"): (2, 2.0, 1.5, 60),
        (dt.date(2024, 1, 1), "High"): (1, 5.0, 5.0, 700),
        (dt.date(2024, 1, 2), "Low"): (1, 3.0, 3.0, 70),
    }


def test_approximate_reports_are_close(spark):
    serving = spark.range(1000).selectExpr("'AA' as country_code", "cast(id as float) as mag", "cast(id as string) as id")
    [row] = enrich.magnitude_quantiles(serving).collect()
    numbers = [v for v in row if isinstance(v, float) and not math.isnan(v)]
    assert all(any(abs(v - want) <= 10 for v in numbers) for want in (500, 900, 990))
