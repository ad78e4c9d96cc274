"""Operators on small hand-made rows, including odd ones."""

import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F

from quakelake.operators import audit, clean, enrich, runs, scoring
from quakelake.operators.dedupe import latest_in_window, latest_per_key, latest_revisions
from quakelake.schemas import FEATURE, GOLD, SILVER
from quakelake.sources import storage

UTC = dt.timezone.utc


def ts(ms):
    """A naive UTC datetime, as Spark returns timestamps in a UTC session."""
    return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)


def features(spark, rows):
    """Rows of (id, coordinates, sig, mag, time, updated) as landed features."""
    data = [
        {
            "type": "Feature",
            "id": i,
            "geometry": None if c is None else {"type": "Point", "coordinates": c},
            "properties": {"mag": m, "place": f"near {i}", "time": t, "updated": u, "sig": s,
                           "magType": "ml", "title": f"Event {i}"},
        }
        for i, c, s, m, t, u in rows
    ]
    return spark.createDataFrame(data, FEATURE)


def test_flatten_fill_convert(spark):
    rows = [
        ("e1", [2.2943506, 48.8588443, 10.0], 99, 2.5, 1748476800001, 1748476860001),
        ("e5", None, None, None, 1748480400000, None),
        ("e6", [139.7, 35.7], 0, 1.0, None, 5),
        ("nan", [float("nan"), 91.2, None], 10, 3.0, 0, 0),
    ]
    got = {r["id"]: r for r in clean.to_silver(features(spark, rows)).collect()}
    assert got["e1"]["longitude"] == 2.2943506 and got["e1"]["time"] == ts(1748476800001)
    assert got["e5"]["longitude"] == 0.0 and got["e5"]["latitude"] == 0.0 and got["e5"]["updated"] is None
    assert got["e6"]["elevation"] is None and got["e6"]["time"] == ts(0)
    assert math.isnan(got["nan"]["longitude"]) and got["nan"]["latitude"] == 91.2


def test_fill_missing_with_no_columns_changes_nothing(spark):
    df = clean.flatten_features(features(spark, [("x", None, None, None, None, None)]))
    assert clean.fill_missing(df, ()).collect() == df.collect()


def test_epoch_millis_round_trip_is_exact(spark):
    # Values where going through a double loses a microsecond.
    ms = [1, 999, 1099999999999, 1748476800001, -1]
    df = spark.createDataFrame([(m,) for m in ms], "ms long")
    back = clean.to_timestamps(df, ["ms"]).select(F.unix_millis("ms").alias("ms")).collect()
    assert [r["ms"] for r in back] == ms


def silver_rows(spark, rows):
    return spark.createDataFrame(
        [(i, lon, lat, 1.0, "t", "p", s, 2.0, "ml", ts(t), None if u is None else ts(u)) for i, lon, lat, s, t, u in rows],
        SILVER,
    )


def test_latest_revision_wins_and_null_loses(spark):
    df = silver_rows(
        spark,
        [
            ("a", 1.0, 1.0, 10, 1000, 5000),
            ("a", 2.0, 2.0, 20, 2000, 9000),
            ("a", 2.0, 2.0, 20, 2000, 9000),
            ("a", 3.0, 3.0, 30, 3000, None),
            ("b", 1.0, 1.0, 10, 1000, None),
        ],
    )
    got = {r["id"]: r for r in latest_revisions(df).collect()}
    assert got["a"]["sig"] == 20 and got["b"]["sig"] == 10
    assert sorted(latest_revisions(latest_revisions(df)).collect()) == sorted(latest_revisions(df).collect())


def test_prefer_breaks_equal_versions(spark):
    df = spark.createDataFrame([("a", 1, "old", False), ("a", 1, "new", True)], "id string, v long, x string, p boolean")
    assert latest_per_key(df, "id", "v", prefer="p").collect()[0]["x"] == "new"


def test_revision_may_move_time_across_the_window(spark):
    df = silver_rows(spark, [("a", 0.0, 0.0, 1, 2000, 1), ("a", 0.0, 0.0, 1, 500, 2)])
    places = spark.createDataFrame([(1, "x", None, "XX", 0.0, 0.0)], "place_id long, name string, admin1 string, cc string, lat double, lon double")
    assert enrich.to_gold(df, places, ts(1000)).count() == 0


def test_window_bounds_tile(spark):
    df = silver_rows(spark, [(str(i), 0.0, 0.0, 1, t, 1) for i, t in enumerate([0, 1000, 2000, 3000])])
    a, b, c = ts(0), ts(2000), ts(3000)
    left = clean.events_after(df, a, b).collect()
    right = clean.events_after(df, b, c).collect()
    assert sorted(left + right) == sorted(clean.events_after(df, a, c).collect())
    assert len(left) == 2 and len(right) == 1


def test_significance_bands(spark):
    df = spark.createDataFrame([(s,) for s in (None, -1, 99, 100, 499, 500)], "sig long")
    got = [r["c"] for r in df.select(enrich.significance_class("sig").alias("c")).collect()]
    assert got == ["High", "Low", "Low", "Moderate", "Moderate", "High"]
    nulls = df.select(enrich.significance_class("sig", null_class=None).alias("c"))
    assert clean.require_not_null(nulls, ["c"]).count() == 5


def test_narrow_floats_rounds_to_nearest(spark):
    df = spark.createDataFrame([(0.1, float("nan"), None, 1e40)], "longitude double, latitude double, elevation double, mag double")
    r = clean.narrow_floats(df).collect()[0]
    assert r["longitude"] == pytest.approx(0.1, rel=1e-7) and math.isnan(r["latitude"]) and r["elevation"] is None


def test_cap_rows_takes_first_in_time_then_id(spark):
    df = silver_rows(spark, [("b", 0.0, 0.0, 1, 1000, 1), ("a", 0.0, 0.0, 1, 1000, 1), ("c", 0.0, 0.0, 1, 500, 1)])
    assert [r["id"] for r in clean.cap_rows(df, 2).collect()] == ["c", "a"]


def test_gold_csv_round_trip_keeps_odd_text(spark, tmp_path):
    odd = ['a, b', 'say "hi"', '  spaced  ', 'Zürich ☃', '', None, 'line\nbreak']
    rows = [
        (f"id{i}", 1.0 / 3, -0.0, float("nan"), t, t, i, 2.5, "ml", ts(1748476800123), None, "FR", "Low")
        for i, t in enumerate(odd)
    ]
    df = spark.createDataFrame(rows, GOLD)
    path = str(tmp_path / "gold")
    storage.write_gold(df, path)
    storage.write_gold(df, path)
    back = storage.read_gold(spark, path).collect()
    assert len(back) == 2 * len(rows)
    by_id = {r["id"]: r for r in back}
    for i, t in enumerate(odd):
        r = by_id[f"id{i}"]
        assert r["title"] == t
        assert r["longitude"] == 1.0 / 3 and r["time"] == ts(1748476800123)


def test_bronze_relanding_replaces_only_its_date(spark, tmp_path):
    root = str(tmp_path / "bronze")
    day1 = spark.createDataFrame([(dt.date(2025, 1, 1), '{"id": "a"}')], "ingest_date date, feature string")
    day2 = spark.createDataFrame([(dt.date(2025, 1, 2), '{"id": "b"}')], "ingest_date date, feature string")
    storage.write_bronze(day1, root)
    storage.write_bronze(day2, root)
    storage.write_bronze(day2, root)
    back = storage.read_bronze(spark, root).select("ingest_date", "id").collect()
    assert sorted((r["ingest_date"].day, r["id"]) for r in back) == [(1, "a"), (2, "b")]


def test_whole_number_magnitudes_read_as_double(spark, tmp_path):
    path = tmp_path / "day.json"
    path.write_text(json.dumps([{"id": "a", "properties": {"mag": 3}}, {"id": "b", "properties": {"mag": 4}}]))
    df = storage.read_bronze(spark, str(path), multiline=True)
    assert dict(df.select("properties.mag").dtypes)["mag"] == "double"
    assert sorted(r["mag"] for r in df.select("properties.mag").collect()) == [3.0, 4.0]


def test_restart_plan_and_status(spark):
    rows = [
        (1, "f", "bronze", dt.date(2025, 1, 1), dt.date(2025, 1, 2), ts(1), ts(2), "Succeeded"),
        (2, "f", "silver", dt.date(2025, 1, 1), dt.date(2025, 1, 2), ts(3), None, "Failed"),
        (3, "f", "silver", dt.date(2025, 1, 1), dt.date(2025, 1, 2), ts(4), None, "inprogress"),
        (4, "g", "bronze", dt.date(2025, 1, 1), dt.date(2025, 1, 2), ts(1), ts(3), "succeeded"),
        (5, "g", "silver", dt.date(2025, 1, 1), dt.date(2025, 1, 2), ts(1), ts(3), "Succeeded"),
        (6, "g", "gold", dt.date(2025, 1, 1), dt.date(2025, 1, 2), ts(1), ts(3), "SUCCEEDED"),
        (7, "g", "ml", dt.date(2025, 1, 1), dt.date(2025, 1, 2), ts(1), ts(3), "Succeeded"),
    ]
    schema = "run_id long, feed string, stage string, start_date date, end_date date, started_at timestamp, ended_at timestamp, status string"
    df = spark.createDataFrame(rows, schema)
    plan = runs.restart_plan(df).collect()
    assert [(r["feed"], r["stage"], r["last_status"], r["attempts"]) for r in plan] == [("f", "silver", "inprogress", 2)]
    status = {(r["feed"], r["stage"]): r for r in runs.stage_status(df).collect()}
    assert status[("f", "bronze")]["duration_s"] == pytest.approx(0.001)
    assert status[("f", "silver")]["run_id"] == 3 and status[("f", "silver")]["duration_s"] is None


def test_audits_on_duplicates(spark):
    bronze = features(spark, [("a", [1.0, 2.0, 3.0], 1, 1.0, 0, 5), ("a", [1.0, 2.0, 3.0], 1, 1.0, 0, 5), ("a", [1.0, 2.0], 1, 2.5, 0, 7)])
    bronze = bronze.withColumn("ingest_date", F.lit(dt.date(1970, 1, 1))).withColumn("landed_at", F.lit(ts(86_400_000 * 4)))
    dup = audit.duplicate_row_audit(bronze).collect()[0]
    assert (dup["n_rows"], dup["n_distinct_rows"], dup["n_duplicate_rows"], dup["n_ids"], dup["n_repeated_ids"]) == (3, 2, 1, 1, 1)
    hist = audit.revision_history(bronze).collect()[0]
    assert (hist["n_rows"], hist["n_versions"], hist["mag_range"], hist["n_times"]) == (3, 2, 1.5, 1)
    late = audit.late_arrival_report(bronze).collect()[0]
    assert late["n_late"] == 3 and late["max_delay_days"] == 3.0 and late["n_outside"] == 0
    quality = audit.bronze_quality(audit.coordinate_checks(bronze)).collect()[0]
    assert quality["n_short"] == 1 and quality["n_no_coords"] == 0


def test_top_k_and_summary_without_high_rows(spark):
    scored = spark.createDataFrame(
        [("a", "t", 5.0, "p", "High", "Low"), ("b", "t", None, "p", "Low", None)],
        "id string, title string, mag double, place_description string, sig_class string, ml_prediction string",
    ).withColumn("elevation", F.lit(1.0))
    assert scoring.top_high_risk(scored).count() == 0
    now = dt.datetime(2025, 1, 1, tzinfo=UTC)
    summary = scoring.run_summary(scored, F.lit(True), now, "/p").collect()
    assert len(summary) == 1 and summary[0]["high_risk_events"] == [] and summary[0]["discrepancies"] == 1
    assert summary[0]["accuracy"] == 0.0
    text = scoring.to_json_records(scoring.run_summary(scored, F.lit(False), now, "/p"), key=None).first()["json"]
    assert json.loads(text)["accuracy"] is None


@pytest.mark.parametrize("max_keys, others", [(0, 20), (100, 20), (100, 0)])
def test_window_first_dedupe_equals_dedupe_then_window(spark, max_keys, others):
    rows = [
        ("moved_out", 1, 10, 1),   # an old revision inside the window, the newest outside
        ("moved_out", 2, 1, 2),
        ("moved_in", 3, 1, 1),     # the newest revision moved into the window
        ("moved_in", 4, 20, 5),
        ("null_wins_nothing", 5, 30, None),  # a NULL version loses to any value
        ("null_wins_nothing", 6, 3, 0),
        ("only_null", 7, 40, None),
        ("only_null", 7, 40, None),  # an exact duplicate row
        ("outside", 8, 2, 1),
        ("inside_twice", 9, 50, 7),
        ("inside_twice", 10, 51, 8),
        (None, 11, 60, 1),          # a NULL key is one group of its own
    ] + [(f"old{n}", n, 1, 1) for n in range(others)]  # many of them: the window's keys are worth a filter
    df = spark.createDataFrame(
        [(i, float(m), ts(t * 1000), None if u is None else ts(u * 1000)) for i, m, t, u in rows],
        "id string, mag double, time timestamp, updated timestamp",
    )
    window = clean.time_window(ts(5_000))
    want = sorted(latest_per_key(df, "id", "updated").where(window).collect(), key=repr)
    got = sorted(latest_in_window(df, window, max_broadcast_keys=max_keys).collect(), key=repr)
    assert got == want
    assert sorted(r["id"] or "" for r in got) == ["", "inside_twice", "moved_in", "only_null"]


def test_rolling_activity_trailing_days(spark):
    day = 86_400_000
    rows = [
        ("JP", 1.0, 0), ("JP", 3.0, 0), ("JP", 2.0, day),       # two events on day 0, one on day 1
        ("JP", 5.0, 7 * day),                                   # day 7: day 0 has left the 7-day frame
        ("JP", 4.0, 6 * day + 1),                               # day 6: days 0 and 1 are still in it
        ("US", None, 3 * day), (None, 2.5, 3 * day),            # NULL magnitude; NULL country is a group
    ]
    gold = spark.createDataFrame([(c, m, ts(t)) for c, m, t in rows], "country_code string, mag double, time timestamp")
    got = {(r["country_code"], r["event_date"].toordinal() - dt.date(1970, 1, 1).toordinal()): r
           for r in enrich.rolling_activity(gold).collect()}
    assert (got[("JP", 0)]["n_events"], got[("JP", 0)]["n_events_7d"], got[("JP", 0)]["max_mag_7d"]) == (2, 2, 3.0)
    assert (got[("JP", 6)]["n_events_7d"], got[("JP", 6)]["max_mag_7d"]) == (4, 4.0)
    assert (got[("JP", 7)]["n_events_7d"], got[("JP", 7)]["max_mag_7d"]) == (3, 5.0)
    assert got[("US", 3)]["max_mag"] is None and got[("US", 3)]["n_events_7d"] == 1
    assert got[(None, 3)]["n_events_7d"] == 1
    assert len(got) == 6


def _serving_rows(spark, rows):
    from quakelake.schemas import SERVING

    data = [
        (i, 1.0, 2.0, 3.0, title, "somewhere", 10, 1.5, "ml", ts(0), None if u is None else ts(u), "JP", "Low")
        for i, title, u in rows
    ]
    return spark.createDataFrame(data, SERVING)


@pytest.mark.parametrize("target_unique,max_keys", [(False, 100), (True, 100), (True, 0)])
def test_serving_merge_paths_agree(spark, target_unique, max_keys):
    from quakelake.plans import jobs

    target = _serving_rows(spark, [("a", "old a", 1), ("b", "table b", 5), ("c", "table c", 3), ("e", "kept e", None)])
    batch = _serving_rows(spark, [
        ("a", "new a", 2),        # newer revision wins
        ("b", "stale b", 4),      # older revision loses
        ("c", "batch c", 3),      # equal version: the batch row wins
        ("d", "first d", 1),      # a new id, twice in the batch
        ("d", "second d", 9),
        ("e", "null e", None),    # NULL against NULL: the batch row wins
    ])
    merged = jobs.upsert_serving(target, batch, target_unique=target_unique, max_broadcast_keys=max_keys)
    got = sorted((r["id"], r["title"]) for r in merged.collect())
    assert got == [("a", "new a"), ("b", "table b"), ("c", "batch c"), ("d", "second d"), ("e", "null e")]
    again = jobs.upsert_serving(merged, batch, target_unique=target_unique, max_broadcast_keys=max_keys)
    assert sorted((r["id"], r["title"]) for r in again.collect()) == got


def test_serving_kept_by_day_rewrites_only_touched_days(spark):
    from quakelake.plans import jobs
    from quakelake.schemas import SERVING
    from quakelake.session import run_dir
    from quakelake.streaming import incremental

    day_ms = 86_400_000

    def rows(spec):
        return spark.createDataFrame(
            [
                (i, 1.0, 2.0, 3.0, title, "somewhere", 10, 1.5, "ml", ts(d * day_ms), None if u is None else ts(u), "JP", "Low")
                for i, title, d, u in spec
            ],
            SERVING,
        )

    target = rows([
        ("a", "old a", 1, 1),
        ("a", "older a", 3, 0),     # the table repeats an id on another day
        ("b", "table b", 2, 5),
        ("c", "table c", 3, 3),
        ("e", "kept e", 4, None),   # not in the batch: its day stays as it is
    ])
    batch = rows([
        ("a", "new a", 5, 2),       # newer revision moves the event to day 5
        ("b", "stale b", 2, 4),     # older revision loses
        ("c", "batch c", 3, 3),     # equal version: the batch row wins
        ("d", "first d", 6, 1),     # a new id
    ])
    root = run_dir(spark, "test-serving-by-day")
    incremental.upsert_serving_days(spark, target, root, 0)
    days = incremental.upsert_serving_days(spark, batch, root, 1)
    assert days == {dt.date(1970, 1, d) for d in (2, 3, 4, 6, 7)}

    def state():
        return sorted(tuple(r) for r in incremental.current(spark, root, "serving").collect())

    expected = sorted(tuple(r) for r in jobs.upsert_serving(target, batch).collect())
    assert state() == expected
    assert sorted(r["title"] for r in incremental.current(spark, root, "serving").collect()) == [
        "batch c", "first d", "kept e", "new a", "table b"
    ]
    incremental.upsert_serving_days(spark, batch, root, 1)
    assert state() == expected


def test_json_records_keep_every_column(spark):
    at = dt.datetime(2025, 1, 2, 3, 4, 5, 678901, tzinfo=dt.timezone.utc)
    rows = [("a", 1.5, None, at), ("b", None, 'say "hi"\n', None), (None, -0.25, "", at)]
    df = spark.createDataFrame(rows, "id string, mag double, place string, time timestamp")
    got = [(r["id"], json.loads(r["json"])) for r in scoring.to_json_records(df).collect()]
    text = "2025-01-02T03:04:05.678901Z"
    assert got == [
        ("a", {"id": "a", "mag": 1.5, "place": None, "time": text}),
        ("b", {"id": "b", "mag": None, "place": 'say "hi"\n', "time": None}),
        (None, {"id": None, "mag": -0.25, "place": "", "time": text}),
    ]


def test_distinct_events_per_day_are_near_the_exact_number(spark):
    day = 86_400_000
    ids = spark.range(6000).selectExpr("concat('e', id % 2000) as id", f"named_struct('time', (id % 2) * {day}L + 5) as properties")
    untimed = spark.sql("select 'x' as id, named_struct('time', cast(null as bigint)) as properties")
    got = {str(r["event_date"]): (r["n_rows"], r["n_ids"]) for r in audit.distinct_events_per_day(ids.union(untimed)).collect()}
    assert sorted(got) == ["1970-01-01", "1970-01-02"]
    assert all(n_rows == 3000 and abs(n_ids - 1000) <= 50 for n_rows, n_ids in got.values())
