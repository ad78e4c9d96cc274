"""Incremental jobs: restarts neither lose nor repeat rows."""

import datetime as dt
from collections import Counter
from pathlib import Path

from quakelake.operators.dedupe import latest_revisions
from pyspark.sql import types as T

from quakelake.operators.clean import to_silver
from quakelake.schemas import FEATURE, SERVING, SILVER
from quakelake.session import run_dir
from quakelake.sources import storage
from quakelake.streaming import incremental

LANDED = T.StructType(list(FEATURE.fields) + [T.StructField("ingest_date", T.DateType())])


def landed(spark, ids, day):
    data = [
        {"type": "Feature", "id": i, "geometry": {"type": "Point", "coordinates": [1.0, 2.0, 3.0]},
         "properties": {"mag": 1.0, "time": 1000 * n, "updated": None, "sig": n}, "ingest_date": day}
        for n, i in enumerate(ids)
    ]
    return spark.createDataFrame(data, LANDED)


def test_ingest_catch_up_and_restart(spark):
    root = run_dir(spark, "test-ingest")
    landing, silver, ckpt = f"{root}/landing", f"{root}/silver", f"{root}/ckpt"
    landed(spark, ["a", "b", "b"], dt.date(2025, 1, 1)).write.parquet(landing)
    incremental.ingest(spark, landing, silver, ckpt, LANDED)
    assert storage.read_silver(spark, silver).count() == 3
    incremental.ingest(spark, landing, silver, ckpt, LANDED)  # nothing new
    assert storage.read_silver(spark, silver).count() == 3
    landed(spark, ["c"], dt.date(2025, 1, 2)).write.mode("append").parquet(landing)
    incremental.ingest(spark, landing, silver, ckpt, LANDED)
    assert sorted(r["id"] for r in storage.read_silver(spark, silver).collect()) == ["a", "b", "b", "c"]


def test_gold_upsert_keeps_newest_revision(spark):
    root = run_dir(spark, "test-gold")
    landing = f"{root}/landing"
    places = spark.createDataFrame([(1, "p", None, "XX", 0.0, 0.0)], "place_id long, name string, admin1 string, cc string, lat double, lon double")

    def batch(rows):
        return spark.createDataFrame(
            [(i, 0.0, 0.0, 1.0, "t", "p", s, 1.0, "ml", dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 1) + dt.timedelta(seconds=u))
             for i, s, u in rows],
            SILVER,
        )

    batch([("a", 10, 1), ("b", 600, 1)]).write.parquet(landing)
    incremental.gold(spark, landing, places, f"{root}/gold", f"{root}/ckpt")
    batch([("a", 200, 2), ("b", 50, 0)]).write.mode("append").parquet(landing)
    incremental.gold(spark, landing, places, f"{root}/gold", f"{root}/ckpt")
    incremental.gold(spark, landing, places, f"{root}/gold", f"{root}/ckpt")
    got = {r["id"]: r for r in incremental.current(spark, f"{root}/gold").collect()}
    assert got["a"]["sig"] == 200 and got["a"]["sig_class"] == "Moderate"
    assert got["b"]["sig"] == 600 and got["b"]["country_code"] == "XX"
    everything = spark.read.parquet(landing)
    assert incremental.current(spark, f"{root}/gold").count() == latest_revisions(everything).count()


def test_revision_moving_day_leaves_one_row_and_counts_follow(spark):
    root = run_dir(spark, "test-counts")
    landing = f"{root}/landing"
    places = spark.createDataFrame(
        [(1, "p", None, "XX", 0.0, 0.0), (2, "q", None, "YY", 50.0, 50.0)],
        "place_id long, name string, admin1 string, cc string, lat double, lon double",
    )

    def batch(rows):
        return spark.createDataFrame(
            [(i, lon, lat, 1.0, "t", "p", s, m, "ml", dt.datetime(2025, 1, day), dt.datetime(2025, 2, 1, 0, u))
             for i, lon, lat, s, m, day, u in rows],
            SILVER,
        )

    batch([("a", 0.0, 0.0, 10, 1.0, 1, 1), ("b", 0.0, 0.0, 10, 2.0, 1, 1)]).write.parquet(landing)
    incremental.country_counts(spark, landing, places, f"{root}/state", f"{root}/ckpt")
    # A later revision of "a" moves it to another day, country and class.
    batch([("a", 50.0, 50.0, 600, 3.0, 5, 2), ("b", 0.0, 0.0, 10, 9.0, 1, 0)]).write.mode("append").parquet(landing)
    incremental.country_counts(spark, landing, places, f"{root}/state", f"{root}/ckpt")
    incremental.country_counts(spark, landing, places, f"{root}/state", f"{root}/ckpt")
    gold = {r["id"]: r for r in incremental.current(spark, f"{root}/state").collect()}
    assert len(gold) == 2 and gold["a"]["country_code"] == "YY" and gold["b"]["mag"] == 2.0
    counts = {(r["country_code"], r["sig_class"]): (r["n_events"], r["max_mag"]) for r in incremental.running_counts(spark, f"{root}/state").collect()}
    assert counts == {("XX", "Low"): (1, 2.0), ("YY", "High"): (1, 3.0)}


def test_gold_batch_writes_one_file_per_day(spark):
    root = run_dir(spark, "test-gold-files")
    landing = f"{root}/landing"
    places = spark.createDataFrame([(1, "p", None, "XX", 0.0, 0.0)], "place_id long, name string, admin1 string, cc string, lat double, lon double")
    rows = [
        (f"e{n}", 0.0, 0.0, 1.0, "t", "p", n, 1.0, "ml", dt.datetime(2025, 1, 1 + n % 3), dt.datetime(2025, 1, 5))
        for n in range(300)
    ]
    spark.createDataFrame(rows, SILVER).repartition(8).write.parquet(landing)
    incremental.gold(spark, landing, places, f"{root}/gold", f"{root}/ckpt")
    base = f"{root}/gold/gold".removeprefix("file:")
    per_day = Counter(p.parent.name for p in Path(base).glob("v=*/part_day=*/*.parquet"))
    assert sorted(per_day) == ["part_day=2025-01-01", "part_day=2025-01-02", "part_day=2025-01-03"]
    assert set(per_day.values()) == {1}
    assert incremental.current(spark, f"{root}/gold").count() == 300


def test_streams_and_plain_appends_share_the_cleaned_log(spark):
    root = run_dir(spark, "test-shared-log")
    landing, silver = f"{root}/landing", f"{root}/silver"

    def cleaned(*ids):
        return to_silver(landed(spark, ids, dt.date(2025, 1, 1)))

    storage.write_silver(cleaned("a", "b"), silver)
    landed(spark, ["c"], dt.date(2025, 1, 2)).write.parquet(landing)
    incremental.ingest(spark, landing, silver, f"{root}/ckpt", LANDED)
    storage.write_silver(cleaned("d"), silver)
    assert sorted(r["id"] for r in storage.read_silver(spark, silver).collect()) == ["a", "b", "c", "d"]
    # A replayed batch replaces its own folder; another stream adds its rows.
    stream = spark.read.json(f"{root}/ckpt/metadata").first()["id"]
    storage.write_silver_batch(cleaned("c"), silver, stream, 0)
    incremental.ingest(spark, landing, silver, f"{root}/ckpt2", LANDED)
    assert sorted(r["id"] for r in storage.read_silver(spark, silver).collect()) == ["a", "b", "c", "c", "d"]


def test_new_checkpoint_continues_the_gold_table(spark):
    root = run_dir(spark, "test-second-checkpoint")
    places = spark.createDataFrame([(1, "p", None, "XX", 0.0, 0.0)], "place_id long, name string, admin1 string, cc string, lat double, lon double")

    def land(folder, rows):
        values = [(i, 0.0, 0.0, 1.0, "t", "p", sig, 1.0, "ml", dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2, 0, u)) for i, sig, u in rows]
        spark.createDataFrame(values, SILVER).write.mode("append").parquet(f"{root}/{folder}")

    for n in range(2):
        land("first", [("a", n, n)])
        incremental.gold(spark, f"{root}/first", places, f"{root}/gold", f"{root}/ckpt1")
    land("second", [("a", 700, 5), ("b", 1, 1)])
    incremental.gold(spark, f"{root}/second", places, f"{root}/gold", f"{root}/ckpt2")
    assert {r["id"]: r["sig"] for r in incremental.current(spark, f"{root}/gold").collect()} == {"a": 700, "b": 1}


def test_repeated_serving_batch_is_merged_once(spark):
    root = run_dir(spark, "test-serving-batches")

    def batch(*ids):
        row = {"longitude": 0.0, "latitude": 0.0, "time": dt.datetime(2025, 1, 1), "sig_class": "Low"}
        return spark.createDataFrame([{"id": i, **row} for i in ids], T.StructType([T.StructField(f.name, f.dataType) for f in SERVING.fields]))

    for batch_id, ids in ((0, "ab"), (1, "c"), (0, "ab")):
        incremental.upsert_serving_days(spark, batch(*ids), root, batch_id)
    assert sorted(r["id"] for r in incremental.current(spark, root, "serving").collect()) == ["a", "b", "c"]


def test_backlog_in_small_batches_gives_the_same_gold(spark):
    root = run_dir(spark, "test-gold-batches")
    places = spark.createDataFrame([(1, "p", None, "XX", 0.0, 0.0)], "place_id long, name string, admin1 string, cc string, lat double, lon double")
    start = dt.datetime(2025, 1, 1)
    for n in range(3):
        rows = [(i, 0.0, 0.0, 1.0, "t", "p", 100 * n, 1.0, "ml", start + dt.timedelta(days=n), start + dt.timedelta(days=n)) for i in ("a", f"b{n}")]
        spark.createDataFrame(rows, SILVER).coalesce(1).write.mode("append").parquet(f"{root}/landing")
    incremental.gold(spark, f"{root}/landing", places, f"{root}/gold", f"{root}/ckpt", files_per_batch=1)
    assert incremental._manifest(spark, f"{root}/gold").select("batch_id").distinct().count() == 3
    got = {r["id"]: r["sig"] for r in incremental.current(spark, f"{root}/gold").collect()}
    assert got == {"a": 200, "b0": 0, "b1": 100, "b2": 200}
