"""Past versions of the gold table, rates per country and the stored layout
against brute-force versions. All events here are made up for the tests."""

import datetime as dt
import math
import random

import numpy as np
import pytest

from helpers import rows_of
from quakelake.operators import history, rates
from quakelake.schemas import SILVER, SILVER_COLUMNS
from quakelake.sources import layout
from quakelake.streaming import incremental

UTC = dt.timezone.utc
START = dt.datetime(2024, 3, 1, tzinfo=UTC)
PLACES = "place_id long, name string, cc string, population long, lat double, lon double"
TWO_PLACES = [(1, "a", "AA", None, 10.0, 10.0), (2, "b", "BB", None, 10.0, 50.0)]


def _log(spark, events):
    """Cleaned rows from (id, updated in days, time, mag, longitude)."""
    rows = [(i, float(lon), 10.0, 1.0, "t", "p", 50, mag, "ml", time, up if up is None else START + dt.timedelta(days=up)) for i, up, time, mag, lon in events]
    return spark.createDataFrame(rows, SILVER)


def _many(draw, n):
    return [(f"e{i}", 0, START + dt.timedelta(hours=draw.expovariate(1 / 2000)), draw.choice([None, float("nan"), 1.0, 2.5, 3.1, 4.0]), draw.choice([10, 10, 50, 200])) for i in range(n)]


def test_gold_at_any_moment_is_the_best_of_what_had_landed(spark):
    draw = random.Random(2)
    landings = [(f"e{draw.randrange(6)}", draw.randrange(12), draw.choice([None, 1, 2, 3, 4]), draw.choice([None, 1.0, 2.0])) for _ in range(80)]
    landings += landings[:9]
    rows = [(i, START + dt.timedelta(days=at), (up, mag, 50, 7), ([50.0, 10.0],)) for i, at, up, mag in landings]
    features = spark.createDataFrame(rows, "id string, landed_at timestamp, properties struct<updated: long, mag: double, sig: long, time: long>, geometry struct<coordinates: array<double>>")
    versions = history.versions(features, spark.createDataFrame(TWO_PLACES, PLACES)).cache()
    assert {(r["country_code"], r["sig_class"]) for r in versions.collect()} == {("BB", "Low")}
    moments = {day: START + dt.timedelta(days=day, minutes=1) for day in range(-1, 13)}
    asked = spark.createDataFrame([(f"e{i}", day, at) for i in range(6) for day, at in moments.items()], "id string, day int, at timestamp")
    joined = {(r["id"], r["day"]): r["known"] and r["known"]["mag"] for r in history.as_known_when(asked, versions, "at").collect()}
    assert len(joined) == 6 * len(moments)
    for day, at in moments.items():
        best = {}
        for i, landed, up, mag in landings:
            if landed <= day:
                best[i] = max(best.get(i, (-1,)), (up or 0, -landed, mag or 0.0))
        known = {r["id"]: r["mag"] for r in history.as_known_at(versions, at).collect()}
        assert {i: m or 0.0 for i, m in known.items()} == {i: b[2] for i, b in best.items()}
        assert all(joined[f"e{i}", day] == known.get(f"e{i}") for i in range(6))


def test_summaries_answer_for_every_period(spark):
    events = _many(random.Random(4), 600)
    stale = [(i, None, time, 9.0, 10) for i, _, time, _, _ in events[:50]]
    untimed = [("untimed", 0, dt.datetime(1970, 1, 1, tzinfo=UTC), 1.0, 10)]
    places = spark.createDataFrame(TWO_PLACES, PLACES)
    got = rates.period_report(rates.daily_summaries(_log(spark, events + stale + untimed), places)).collect()
    country = {10: "AA", 50: "BB", 200: None}
    groups = {}
    for _, _, time, mag, lon in events:
        day = time.date()
        starts = {"month": day.replace(day=1), "quarter": day.replace(day=1, month=(day.month - 1) // 3 * 3 + 1), "year": day.replace(day=1, month=1)}
        for period, start in starts.items():
            groups.setdefault((country[lon], period, start), []).append(mag)
    assert {(r["country_code"], r["period"], r["period_start"]): r["n_events"] for r in got} == {k: len(v) for k, v in groups.items()}
    for r in got:
        mags = sorted(m for m in groups[r["country_code"], r["period"], r["period_start"]] if m and not math.isnan(m))
        for name, q in rates.QUANTILES.items():
            ranks = [i for i, m in enumerate(mags, 1) if m == r[name]]
            assert (r[name] is None) if not mags else min(abs(i - q * len(mags)) for i in ranks) <= 0.01 * len(mags) + 1


def test_rate_changes_are_found_where_they_were_made(spark):
    per_day = [1] * 100 + [6] * 60 + [0] * 90
    events = [(f"{d}-{i}", 0, START + dt.timedelta(days=d, minutes=i), 1.0, 10) for d, n in enumerate(per_day) for i in range(n)]
    events += [(f"even{d}", 0, START + dt.timedelta(days=d), 1.0, 50) for d in range(250)]
    got = sorted(rates.rate_changes(_log(spark, events), spark.createDataFrame(TWO_PLACES, PLACES)).collect(), key=lambda r: r["change_date"])
    assert [(r["country_code"], r["change_date"]) for r in got] == [("AA", (START + dt.timedelta(days=d)).date()) for d in (100, 160)]
    assert got[0]["rate_before"] == 1 and got[0]["rate_after"] == 6 and got[1]["rate_after"] == 0


def test_change_points_are_the_best_of_all_splits():
    def gain(n, t):
        return n * math.log(n / t) if n else 0.0

    def split(counts, first):
        scores = {c: gain(sum(counts[:c]), c) + gain(sum(counts[c:]), len(counts) - c) - gain(sum(counts), len(counts)) for c in range(5, len(counts) - 4)}
        best = max(scores, key=lambda c: (round(scores[c], 6), -c), default=None)
        if best is None or scores[best] < 3:
            return []
        return [first + best, *split(counts[:best], first), *split(counts[best:], first + best)]

    for seed in range(20):
        draw = np.random.default_rng(seed)
        counts = np.concatenate([draw.poisson(rate, draw.integers(1, 60)) for rate in draw.uniform(0, 6, 5)])
        assert sorted(c[0] for c in rates.change_points(counts, 5, 3)) == sorted(split(counts.tolist(), 0))


def test_sessions_survive_late_rows_and_revisions(spark, tmp_path):
    events = _many(random.Random(8), 300)
    places = spark.createDataFrame(TWO_PLACES, PLACES)
    moved = [(i, 1, time + dt.timedelta(hours=30), 5.0, 50) for i, _, time, _, _ in events[:40]]
    newest = {e[0]: e for e in events + moved}
    want = []
    for country, lon in (("AA", 10), ("BB", 50), (None, 200)):
        burst = []
        for e in [*sorted((e for e in newest.values() if e[4] == lon), key=lambda e: e[2]), None]:
            if burst and (e is None or e[2] - burst[-1][2] >= dt.timedelta(hours=6)):
                want.append((country, burst[0][2], burst[-1][2], len(burst), max((b[3] for b in burst if b[3] and b[3] == b[3]), default=None)))
                burst = []
            burst.append(e)

    def run(*rows):
        if rows:
            _log(spark, rows).coalesce(1).write.mode("append").parquet(f"{tmp_path}/landing")
        incremental.country_activity(spark, f"{tmp_path}/landing", places, f"{tmp_path}/state", f"{tmp_path}/checkpoint")
        return sorted(((r[0], r[1].astimezone(UTC), r[2].astimezone(UTC), r[3], r[4]) for r in incremental.activity_sessions(spark, f"{tmp_path}/state").collect()), key=repr)

    run(*moved[:20], *events[150:])
    assert run(*events[:150], *moved, *moved) == sorted(want, key=repr)
    assert run() == sorted(want, key=repr)
    with pytest.raises(ValueError):
        incremental.activity_sessions(spark, f"{tmp_path}/state", quiet_hours=0.5)


def test_layout_keeps_all_rows_and_reports_the_files_that_queries_meet(spark, tables, tmp_path):
    log = spark.read.parquet(f"{tables}/event_log.parquet").select(*SILVER_COLUMNS)
    log = log.union(_log(spark, [("edge", 0, START, 1.0, 180), ("odd", 0, START, 1.0, 400), ("nan", 0, START, 1.0, "nan")] + [("copy", 0, START, 1.0, 30)] * 900))
    layout.write_by_place_and_time(log, f"{tmp_path}/log")
    assert rows_of(spark.read.parquet(f"{tmp_path}/log")) == rows_of(log)
    rows = spark.read.parquet(f"{tmp_path}/log").selectExpr("latitude", "longitude", "unix_micros(time) t", "year(time) * 4 + quarter(time) - 1 q", "input_file_name() f").toPandas()
    sizes = rows.groupby("f").size()
    assert len(sizes) == layout.FILES and sizes.max() <= 2 * len(rows) / len(sizes)
    stats = rows.groupby("f").agg(["min", "max"])
    report = layout.file_report(spark, f"{tmp_path}/log").collect()
    for r in report:
        lat, lon, day = r["lat_from"], r["lon_from"], r["quarter_start"]
        inside, met = np.ones(len(rows), bool), np.ones(len(stats), bool)
        for c, low, top in (("latitude", lat, 90), ("longitude", lon, 180)) if lat is not None else ():
            high = low + 30 if low + 30 < top else np.nextafter(top, np.inf)
            other = rows["longitude" if c == "latitude" else "latitude"]
            inside &= (rows[c] >= low) & (rows[c] < high) & other.notna()
            met &= (stats[c]["max"] >= low) & (stats[c]["min"] < high)
        if day is not None:
            q = day.year * 4 + (day.month - 1) // 3
            inside &= rows["q"] == q
            met &= (stats["q"]["min"] <= q) & (stats["q"]["max"] >= q)
        assert (r["n_rows"], r["n_files"]) == (inside.sum(), met.sum())
    assert sum(r["n_rows"] for r in report if r["lat_from"] is None) == len(rows)
    for alone in ([r["n_files"] for r in report if r["quarter_start"] is None], [r["n_files"] for r in report if r["lat_from"] is None]):
        assert sum(alone) / len(alone) <= layout.FILES / 2
