"""Risk figures and alerts against small brute-force versions. All events and
places here are made up for the tests."""

import datetime as dt
import math
import random

import pytest

from quakelake.operators import catalogue
from quakelake.schemas import SILVER
from quakelake.streaming import incremental

UTC = dt.timezone.utc
START = dt.datetime(2024, 3, 1, tzinfo=UTC)
EVENTS = "id string, updated timestamp, time timestamp, mag double, latitude double, longitude double"
PLACES = "place_id long, name string, cc string, population long, lat double, lon double"


def _km(a, b):
    (la, lo), (lb, lp) = a, b
    p, q = math.radians(la), math.radians(lb)
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(lp - lo) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1.0, h)))


def test_place_exposure_equals_all_distances(spark):
    draw = random.Random(3)
    centres = [(-17.0, 179.9), (89.5, 10.0), (45.0, 7.0)]
    near = [(max(-90.0, min(90.0, a + draw.gauss(0, 0.8))), b + draw.gauss(0, 0.8)) for a, b in centres for _ in range(60)]
    points = [(a, b - 360 if b > 180 else b) for a, b in near]
    events = [(f"e{i}", START, START + dt.timedelta(hours=i), i % 7 + 0.5, *p) for i, p in enumerate(points)]
    events += [("none", START, START, 9.0, 0.0, 7.0), ("nan", START, START, 9.0, float("nan"), 7.0), ("untimed", START, dt.datetime(1970, 1, 1, tzinfo=UTC), None, 45.0, 7.0)]
    events += events[:5]
    towns = [(i, f"t{i}", "AA", None, *p) for i, p in enumerate([*centres, (-17.0, -179.8), (45.6, 7.9), (89.9, -170.0), (0.0, 0.0), (45.0, 200.0)])]
    got = catalogue.place_exposure(spark.createDataFrame(events, EVENTS), spark.createDataFrame(towns, PLACES)).collect()
    assert len(got) == len(towns)
    for row in got:
        town = towns[row["place_id"]]
        felt = {e for e in events if e[4] and e[0] != "nan" and abs(town[5]) <= 180 and _km(town[4:], e[4:]) <= 100}
        assert row["n_events"] == len(felt)
        assert row["max_mag"] == max((e[3] for e in felt if e[3]), default=None)
        assert (row["last_event_at"] is None) == (not felt)


def test_magnitude_frequency(spark):
    mags = [1.0, 1.25, 1.3, 1.3, 2.0, 2.04, None, float("nan")]  # 1.25 rounds up
    events = [(f"e{i}", START, START, m, 1.0, 1.0) for i, m in enumerate(mags)]
    events += [("e0", START - dt.timedelta(days=1), START, 8.0, 1.0, 1.0), ("lost", START, START, 3.0, 95.0, 1.0)]
    places = spark.createDataFrame([(1, "t", "AA", None, 1.0, 1.0)], PLACES)
    rows = {r["country_code"]: r for r in catalogue.magnitude_frequency(spark.createDataFrame(events, EVENTS), places).collect()}
    assert set(rows) == {"AA", None}
    b = math.log10(math.e) / ((3 * 1.3 + 2 * 2.0) / 5 - 1.3 + 0.05)
    assert (rows["AA"]["n_events"], rows["AA"]["mc"], rows["AA"]["n_complete"]) == (6, 1.3, 5)
    assert rows["AA"]["b_value"] == pytest.approx(b)
    assert rows["AA"]["a_value"] == pytest.approx(math.log10(5) + b * 1.3)


def test_alerts_survive_late_rows_and_new_checkpoints(spark, tmp_path):
    def land(*rows):
        full = [(i, 1.0, 1.0, 1.0, "t", "p", sig, mag, "ml", START, updated and START + dt.timedelta(days=updated)) for i, sig, mag, updated in rows]
        spark.createDataFrame(full, SILVER).write.mode("append").parquet(f"{tmp_path}/landing")

    def alerts(checkpoint):
        incremental.high_significance(spark, f"{tmp_path}/landing", f"{tmp_path}/notes", f"{tmp_path}/{checkpoint}")
        return {r["id"]: (r["first_high_at"] and (r["first_high_at"].astimezone(UTC) - START).days, r["max_mag"], r["retracted"]) for r in incremental.alerts(spark, f"{tmp_path}/notes").collect()}

    land(("up", 600, 5.0, 3), ("low", 10, 1.0, 1), ("unrated", None, None, None))
    assert alerts("a") == {"up": (3, 5.0, False), "unrated": (None, None, False)}
    land(("up", 700, 5.5, 2), ("up", 20, 6.0, 4), ("low", 20, 1.0, 2))
    want = {"up": (2, 5.5, True), "unrated": (None, None, False)}
    assert alerts("a") == want
    assert alerts("a") == want
    assert alerts("b") == want
