"""Aftershocks, swarms and linked keys against brute-force versions. All events
here are made up for the tests."""

import datetime as dt
import math
import random

from quakelake.operators import aftershocks, swarms
from quakelake.operators.components import components

UTC = dt.timezone.utc
START = dt.datetime(2024, 3, 1, tzinfo=UTC)
FILLER = dt.datetime(1970, 1, 1, tzinfo=UTC)
EVENTS = "id string, updated timestamp, time timestamp, mag double, latitude double, longitude double"


def _km(a, b):
    (la, lo), (lb, lp) = a[4:], b[4:]
    p, q = math.radians(la), math.radians(lb)
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(lp - lo) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1.0, h)))


def _days(a, b):
    return (b[2] - a[2]) / dt.timedelta(days=1)


def _swarm(draw, n, centre, width, days, name):
    """Events around a centre, many of them at once, with few different magnitudes."""
    rows = []
    for i in range(n):
        lat, lon = centre[0] + draw.gauss(0, width), centre[1] + draw.gauss(0, width)
        time = START + dt.timedelta(hours=draw.randrange(24 * days))
        rows.append((f"{name}{i}", START, time, round(draw.expovariate(2.3) + 1, 1), max(-90.0, min(90.0, lat)), (lon + 180) % 360 - 180))
    return rows


def _odd_rows():
    return [
        ("no-mag", START, START, None, 45.0, 7.0),
        ("nan-mag", START, START, float("nan"), 45.0, 7.0),
        ("untimed", START, FILLER, 9.0, 45.0, 7.0),
        ("unplaced", START, START, 9.0, 0.0, 7.0),
        ("far-off", START, START, 9.0, 95.0, 7.0),
    ]


def _log(spark, events):
    """Every event with an older, stronger revision elsewhere, and some rows twice."""
    older = [(e[0], None, START, 9.5, 10.0, 10.0) for e in events[::3]]
    return spark.createDataFrame(events + older + events[:20], EVENTS)


def test_aftershocks_equal_all_pairs(spark):
    draw = random.Random(5)
    good = _swarm(draw, 250, (-17.0, 179.9), 0.1, 40, "a") + _swarm(draw, 100, (89.7, 10.0), 0.3, 400, "b")
    good += [("main", START, START, 7.1, -17.0, -179.5), ("twin", START, START, 7.1, -17.0, -179.5), ("before", START, START - dt.timedelta(days=2), 3.0, -17.0, -179.5)]

    def explains(m, e):
        days = 10 ** (0.032 * m[3] + 2.7389) if m[3] >= 6.5 else 10 ** (0.5409 * m[3] - 0.547)
        return m[3] > e[3] and 0 <= _days(m, e) <= days and _km(m, e) <= 10 ** (0.1238 * m[3] + 0.983)

    want = {e[0]: ("unusable", None) for e in _odd_rows()}
    for e in good:
        mains = [m for m in good if explains(m, e)]
        want[e[0]] = ("aftershock", min(mains, key=lambda m: (-m[3], m[2], m[0]))[0]) if mains else ("independent", None)
    got = aftershocks.catalogue(_log(spark, good + _odd_rows())).collect()
    assert len(got) == len(want)
    assert {r["id"]: (r["role"], r["main_id"]) for r in got} == want
    assert want["twin"][0] == want["before"][0] == "independent"


def test_no_events_have_no_aftershocks_or_swarms(spark):
    assert aftershocks.catalogue(spark.createDataFrame([], EVENTS)).collect() == []
    assert [r["role"] for r in aftershocks.catalogue(spark.createDataFrame(_odd_rows(), EVENTS)).collect()] == ["unusable"] * 5
    assert swarms.clusters(spark.createDataFrame(_odd_rows()[2:], EVENTS)).collect() == []


def test_swarms_equal_all_pairs(spark):
    draw = random.Random(7)
    good = _swarm(draw, 200, (-17.0, 179.9), 0.2, 30, "a") + _swarm(draw, 150, (89.7, 10.0), 0.4, 90, "b")
    good += _swarm(draw, 150, (45.0, 7.0), 0.02, 10, "c") + _swarm(draw, 60, (45.0, 7.4), 0.05, 30, "d")
    near = {e[0]: [o for o in good if abs(_days(e, o)) <= 7 and _km(e, o) <= 25] for e in good}
    swarm = {i: i for i, around in near.items() if len(around) >= 5}
    changed = True
    while changed:
        changed = False
        for i in swarm:
            least = min(swarm[o[0]] for o in near[i] if o[0] in swarm)
            changed, swarm[i] = changed or least < swarm[i], least
    want = {i: (s, "core") for i, s in swarm.items()}
    for i, around in near.items():
        ids = [swarm[o[0]] for o in around if o[0] in swarm]
        if ids and i not in swarm:
            want[i] = (min(ids), "border")
    got = swarms.clusters(_log(spark, good + _odd_rows()[2:])).collect()
    assert len(got) == len(want)
    assert {r["id"]: (r["swarm_id"], r["role"]) for r in got} == want
    assert len(set(swarm.values())) == 3 and {role for _, role in want.values()} == {"core", "border"}


def test_components_follow_chains_and_stars(spark):
    chain = [(f"c{i:03}", f"c{i + 1:03}") for i in range(60)]
    star = [("hub", f"s{i}") for i in range(50)]
    got = components(spark.createDataFrame([*chain, *star, ("x", "x"), (None, "x"), ("s1", "s2")], "a string, b string")).collect()
    assert len(got) == 61 + 51
    assert {r["group"] for r in got if r["key"].startswith("c")} == {"c000"}
    assert {r["group"] for r in got if not r["key"].startswith("c")} == {"hub"}
