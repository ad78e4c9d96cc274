"""Event density, ids of the same event and fields sent by feeds, against brute force."""

import datetime as dt
import json
import math
import random

import numpy as np
import pytest

from quakelake.operators import hazard, identity

UTC = dt.timezone.utc


def vectors(lat, lon):
    lat, lon = np.radians(lat), np.radians(lon)
    return np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], -1)


def density_by_all_pairs(points, k, min_km):
    lat, lon = np.array(points).T
    at = vectors(lat, lon)
    grid = [(a, b) for a in range(-90, 90) for b in range(-180, 180)]
    centres = np.array(grid) + 0.5
    area, middle = np.cos(np.radians(centres[:, 0])), vectors(*centres.T)
    weights = np.zeros(len(grid))
    for i in range(len(at)):
        km = 2 * 6371 * np.arcsin(np.minimum(np.linalg.norm(np.delete(at, i, 0) - at[i], axis=1) / 2, 1))
        reach = max(min_km, np.sort(km)[k - 1]) if len(km) >= k else min_km
        near = 2 * 6371 * np.arcsin(np.minimum(np.linalg.norm(middle - at[i], axis=1) / 2, 1)) <= reach
        weights[near] += area[near] / area[near].sum()
    return {cell: w for cell, w in zip(grid, weights) if w}


@pytest.mark.parametrize("n", [3, 250])
def test_density_equals_all_pairs(spark, n):
    rng = random.Random(n)
    points = [(math.degrees(math.asin(rng.uniform(-1, 1))), rng.uniform(-180, 180)) for _ in range(n)]
    if n > 100:  # a swarm, repeated points, both poles and the antimeridian
        points += [(35 + rng.gauss(0, 0.1), 139 + rng.gauss(0, 0.1)) for _ in range(150)] + [(10.25, 20.5)] * 9
        points += [(90.0, 10.0), (-90.0, 3.0), (89.9, -170.0), (5.0, 180.0), (5.0, -180.0), (-0.3, 179.9)]
    time = dt.datetime(2024, 1, 1, tzinfo=UTC)
    rows = [(f"e{i}", 1.0, time, time, a, b) for i, (a, b) in enumerate(points)]
    odd = [("x", 1.0, time, time, 0.0, 5.0), ("y", 1.0, time, time, math.nan, 5.0), ("z", 1.0, time, time, None, None), ("w", 1.0, time, time, 91.0, 5.0)]
    log = spark.createDataFrame(rows + rows[:2] + odd, "id string, mag double, time timestamp, updated timestamp, latitude double, longitude double")
    got = {(r["cell_lat"], r["cell_lon"]): r["weight"] for r in hazard.density(log).collect()}
    assert got == pytest.approx(density_by_all_pairs(points, 5, 100.0))
    assert sum(got.values()) == pytest.approx(len(points))
    assert hazard.density(log.limit(0)).count() == 0


def test_ids_of_one_event_share_a_key(spark):
    rng = random.Random(5)
    names = [f"n{i}" for i in range(90)] + ["É", "a b", " c"]
    rows = [(rng.choice(names), ",".join(["", *rng.choices(names, k=rng.choice([0, 1, 1, 2])), ""])) for _ in range(60)]
    rows += [("alone", None), (None, ",p,q,"), (None, None), *rows[:3]]
    group = {}
    for own, listed in rows:
        stated = {x for x in [own, *(listed or "").split(",")] if x}
        merged = stated.union(*(group.get(x, set()) for x in stated))
        group.update(dict.fromkeys(merged, merged))
    want = {(x, min(g), len(g), x in {own for own, _ in rows}) for x, g in group.items()}
    features = spark.createDataFrame([(own, (listed,)) for own, listed in rows], "id string, properties struct<ids: string>")
    got = identity.event_keys(features).collect()
    assert (len(got), set(map(tuple, got))) == (len(want), want)
    assert identity.event_keys(features.limit(0)).count() == 0
