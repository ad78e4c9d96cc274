"""The nearest-place join equals a brute-force search on every row."""

import math

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quakelake.operators.geocode import HAVERSINE, PLANAR, _candidate_index, _cell_for, _cells, _grid, nearest_place
from quakelake.session import ensure_checkpoint_dir

PLACES_SCHEMA = "place_id long, name string, admin1 string, cc string, lat double, lon double"
EVENTS_SCHEMA = "id string, latitude double, longitude double"

# Hand-made gazetteer: distance ties, a place on a cell corner, places on both
# sides of the antimeridian, and two places sharing exact coordinates.
PLACES = [
    (1, "Paris", "IDF", "FR", 48.85, 2.35),
    (2, "Takoradi", None, "GH", 4.89, -1.75),
    (3, "Tokyo", "13", "JP", 35.69, 139.69),
    (4, "TieWest", None, "AA", -40.0, -101.0),
    (5, "TieEast", None, "BB", -40.0, -99.0),
    (6, "SameSide", None, "CC", -17.0, 175.0),
    (7, "OtherSide", None, "DD", -17.0, -179.5),
    (8, "Twin", None, "EE", 10.0, 10.0),
    (9, "Twin", None, "FF", 10.0, 10.0),
    (10, "Pole", None, "NP", 89.9, 0.0),
]


def _planar(lat, lon, p):
    return (lat - p[4]) ** 2 + (lon - p[5]) ** 2


def _arc(lat, lon, p):
    p1, p2 = math.radians(lat), math.radians(p[4])
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(p[5] - lon) / 2) ** 2
    return 2 * math.asin(math.sqrt(min(h, 1.0)))


def brute(lat, lon, places, metric):
    if lat is None or lon is None or math.isnan(lat) or math.isnan(lon):
        return None
    if not (-90 <= lat <= 90 and -180 <= lon <= 180) or not places:
        return None
    dist = _planar if metric == PLANAR else _arc
    return min(places, key=lambda p: (dist(lat, lon, p), p[0]))


def check(spark, events, places, metric):
    pdf = spark.createDataFrame(places, PLACES_SCHEMA)
    edf = spark.createDataFrame(events, EVENTS_SCHEMA)
    out = nearest_place(edf, pdf, metric=metric, distance_as="d").collect()
    assert len(out) == len(events)
    dist = _planar if metric == PLANAR else _arc
    for row in out:
        want = brute(row["latitude"], row["longitude"], places, metric)
        if want is None:
            assert row["place_id"] is None and row["country_code"] is None
            continue
        if row["place_id"] == want[0]:
            d = dist(row["latitude"], row["longitude"], want)
            assert math.isclose(row["d"], math.sqrt(d) if metric == PLANAR else math.degrees(d), rel_tol=1e-9, abs_tol=1e-9)
            continue
        got = next(p for p in places if p[0] == row["place_id"])
        # Only an exact (or, on the sphere, sub-nanoradian) tie may differ.
        a, b = dist(row["latitude"], row["longitude"], got), dist(row["latitude"], row["longitude"], want)
        assert abs(a - b) <= (0.0 if metric == PLANAR else 1e-9), (row, want)


EDGE_EVENTS = [
    ("e1", 48.8588443, 2.2943506),
    ("e2", 35.7, 139.7),
    ("e3", -40.0, -100.0),
    ("e4", -17.0, 179.9),
    ("e5", 0.0, 0.0),
    ("e6", 10.0, 10.0),
    ("e7", 90.0, 180.0),
    ("e8", -90.0, -180.0),
    ("bad_lat", 91.0, 0.0),
    ("bad_lon", 0.0, 200.0),
    ("nan", float("nan"), 1.0),
    ("null", None, 1.0),
]


@pytest.mark.parametrize("metric", [PLANAR, HAVERSINE])
def test_hand_made_cases(spark, metric):
    check(spark, EDGE_EVENTS, PLACES, metric)


def test_known_nearest_places_and_ties(spark):
    pdf = spark.createDataFrame(PLACES, PLACES_SCHEMA)
    edf = spark.createDataFrame(EDGE_EVENTS, EVENTS_SCHEMA)
    got = {r["id"]: r["country_code"] for r in nearest_place(edf, pdf).collect()}
    assert got["e1"] == "FR"
    assert got["e3"] == "AA"  # equidistant from AA and BB: lowest place_id wins
    assert got["e4"] == "CC"  # planar distance has no wrap-around
    assert got["e6"] == "EE"  # shared coordinates: lowest place_id wins
    assert got["bad_lat"] is None and got["nan"] is None and got["null"] is None
    arc = {r["id"]: r["country_code"] for r in nearest_place(edf, pdf, metric=HAVERSINE).collect()}
    assert arc["e4"] == "DD"  # on the sphere the other side of the antimeridian is nearer


def test_empty_gazetteer_keeps_every_event(spark):
    pdf = spark.createDataFrame([], PLACES_SCHEMA)
    edf = spark.createDataFrame(EDGE_EVENTS, EVENTS_SCHEMA)
    rows = nearest_place(edf, pdf).collect()
    assert len(rows) == len(EDGE_EVENTS)
    assert all(r["country_code"] is None for r in rows)


coords = st.tuples(
    st.one_of(st.floats(-90, 90), st.sampled_from([-90.0, 90.0, 0.0, 45.0, -45.0, 89.999])),
    st.one_of(st.floats(-180, 180), st.sampled_from([-180.0, 180.0, 179.99, -179.99, 0.0, 5.0])),
)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    events=st.lists(coords, min_size=1, max_size=40),
    places=st.lists(coords, min_size=1, max_size=30),
    metric=st.sampled_from([PLANAR, HAVERSINE]),
)
def test_random_points_match_brute_force(spark, events, places, metric):
    gaz = [(i + 1, f"p{i}", None, f"C{i % 7}", lat, lon) for i, (lat, lon) in enumerate(places)]
    evs = [(f"e{i}", lat, lon) for i, (lat, lon) in enumerate(events)]
    check(spark, evs, gaz, metric)


def test_denser_gazetteer_leaves_candidate_lists_short(spark):
    """Sixteen times the places must not make the lists longer."""

    def longest(side):
        places = spark.range(side * side).selectExpr(
            "id as place_id", f"-60 + 120 * (id div {side}) / {side}D as lat", f"-170 + 340 * (id % {side}) / {side}D as lon"
        )
        events = spark.range(400).selectExpr("-50 + 100 * (id div 20) / 20D as lat", "-150 + 300 * (id % 20) / 20D as lon")
        grid = _grid(PLANAR, _cell_for(side * side))
        cells = events.select(*[c.alias(f"q{i}") for i, c in enumerate(_cells(grid, [events.lon, events.lat]))])
        index = _candidate_index(cells, places.selectExpr("place_id", "lon as x0", "lat as x1"), grid, [])
        return index.selectExpr("max(size(_cands))").first()[0]

    ensure_checkpoint_dir(spark)
    assert longest(80) <= longest(20) + 2
