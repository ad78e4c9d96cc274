"""Exact nearest-place join (reverse geocoding) without a per-row Python call.

Every event gets the attributes of the gazetteer place nearest to it. Two
metrics are supported:

* ``planar``: squared difference on raw degrees, ``(lat - plat)^2 + (lon - plon)^2``,
  no wrap-around at the antimeridian.
* ``haversine``: great-circle distance. Points become unit vectors in 3-D; the
  chord between two unit vectors grows with their great-circle angle, so the
  nearest place by chord is the nearest place on the sphere, and the same
  Euclidean machinery serves both metrics.

How it scales
-------------
A cross join of events and places is out of the question at scale. Instead the
space is cut into a grid of cells, and for every cell that holds at least one
event a *candidate list* is built: every place that can be the nearest place of
some point of that cell. The lists are exact, not heuristic.

Both the event cells and the places form a pyramid: cells double in size per
level, and the top cell covers everything. The search goes down both pyramids
together. Of the place cells that are still possible for an event cell, the
nearest representative place bounds how far the nearest place of any of its
points can be; place cells beyond that bound are dropped, and only the rest are
opened. Each event cell therefore looks at a few place cells per level, however
many places there are. At the bottom the same bound cuts the places themselves.

The cells shrink as the gazetteer grows, so a list stays as short with ten times
the places. The index depends only on
the gazetteer and on which cells hold events: its size is bounded by the grid
and the gazetteer, never by the event count. It is broadcast when its measured
size is below a limit, so events are never shuffled. Above the limit it is
joined by cell with a shuffle, and adaptive query execution splits a hot cell.
Each event then takes ``array_min`` over ``(distance, place_id, ...)`` of its
cell's candidates inside the JVM; ties go to the lowest ``place_id``.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quakelake.functions.columns import unit_vector, valid_coordinates
from quakelake.session import ensure_checkpoint_dir

PLANAR = "planar"
HAVERSINE = "haversine"

# Candidates kept in the broadcast index before falling back to a shuffle join.
BROADCAST_MAX_CANDIDATES = 1_000_000

# Levels of the pyramids that the search goes down at once, first (by dimensions)
# and later. The first step compares at most a few thousand cells with each other.
FIRST_STEP, STEP = {2: 6, 3: 4}, 2

# Relative slack on distance bounds so rounding can never drop a true nearest place.
_SLACK = 1e-9


@dataclass(frozen=True)
class _Grid:
    dims: int
    lo: tuple[float, ...]
    cell: float
    n: tuple[int, ...]

    @property
    def levels(self) -> int:
        return max(math.ceil(math.log2(max(n, 1))) for n in self.n) + 1


def _grid(metric: str, cell_deg: float) -> _Grid:
    if metric == PLANAR:
        return _Grid(2, (-180.0, -90.0), cell_deg, (math.ceil(360 / cell_deg), math.ceil(180 / cell_deg)))
    if metric == HAVERSINE:
        chord = 2 * math.sin(math.radians(cell_deg) / 2)
        n = math.ceil(2 / chord)
        return _Grid(3, (-1.0, -1.0, -1.0), chord, (n, n, n))
    raise ValueError(f"unknown metric {metric!r}")


def _cell_for(n_places: int) -> float:
    """Side in degrees of the cells that cut the whole map into 16 per place."""
    return min(10.0, math.sqrt(360 * 180 / (16 * max(n_places, 1))))


def _point(metric: str, lat: Column, lon: Column) -> list[Column]:
    """Coordinates of a point in the metric's Euclidean space."""
    if metric == PLANAR:
        return [lon, lat]
    return unit_vector(lat, lon)


def _cells(grid: _Grid, xs: Sequence[Column]) -> list[Column]:
    return [
        F.least(F.greatest(F.floor((x - F.lit(lo)) / F.lit(grid.cell)), F.lit(0)), F.lit(n - 1)).cast("long")
        for x, lo, n in zip(xs, grid.lo, grid.n)
    ]


def _cell_id(grid: _Grid, cells: Sequence[Column]) -> Column:
    cid = cells[0]
    for c, n in zip(cells[1:], grid.n[1:]):
        cid = cid * F.lit(n) + c
    return cid


def _gap2(grid: _Grid, q: Sequence[str], low: Sequence[Column], high: Sequence[Column], level: int) -> Column:
    """Squared distance from the event cell ``q`` of ``level`` to the box from ``low`` to ``high``."""
    gaps = [F.greatest(a - h, lo - b, F.lit(0.0)) for (a, b), lo, h in zip(_boxes(grid, q, level), low, high)]
    return _sum([g * g for g in gaps])


def _reach2(grid: _Grid, q: Sequence[str], point: Sequence[Column], level: int) -> Column:
    """Squared distance from ``point`` to the far corner of the event cell ``q`` of ``level``."""
    return _sum([F.greatest((x - a) * (x - a), (x - b) * (x - b)) for (a, b), x in zip(_boxes(grid, q, level), point)])


def _boxes(grid: _Grid, cell: Sequence[str], level: int) -> list[tuple[Column, Column]]:
    """Where a cell of ``level`` starts and ends in every dimension."""
    side = grid.cell * 2**level
    return [(F.lit(lo) + F.col(c) * F.lit(side), F.lit(lo) + (F.col(c) + 1) * F.lit(side)) for c, lo in zip(cell, grid.lo)]


def _above(cells: Sequence[str], levels: int) -> list[Column]:
    return [F.shiftright(c, levels) for c in cells]


def _sum(terms: Sequence[Column]) -> Column:
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def _with_slack(d2: Column) -> Column:
    return d2 * F.lit(1 + _SLACK) + F.lit(_SLACK)


def _within_reach(pairs: DataFrame, q: Sequence[str], near2: Column, far2: Column) -> DataFrame:
    """The ``pairs`` that are no farther than the smallest ``far2`` of their event cell."""
    bound2 = F.min("_far2").over(Window.partitionBy(*q))
    measured = pairs.withColumns({"_near2": near2, "_far2": far2}).withColumn("_bound2", bound2)
    return measured.where(F.col("_near2") <= _with_slack(F.col("_bound2")))


def _candidate_index(
    query_cells: DataFrame,
    places: DataFrame,
    grid: _Grid,
    carry: Sequence[str],
) -> DataFrame:
    """Per event cell, the exact list of places that can be nearest to a point in it.

    ``query_cells`` has columns q0..q{d-1}; ``places`` has place_id, x0..x{d-1}
    and the ``carry`` columns. Returns ``_cell`` and ``_cands``. The number of
    steps is the logarithm of the grid's width.
    """
    q, k, x, up = ([f"{name}{i}" for i in range(grid.dims)] for name in ("q", "k", "x", "up"))
    cells = query_cells.select(*q).distinct().checkpoint()
    placed = places.withColumns(dict(zip(k, _cells(grid, [F.col(c) for c in x]))))
    occupied = placed.groupBy(*k).agg(F.min(F.struct(*x)).alias("rep")).checkpoint()

    # The top cells of both pyramids; every step opens what is left of them.
    level = grid.levels - 1
    pairs = cells.select(*[F.lit(0).cast("long").alias(c) for c in q + k]).limit(1)
    while level:
        step = min(level, FIRST_STEP[grid.dims] if level == grid.levels - 1 else STEP)
        level -= step
        inner = cells.select(*[c.alias(n) for c, n in zip(_above(q, level), q)]).distinct()
        inner = inner.select(*q, *[c.alias(n) for c, n in zip(_above(q, step), up)])
        opened = pairs.withColumnsRenamed(dict(zip(q, up))).join(inner, up).drop(*up)
        boxes = occupied.groupBy(*[c.alias(n) for c, n in zip(_above(k, level), k)]).agg(F.min("rep").alias("rep"))
        boxes = boxes.select(*k, "rep", *[c.alias(n) for c, n in zip(_above(k, step), up)])
        opened = opened.withColumnsRenamed(dict(zip(k, up))).join(boxes, up).drop(*up)
        low, high = zip(*_boxes(grid, k, level))
        near2, far2 = _gap2(grid, q, low, high, level), _reach2(grid, q, [F.col(f"rep.{c}") for c in x], level)
        pairs = _within_reach(opened, q, near2, far2).select(*q, *k)

    point = [F.col(c) for c in x]
    found = _within_reach(pairs.join(placed, k), q, _gap2(grid, q, point, point, 0), _reach2(grid, q, point, 0))
    return found.groupBy(_cell_id(grid, [F.col(c) for c in q]).alias("_cell")).agg(F.collect_list(F.struct("place_id", *x, *carry)).alias("_cands"))


def nearest_place(
    events: DataFrame,
    places: DataFrame,
    lat: str = "latitude",
    lon: str = "longitude",
    metric: str = PLANAR,
    attributes: Mapping[str, str] | None = None,
    place_id_as: str | None = "place_id",
    distance_as: str | None = None,
    cell_deg: float | None = None,
    broadcast_max_candidates: int = BROADCAST_MAX_CANDIDATES,
    cells_from: DataFrame | None = None,
) -> DataFrame:
    """Add the nearest place's attributes to every event; no row is dropped.

    ``attributes`` maps gazetteer columns to output names (default
    ``{"cc": "country_code"}``). ``place_id_as`` names the place id column
    (``None`` leaves it out) and ``distance_as`` adds the distance in degrees
    (planar: Euclidean on degrees; haversine: degrees of arc). Everything is
    NULL for an event whose latitude or longitude is NULL, NaN or out of range,
    and for every event when ``places`` is empty. Ties go to the lowest
    ``place_id``.

    ``cell_deg`` is the side of the index's cells; by default it follows from the
    number of places (about half a degree for 15,000).

    ``cells_from`` optionally names a cheaper frame whose coordinates (same
    column names) cover every event, such as the raw log before an expensive
    de-duplication; the index is then built from its cells and ``events`` is
    evaluated only once, in the join.
    """
    attributes = dict(attributes or {"cc": "country_code"})
    grid = _grid(metric, cell_deg or _cell_for(places.count()))
    d = grid.dims
    carry = ["lat", "lon", *[f"a{i}" for i in range(len(attributes))]]

    pts = places.where(valid_coordinates("lat", "lon")).select(
        F.col("place_id").cast("long").alias("place_id"),
        F.col("lat").cast("double").alias("lat"),
        F.col("lon").cast("double").alias("lon"),
        *[F.col(src).alias(f"a{i}") for i, src in enumerate(attributes)],
    )
    pts = pts.withColumns({f"x{i}": c for i, c in enumerate(_point(metric, F.col("lat"), F.col("lon")))})

    ev_lat, ev_lon = F.col(lat).cast("double"), F.col(lon).cast("double")
    ok = valid_coordinates(ev_lat, ev_lon)
    ev_cells = _cells(grid, _point(metric, ev_lat, ev_lon))
    query_cells = (events if cells_from is None else cells_from).where(ok).select(*[c.alias(f"q{i}") for i, c in enumerate(ev_cells)])

    # The index is written to the shared checkpoint folder: its size is
    # measured once, and the join reads it back without recomputing it.
    ensure_checkpoint_dir(events.sparkSession)
    index = _candidate_index(query_cells, pts, grid, carry).checkpoint()
    size = index.agg(F.coalesce(F.sum(F.size("_cands")), F.lit(0)).alias("n")).first()["n"]
    side = F.broadcast(index) if size <= broadcast_max_candidates else index

    tagged = events.withColumn("_cell", F.when(ok, _cell_id(grid, ev_cells)))
    joined = tagged.join(side, "_cell", "left")

    if metric == PLANAR:
        def dist2(p: Column) -> Column:
            dlat = ev_lat - p["lat"]
            dlon = ev_lon - p["lon"]
            return dlat * dlat + dlon * dlon
    else:
        ux = _point(metric, ev_lat, ev_lon)

        def dist2(p: Column) -> Column:
            return _sum([(ux[i] - p[f"x{i}"]) * (ux[i] - p[f"x{i}"]) for i in range(d)])

    best = F.array_min(
        F.transform(
            "_cands",
            lambda p: F.struct(
                dist2(p).alias("d2"),
                p["place_id"].alias("place_id"),
                p["lat"].alias("lat"),
                p["lon"].alias("lon"),
                *[p[f"a{i}"].alias(f"a{i}") for i in range(len(attributes))],
            ),
        )
    )
    out = joined.withColumn("_best", best)
    new_cols = {}
    if place_id_as:
        new_cols[place_id_as] = F.col("_best.place_id")
    for i, name in enumerate(attributes.values()):
        new_cols[name] = F.col(f"_best.a{i}")
    if distance_as:
        if metric == PLANAR:
            new_cols[distance_as] = F.sqrt(F.col("_best.d2"))
        else:
            new_cols[distance_as] = great_circle_degrees(ev_lat, ev_lon, F.col("_best.lat"), F.col("_best.lon"))
    return out.withColumns(new_cols).drop("_cell", "_cands", "_best")


def great_circle_degrees(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in degrees of arc (haversine formula)."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlam = F.radians(lon2) - F.radians(lon1)
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlam / 2), 2)
    return F.degrees(2 * F.asin(F.sqrt(F.least(h, F.lit(1.0)))))


def reverse_geocode(
    events: DataFrame,
    places: DataFrame,
    metric: str = PLANAR,
    with_city: bool = False,
    lat: str = "latitude",
    lon: str = "longitude",
    cell_deg: float | None = None,
    cells_from: DataFrame | None = None,
) -> DataFrame:
    """Add ``country_code`` (and, with ``with_city``, ``city`` and ``admin1``)
    of the nearest place to every event, keeping every row."""
    attrs = {"cc": "country_code"}
    if with_city:
        attrs = {"name": "city", "admin1": "admin1", "cc": "country_code"}
    return nearest_place(
        events, places, lat=lat, lon=lon, metric=metric, attributes=attrs, place_id_as=None, cell_deg=cell_deg,
        cells_from=cells_from,
    )
