"""Maps how densely events cover the globe, for hazard and insurance models.

Every event is spread over the one-degree cells around it, as far as its k-th nearest
event: where events are sparse the map is smoothed more widely.

How it scales
-------------
Events at one point are one row with a count. A small cell that holds more than k
events settles all of them at once, so a swarm is never searched; what remains is
limited by the surface of the globe, not by the number of events. These points go down
a pyramid of cells together, and open only those that can still hold one of their
k nearest events.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quakelake.operators import boxes
from quakelake.operators.catalogue import newest_events
from quakelake.session import stored

_POINT = ["latitude", "longitude"]
_PARENT = ["px", "py", "pz"]
#: Cells of the pyramid's levels are 2 to the power of minus this wide, on a globe of radius 1.
_LEVELS = (1, 3, 5, 7, 9, 11)


def _cells(bits: int, names: list[str]) -> list[Column]:
    return [F.floor(F.col(axis) * 2.0**bits).alias(name) for axis, name in zip(boxes.AXES, names)]


def _possible(found: DataFrame, k: int) -> DataFrame:
    """Of the boxes ``found`` for each point, those that may hold one of its ``k`` nearest others.

    Adds ``bound``, the squared distance within which more than ``k`` events lie
    for certain, the point's own included; it is exact once the boxes are single points."""
    point = Window.partitionBy(*_POINT)
    nearest_first = point.orderBy("most").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    measured = found.withColumns({"least": boxes.least2("box", "other"), "most": boxes.most2("box", "other")})
    counted = measured.withColumn("within", F.sum("n").over(nearest_first))
    bounded = counted.withColumn("bound", F.min(F.when(F.col("within") > k, F.col("most"))).over(point))
    return bounded.where(F.col("bound").isNull() | (F.col("least") <= F.col("bound") * (1 + 1e-9))).drop("least", "most", "within")


def reaches(points: DataFrame, k: int, min_km: float) -> DataFrame:
    """``points`` (latitude, longitude, x, y, z, t, n events) with ``reach``: the km to
    the k-th nearest other event, at least ``min_km``, which also stands where there are fewer."""
    small = _cells(math.ceil(math.log2(math.sqrt(3) / boxes.chord(min_km))), _PARENT)
    crowded = points.groupBy(*small).agg(F.sum("n").alias("n")).where(F.col("n") > k)
    sparse = points.select(*_POINT, boxes.point().alias("box"), *small).join(crowded, _PARENT, "left_anti").drop(*_PARENT)

    top = points.groupBy(*_cells(_LEVELS[0], _PARENT)).agg(boxes.around().alias("other"), F.sum("n").alias("n"))
    # At most 64 cells: one row that every point starts from.
    start = top.agg(F.collect_list(F.struct(*_PARENT, "other", "n")).alias("cells"))
    found = stored(sparse.crossJoin(F.broadcast(start)).select(*_POINT, "box", F.inline("cells")), "hazard/top")
    for above, bits in zip(_LEVELS, (*_LEVELS[1:], None)):
        parents = _possible(found, k).select(*_POINT, "box", *_PARENT)
        if bits:
            cell = ["cx", "cy", "cz"]
            parts = points.groupBy(*_cells(above, _PARENT), *_cells(bits, cell)).agg(boxes.around().alias("other"), F.sum("n").alias("n"))
            found = parents.join(parts, _PARENT).select(*_POINT, "box", *[F.col(c).alias(p) for c, p in zip(cell, _PARENT)], "other", "n")
        else:
            found = parents.join(points.select(*_cells(above, _PARENT), boxes.point().alias("other"), "n"), _PARENT)
    bounds = _possible(found, k).groupBy(*_POINT).agg(F.first("bound").alias("bound"))
    km = F.when(F.col("bound").isNotNull(), 2 * boxes.EARTH_RADIUS_KM * F.asin(F.least(F.sqrt("bound") / 2, F.lit(1.0))))
    return points.join(bounds, _POINT, "left").withColumn("reach", F.greatest(km, F.lit(float(min_km))))


def _rows_of_cells() -> Column:
    """The rows of one-degree cells with a centre within ``reach``: south edge, first and last west edge, weight of each cell."""
    angle = F.col("reach") / boxes.EARTH_RADIUS_KM
    south = F.greatest(F.floor(F.col("latitude") - F.degrees(angle)), F.lit(-90))
    north = F.least(F.floor(F.col("latitude") + F.degrees(angle)), F.lit(89))

    def row(edge: Column) -> Column:
        lat, centre = F.radians("latitude"), F.radians(edge + 0.5)
        # Cosine of the widest difference in longitude that is still within reach.
        widest = (F.cos(angle) - F.sin(lat) * F.sin(centre)) / (F.cos(lat) * F.cos(centre))
        half = F.degrees(F.acos(F.greatest(widest, F.lit(-1.0))))
        whole = widest <= -1
        first = F.when(whole, -180).when(widest <= 1, F.ceil(F.col("longitude") - half - 0.5))
        last = F.when(whole, 179).when(widest <= 1, F.floor(F.col("longitude") + half - 0.5))
        return F.struct(edge.cast("int").alias("edge"), first.cast("int").alias("first"), last.cast("int").alias("last"), F.cos(centre).alias("share"))

    return F.filter(F.transform(F.sequence(south, north), row), lambda r: r["first"] <= r["last"])


def density(log: DataFrame, k: int = 5, min_km: float = 100.0) -> DataFrame:
    """Events per one-degree cell, by the newest revisions of the cleaned log.

    An event is shared among the cells whose centres lie within its reach (see
    ``reaches``), in proportion to their area, so all weights add up to the number of
    events. Returns ``cell_lat`` and ``cell_lon``, the cell's south-west corner in
    degrees, and ``weight``. ``min_km`` must be at least 79, so that every event
    reaches a centre. Events without usable coordinates take no part."""
    events = boxes.located(newest_events(log))
    points = stored(events.groupBy(*_POINT, *boxes.AXES).agg(F.count("*").alias("n"), F.lit(0).cast("long").alias("t")), "hazard/points")
    rows = reaches(points, k, min_km).select("n", _rows_of_cells().alias("rows"))
    total = F.aggregate("rows", F.lit(0.0), lambda s, r: s + r["share"] * (r["last"] - r["first"] + 1))
    spread = rows.withColumn("unit", F.col("n") / total).select("unit", F.inline("rows"))
    cells = spread.select(F.col("edge").alias("cell_lat"), F.explode(F.sequence("first", "last")).alias("lon"), (F.col("unit") * F.col("share")).alias("weight"))
    return cells.groupBy("cell_lat", (F.pmod(F.col("lon") + 180, F.lit(360)) - 180).cast("int").alias("cell_lon")).agg(F.sum("weight").alias("weight"))
