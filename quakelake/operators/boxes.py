"""Events as boxes in space and time, for joins by distance.

Points on the globe become unit vectors, so distances are straight lines
through it and need no care at the poles or the antimeridian. A group of events
is described by the smallest box around them. Two boxes tell at once whether all
of their events are near each other, or none; only the groups in between
need a closer look. So joins by distance compare groups first and events last,
and a dense swarm is never paired event by event.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quakelake.functions.columns import unit_vector, valid_coordinates

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


def located(events: DataFrame) -> DataFrame:
    """The events with usable coordinates (0 stands for missing ones), with
    their unit vector x, y, z and their time ``t`` in microseconds."""
    usable = valid_coordinates("latitude", "longitude") & (F.col("latitude") != 0) & (F.col("longitude") != 0)
    vector = [x.alias(n) for x, n in zip(unit_vector("latitude", "longitude"), AXES)]
    return events.where(usable).select("*", *vector, F.unix_micros("time").alias("t"))


def chord(km: float) -> float:
    """The straight line between two points ``km`` apart on the unit globe."""
    return 2 * math.sin(min(km / EARTH_RADIUS_KM, math.pi) / 2)


def chord_of(km: Column) -> Column:
    """``chord`` of a column."""
    return 2 * F.sin(F.least(km / EARTH_RADIUS_KM, F.lit(math.pi)) / 2)


def cells(side: float, span: float) -> list[Column]:
    """The cell of a point: numbers along x, y, z (width ``side``) and ``t`` (width ``span``)."""
    return [F.floor(F.col(c) / width) for c, width in zip((*AXES, "t"), (side, side, side, span))]


def around() -> Column:
    """Aggregate: the smallest box around the events of a group."""
    return F.struct(*[f(c).alias(f"{c}{i}") for c in (*AXES, "t") for i, f in enumerate((F.min, F.max))])


def point() -> Column:
    """An event as a box of its own."""
    return F.struct(*[F.col(c).alias(f"{c}{i}") for c in (*AXES, "t") for i in (0, 1)])


def _apart(a: str, b: str, axis: str) -> tuple[Column, Column]:
    """From ``a`` to ``b`` and from ``b`` to ``a`` along an axis."""
    return F.col(f"{b}.{axis}0") - F.col(f"{a}.{axis}1"), F.col(f"{a}.{axis}0") - F.col(f"{b}.{axis}1")


def least2(a: str, b: str) -> Column:
    """Squared distance between the nearest points of two boxes."""
    gaps = [F.greatest(*_apart(a, b, c), F.lit(0.0)) for c in AXES]
    return sum((g * g for g in gaps[1:]), gaps[0] * gaps[0])


def most2(a: str, b: str) -> Column:
    """Squared distance between the farthest points of two boxes."""
    spans = [-F.least(*_apart(a, b, c)) for c in AXES]
    return sum((s * s for s in spans[1:]), spans[0] * spans[0])


def least_time(a: str, b: str) -> Column:
    """Microseconds between the nearest times of two boxes, negative if they overlap."""
    return F.greatest(*_apart(a, b, "t"))


def most_time(a: str, b: str) -> Column:
    """Microseconds between the farthest times of two boxes."""
    return -F.least(*_apart(a, b, "t"))


def every_cell(names: Sequence[str], ranges: Sequence[tuple[Column, Column]]) -> list[tuple[str, Column]]:
    """Columns that, added one after the other, give a row for every cell of the ranges."""
    return [(name, F.explode(F.sequence(F.floor(low), F.floor(high)))) for name, (low, high) in zip(names, ranges)]
