"""Finds swarms: groups of events that are dense in both space and time.

An event with enough others near it is a core, cores near each other share a
swarm, and other events near a core are its border (density-based clustering).

How it scales
-------------
Cells are so small that all events of one cell are near each other. So a cell with
enough events needs no comparisons: all of them are cores of the same
swarm. Cells are compared by the boxes around their events, which settles
most pairs of them. Only events of sparse cells, and cells whose boxes leave it open, are looked
at more closely, in smaller and smaller parts. Swarms then grow
together from linked cells, not from linked events.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quakelake.functions.columns import MICROS_PER_DAY
from quakelake.operators import boxes
from quakelake.operators.catalogue import newest_events
from quakelake.operators.components import components
from quakelake.session import stored

CORE, BORDER = "core", "border"
_CELL = ["cx", "cy", "cz", "ct"]
_BLOCK = ["bx", "by", "bz", "bt"]
#: A block is two to this power cells wide.
_BLOCK_BITS = 3


def _with_near_cells(rows: DataFrame, cells: DataFrame, reach: float, span: float) -> DataFrame:
    """``rows`` (box, ...) with every one of ``cells`` (its box as ``other``) that may hold events near theirs,
    and whether ``all_near``."""
    side = reach / math.sqrt(3)
    for name, axis, width, margin in zip(_BLOCK, (*boxes.AXES, "t"), (side, side, side, span), (reach, reach, reach, span)):
        low, high = (F.shiftright(F.floor(edge / width), _BLOCK_BITS) for edge in (F.col(f"box.{axis}0") - margin, F.col(f"box.{axis}1") + margin))
        rows = rows.withColumn(name, F.explode(F.sequence(low, high)))
    own = [F.shiftright(c, _BLOCK_BITS).alias(b) for c, b in zip(_CELL, _BLOCK)]
    pairs = rows.join(cells.withColumnRenamed("box", "other").select("*", *own), _BLOCK).drop(*_BLOCK)
    return pairs.where(_some_near("box", "other", reach, span)).withColumn("all_near", _all_near("box", "other", reach, span))


def _some_near(a: str, b: str, reach: float, span: float) -> Column:
    return (boxes.least2(a, b) <= reach * reach) & (boxes.least_time(a, b) <= span)


def _all_near(a: str, b: str, reach: float, span: float) -> Column:
    return (boxes.most2(a, b) <= reach * reach) & (boxes.most_time(a, b) <= span)


def _links(cores: DataFrame, cells: DataFrame, reach: float, span: float) -> DataFrame:
    """Pairs (a, b) of ``cells`` with a core in each that are near each other."""
    others = cells.select("box", *_CELL, F.col("node").alias("b"))
    pairs = stored(_with_near_cells(cells.select("box", F.col("node").alias("a")), others, reach, span).where("a < b").select("a", "b", "all_near"), "swarms/pairs")
    links, pairs = pairs.where("all_near").select("a", "b"), pairs.where("not all_near").select("a", "b")
    # What boxes of whole cells leave open is settled by those of their parts, and in the end by single events.
    for parts in (2, 8, None):
        if parts:
            side = reach / math.sqrt(3) / parts
            part = cores.groupBy("node", *boxes.cells(side, span / parts)).agg(boxes.around().alias("box"))
        else:
            part = cores.select("node", boxes.point().alias("box"))
        opened = pairs.join(part.select(F.col("node").alias("a"), "box"), "a").join(part.select(F.col("node").alias("b"), F.col("box").alias("other")), "b")
        near = opened.where(_some_near("box", "other", reach, span)).groupBy("a", "b").agg(F.max(_all_near("box", "other", reach, span)).alias("all_near"))
        near = stored(near, "swarms/pairs")
        links, pairs = links.union(near.where("all_near").select("a", "b")), near.where("not all_near").select("a", "b")
    return links


def clusters(log: DataFrame, radius_km: float = 25.0, days: float = 7.0, min_events: int = 5) -> DataFrame:
    """The events of the cleaned log that belong to a swarm, by their newest revisions.

    Two events are near if they are at most ``radius_km`` and ``days`` apart. A core
    has at least ``min_events`` near it, itself included. Returns ``id``,
    ``swarm_id`` (the smallest id among the swarm's cores) and ``role``: core, or
    border for other events near a core, which take the smallest swarm_id around.

    Events without a time or usable coordinates belong to none. Repeated rows and
    older revisions change nothing."""
    reach, span = boxes.chord(radius_km), days * MICROS_PER_DAY
    side = reach / math.sqrt(3)
    usable = boxes.located(newest_events(log)).where("t != 0")
    points = stored(usable.select("id", "t", *boxes.AXES, *[c.alias(n) for c, n in zip(boxes.cells(side, span), _CELL)]), "swarms/points")
    cells = stored(points.groupBy(*_CELL).agg(boxes.around().alias("box"), F.count("*").alias("n")), "swarms/cells")

    # Events of sparse cells count the events around them, whole cells at a time where possible.
    sparse = points.join(cells.where(F.col("n") < min_events).select(*_CELL), _CELL).select("id", boxes.point().alias("box"))
    around = stored(_with_near_cells(sparse, cells, reach, span).withColumn("n", F.when(F.col("all_near"), F.col("n")).otherwise(0)), "swarms/around")
    counted = around.groupBy("id").agg(F.sum("n").alias("n"))
    single = points.select(*_CELL, boxes.point().alias("event"))
    unsure = around.where("not all_near").join(counted.where(F.col("n") < min_events).select("id"), "id", "left_semi")
    one_by_one = unsure.join(single, _CELL).where(_some_near("box", "event", reach, span)).groupBy("id").agg(F.count("*").alias("n"))
    sparse_cores = counted.union(one_by_one).groupBy("id").agg(F.sum("n").alias("n")).where(F.col("n") >= min_events).select("id")

    # All cores of a cell share a swarm; the smallest id among them stands for the cell.
    dense = points.join(cells.where(F.col("n") >= min_events).select(*_CELL), _CELL, "left_semi")
    cores = dense.union(points.join(sparse_cores, "id", "left_semi").select(*dense.columns))
    core_cells = stored(cores.groupBy(*_CELL).agg(F.min("id").alias("node"), boxes.around().alias("box")), "swarms/core_cells")
    cores = stored(cores.join(core_cells.select(*_CELL, "node"), _CELL), "swarms/cores")
    grown = components(_links(cores, core_cells, reach, span))
    swarm_of = core_cells.select("node", *_CELL, F.col("box").alias("core_box")).join(grown.withColumnRenamed("key", "node"), "node", "left")
    swarm_of = stored(swarm_of.withColumn("swarm_id", F.coalesce("group", "node")).drop("group"), "swarms/swarms")

    rest = around.drop("n", "other", "all_near").join(cores.select("id"), "id", "left_anti")
    beside = rest.join(swarm_of, _CELL).where(_some_near("box", "core_box", reach, span)).withColumn("sure", _all_near("box", "core_box", reach, span))
    event = cores.select("node", boxes.point().alias("event"))
    closer = beside.where("not sure").join(event, "node").where(_some_near("box", "event", reach, span))
    border = beside.where("sure").select("id", "swarm_id").union(closer.select("id", "swarm_id")).groupBy("id").agg(F.min("swarm_id").alias("swarm_id"))
    inside = cores.join(swarm_of.select("node", "swarm_id"), "node").select("id", "swarm_id", F.lit(CORE).alias("role"))
    return inside.union(border.select("id", "swarm_id", F.lit(BORDER)))
