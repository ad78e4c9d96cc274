"""Separates independent events from aftershocks.

A large event explains the smaller ones near it for some time. How far and how
long grows with its magnitude, by the window of Gardner and Knopoff.
Every event is given to the strongest event that explains it.

How it scales
-------------
The catalogue is cut into blocks of space and time, and events that may explain
others are passed down from large blocks to small ones. An event that
explains a whole block becomes that block's candidate, and weaker events that
explain only a part of the block leave the search there. In a dense swarm, nearly all
events leave early, because a stronger one explains the same blocks. Blocks
shrink until every event is settled, so the work follows the number of events and not
the number of pairs.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quakelake.functions.columns import MICROS_PER_DAY
from quakelake.operators import boxes
from quakelake.operators.catalogue import newest_events
from quakelake.session import stored

INDEPENDENT, AFTERSHOCK, UNUSABLE = "independent", "aftershock", "unusable"

#: The smallest blocks. Each step up makes them 4 times as wide and 8 times as long.
BLOCK_KM, BLOCK_DAYS = 1.0, 0.25
_STEP = (2, 2, 2, 3)
_CELL = ["cx", "cy", "cz", "ct"]
#: Blocks that may be sent to every task (about 30 MB).
BROADCAST_MAX_BLOCKS = 200_000
#: Greater than every rank.
_NONE = 2**63 - 1


def reach_km(mag: Column) -> Column:
    """How far from an event its aftershocks lie at most."""
    return F.pow(F.lit(10.0), 0.1238 * mag + 0.983)


def reach_days(mag: Column) -> Column:
    """How long after an event its aftershocks follow at most."""
    return F.pow(F.lit(10.0), F.when(mag >= 6.5, 0.032 * mag + 2.7389).otherwise(0.5409 * mag - 0.547))


def _above(steps: int) -> list[Column]:
    """The block that holds a cell ``steps`` steps up."""
    return [F.shiftright(c, steps * bits).alias(c) for c, bits in zip(_CELL, _STEP)]


def _strongest(events: DataFrame) -> DataFrame:
    """Rows (rank, main) -> for every event the least rank among those that reach it.

    ``events`` are ranked from the strongest on. ``main`` may be no stronger than the
    event, or null; then no stronger event reaches it."""
    side, span = BLOCK_KM / boxes.EARTH_RADIUS_KM, BLOCK_DAYS * MICROS_PER_DAY
    until = F.col("t") + F.least(reach_days(F.col("mag")), F.lit(1e6)) * MICROS_PER_DAY
    strong = events.withColumns({"reach": boxes.chord_of(reach_km(F.col("mag"))), "until": until})

    # As many steps as the farthest reach needs.
    time = F.least(F.max(F.col("until") - F.col("t")), F.max("t") - F.min("t"))
    most = strong.agg(*[F.coalesce(c, F.lit(0.0)) for c in (F.max("reach") / side, time / span)]).first()
    steps = 1 + math.ceil(max(math.log2(max(m, 1)) / bits for m, bits in zip(most, _STEP[-2:])))

    # The few largest blocks that each event reaches.
    widths = [side * 2 ** (steps * _STEP[0])] * 3 + [span * 2 ** (steps * _STEP[-1])]
    ends = [(F.col(c) - F.col("reach"), F.col(c) + F.col("reach")) for c in boxes.AXES] + [(F.col("t"), F.least(F.col("until"), F.col("t") + most[1] * span))]
    reached = strong
    for name, (low, high), w in zip(_CELL, ends, widths):
        reached = reached.withColumn(name, F.explode(F.sequence(F.floor(low / w), F.floor(high / w))))
    carried = [F.col("rank").alias("main"), F.col("mag").alias("main_mag"), boxes.point().alias("at"), "reach", "until"]
    pairs = reached.select(*_CELL, *carried, F.lit(_NONE).alias("best"))

    within = (boxes.least2("at", "box") <= F.col("reach") * F.col("reach")) & (F.col("box.t1") >= F.col("at.t0")) & (F.col("box.t0") <= F.col("until"))
    whole = (boxes.most2("at", "box") <= F.col("reach") * F.col("reach")) & (F.col("box.t0") >= F.col("at.t0")) & (F.col("box.t1") <= F.col("until"))
    above = [f"above_{c}" for c in _CELL]
    found = events.select("rank", *_CELL, F.lit(_NONE).alias("main"))
    for step in reversed(range(steps)):
        blocks = events.groupBy(*_above(step)).agg(boxes.around().alias("box"), F.min("mag").alias("least_mag"))
        blocks = stored(blocks.withColumns({a: F.shiftright(c, bits) for a, c, bits in zip(above, _CELL, _STEP)}), "aftershocks/blocks")
        # While there are few blocks, the pairs stay where they are, however many a swarm has in one block.
        few = F.broadcast if blocks.count() <= BROADCAST_MAX_BLOCKS else lambda table: table
        opened = pairs.withColumnsRenamed(dict(zip(_CELL, above))).join(few(blocks), above).drop(*above)
        opened = opened.where((F.col("main_mag") > F.col("least_mag")) & within).withColumn("whole", whole)
        # Opened twice, so that the many pairs that a stronger event settles are never stored.
        settled = F.least(F.min("best"), F.min(F.when(F.col("whole"), F.col("main"))))
        best = stored(opened.groupBy(*_CELL).agg(settled.alias("best")), "aftershocks/best")
        left = opened.where("not whole").drop("best", "whole", "box", "least_mag").join(few(best), _CELL)
        pairs = stored(left.where("main < best"), "aftershocks/pairs")
        found = found.withColumns(dict(zip(above, _above(step)))).join(best.withColumnsRenamed(dict(zip(_CELL, above))), above, "left")
        found = found.withColumn("main", F.least("main", "best")).drop("best", *above)

    # What the smallest blocks left open is compared event by event.
    rest = pairs.join(events.select(*_CELL, "rank", boxes.point().alias("box")), _CELL).where(within)
    return found.select("rank", "main").union(rest.select("rank", "main")).groupBy("rank").agg(F.min("main").alias("main"))


def catalogue(log: DataFrame) -> DataFrame:
    """One row per event of the cleaned log, by its newest revision: ``id``,
    ``role`` and ``main_id``.

    An event is an aftershock if a stronger one happened at most ``reach_days``
    before it and at most ``reach_km`` away; ``main_id`` names the strongest of
    these (then the earliest, then the smallest id), which may be an aftershock
    itself. Events without a magnitude, time or usable coordinates are unusable
    and explain nothing. Repeated rows and older revisions change nothing."""
    newest = stored(newest_events(log), "aftershocks/newest")
    cells = boxes.cells(BLOCK_KM / boxes.EARTH_RADIUS_KM, BLOCK_DAYS * MICROS_PER_DAY)
    usable = boxes.located(newest.where("mag is not null")).where("t != 0").select("id", "mag", "t", *boxes.AXES, *[c.alias(n) for c, n in zip(cells, _CELL)])
    # Numbers that follow the order of a sorted table are ranks, with gaps between its parts.
    events = stored(usable.orderBy(F.desc("mag"), "t", "id").withColumn("rank", F.monotonically_increasing_id()), "aftershocks/ranked")
    mains = events.select(F.col("rank").alias("main"), F.col("id").alias("main_id"), F.col("mag").alias("main_mag"))
    explained = events.join(_strongest(events), "rank").join(mains, "main", "left").select("id", F.when(F.col("main_mag") > F.col("mag"), F.col("main_id")).alias("main_id"))
    role = F.when(F.col("main_id").isNull(), INDEPENDENT).otherwise(AFTERSHOCK)
    return newest.select("id").join(explained.withColumn("role", role), "id", "left").select("id", F.coalesce("role", F.lit(UNUSABLE)).alias("role"), "main_id")
