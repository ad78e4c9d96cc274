"""Risk figures from the event catalogue: how often events of each size occur
per country, and what every town has felt nearby.

Both start from the newest revision of every event, so re-rated and moved
events count once, as they are known today.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quakelake.functions.columns import unit_vector, valid_coordinates
from quakelake.operators.geocode import reverse_geocode
from quakelake.session import ensure_checkpoint_dir

EARTH_RADIUS_KM = 6371.0
#: Magnitudes are binned to this width, half of which corrects the law's slope.
MAGNITUDE_BIN = 0.1
#: Events are summed in cells of this fraction of the search radius.
CELLS_PER_RADIUS = 8


def _number(name: str) -> Column:
    """The column with NaN as NULL, which loses every maximum."""
    return F.when(~F.isnan(name), F.col(name)).alias(name)


def newest_events(log: DataFrame) -> DataFrame:
    """The newest revision of every event: id, updated, time, mag, latitude, longitude.

    Equal ``updated`` are settled by the greatest of the other columns in turn,
    so the result never depends on the order of rows."""
    newest = F.max(F.struct("updated", "time", _number("mag"), _number("latitude"), _number("longitude")))
    return log.groupBy("id").agg(newest.alias("newest")).select("id", "newest.*")


def magnitude_frequency(log: DataFrame, places: DataFrame) -> DataFrame:
    """Per nearest-place country: the completeness magnitude ``mc`` (the most
    frequent magnitude, ties to the largest) and the parameters of
    ``log10(events of at least m) = a_value - b_value * m`` above it.

    Events without a magnitude are left out, and events without usable
    coordinates are a group with a NULL country. Only the counts per country
    and magnitude, a small table, are compared with each other."""
    events = newest_events(log).where("mag is not null")
    located = reverse_geocode(events, places, cells_from=log)
    sizes = located.groupBy("country_code", F.round("mag", 1).alias("m")).agg(F.count("*").alias("n"))
    most = F.max(F.struct("n", "m")).over(Window.partitionBy("country_code"))
    complete = F.col("m") >= F.col("mc")
    per_country = sizes.withColumn("mc", most["m"]).groupBy("country_code", "mc").agg(
        F.sum("n").alias("n_events"),
        F.sum(F.when(complete, F.col("n"))).alias("n_complete"),
        F.sum(F.when(complete, F.col("n") * F.col("m"))).alias("_total"),
    )
    b_value = math.log10(math.e) / (F.col("_total") / F.col("n_complete") - F.col("mc") + MAGNITUDE_BIN / 2)
    return per_country.withColumn("b_value", b_value).select(
        "country_code", "n_events", "mc", "n_complete", "b_value", (F.log10("n_complete") + F.col("b_value") * F.col("mc")).alias("a_value")
    )


def _distance(at: tuple[Column, Column, Column]) -> Column:
    """Straight-line distance from a town (px, py, pz) on the unit sphere."""
    return F.sqrt(sum((F.pow(F.col(p) - c, 2) for p, c in zip(("px", "py", "pz"), at)), F.lit(0.0)))


def place_exposure(log: DataFrame, places: DataFrame, radius_km: float = 100.0) -> DataFrame:
    """Per place: the events within ``radius_km`` along the great circle, their
    largest magnitude and latest time. Places without any have 0 and NULLs.

    Events at latitude or longitude 0 (missing coordinates) are near nothing,
    and 1970-01-01 00:00 (a missing time) is no latest time.

    Events are summed in small cells first. A cell that lies wholly within a
    town's radius counts as one row, and only the cells that the radius cuts are
    looked at event by event. So a swarm costs the towns around it little."""
    reach = 2 * math.sin(radius_km / EARTH_RADIUS_KM / 2)
    side = reach / CELLS_PER_RADIUS
    half_diagonal = side * math.sqrt(3) / 2
    cell, block = ["cx", "cy", "cz"], ["bx", "by", "bz"]

    ensure_checkpoint_dir(log.sparkSession)
    usable = valid_coordinates("latitude", "longitude") & (F.col("latitude") != 0) & (F.col("longitude") != 0)
    points = newest_events(log).where(usable).select(
        "mag", F.when(F.unix_micros("time") != 0, F.col("time")).alias("time"), *[x.alias(n) for x, n in zip(unit_vector("latitude", "longitude"), "xyz")]
    )
    points = points.select("*", *[F.floor(F.col(x) / side).alias(c) for x, c in zip("xyz", cell)]).checkpoint()
    cells = points.groupBy(*cell).agg(F.count("*").alias("n"), F.max("mag").alias("mag"), F.max("time").alias("time"))
    cells = cells.select("*", *[F.floor(F.col(c) / CELLS_PER_RADIUS).alias(b) for c, b in zip(cell, block)])

    # Blocks are as wide as the radius, so a town reaches into its own and the adjoining ones.
    towns = places.where(valid_coordinates("lat", "lon")).select("place_id", *[x.alias(p) for x, p in zip(unit_vector("lat", "lon"), ("px", "py", "pz"))])
    for p, b in zip(("px", "py", "pz"), block):
        own = F.floor(F.floor(F.col(p) / side) / CELLS_PER_RADIUS)
        towns = towns.select("*", F.explode(F.array(own - 1, own, own + 1)).alias(b))
    to_centre = _distance(tuple((F.col(c) + 0.5) * side for c in cell))
    near = towns.join(cells, block).withColumn("to_centre", to_centre).where(F.col("to_centre") <= reach + half_diagonal)
    whole = F.col("to_centre") <= reach - half_diagonal
    cut = near.where(~whole).select("place_id", "px", "py", "pz", *cell).join(points, cell).where(_distance((F.col("x"), F.col("y"), F.col("z"))) <= reach)
    felt = near.where(whole).select("place_id", "n", "mag", "time").union(cut.select("place_id", F.lit(1).cast("long"), "mag", "time"))
    totals = felt.groupBy("place_id").agg(F.sum("n").alias("n_events"), F.max("mag").alias("max_mag"), F.max("time").alias("last_event_at"))
    return places.join(totals, "place_id", "left").select(
        "place_id", "name", F.col("cc").alias("country_code"), "population", F.coalesce("n_events", F.lit(0)).cast("long").alias("n_events"), "max_mag", "last_event_at"
    )
