"""The cleaned log stored by place and time, so that a query for a region, a
period or both opens few files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quakelake.functions.columns import utc_date, valid_coordinates
from quakelake.schemas import SILVER

FILES = 64
REGION_DEGREES = 30
#: Every axis is cut into two to this power slices with about as many rows each.
SLICE_BITS = 6
_AXES = {"time": F.unix_micros, "longitude": F.col, "latitude": F.col}


def _known(axis: str) -> Column:
    value = _AXES[axis](axis).cast("double")
    return F.when(~F.isnan(value), value)


def _place_on_curve(log: DataFrame) -> Column:
    """A number for every row that keeps neighbours in space and time together.

    It takes the bits of the row's slices in turn, the coarsest first."""
    shares = [i / 2**SLICE_BITS for i in range(1, 2**SLICE_BITS)]
    edges = log.agg(*[F.percentile_approx(_known(a), shares).alias(a) for a in _AXES]).first()
    bits = []
    for i, axis in enumerate(_AXES):
        value = _known(axis)
        slice_ = reduce(Column.__add__, [F.when(value > edge, 1).otherwise(0) for edge in edges[axis] or []], F.lit(0))
        bits += [F.shiftleft(F.shiftright(slice_, b).bitwiseAND(1), (b + 1) * len(_AXES) - 1 - i) for b in range(SLICE_BITS)]
    return reduce(Column.bitwiseOR, bits)


def write_by_place_and_time(log: DataFrame, path: str, files: int = FILES) -> None:
    """Store all rows of the cleaned log unchanged in ``files`` files of about equal
    size, each for a small part of the globe and a short time.

    Rows of one place and time, such as a swarm or copies of a row, may be shared among
    several files, so none grows beyond the others."""
    spread = log.withColumns({"_place": _place_on_curve(log), "_row": F.monotonically_increasing_id()})
    spread.repartitionByRange(files, "_place", "_row").drop("_place", "_row").write.parquet(path)


def _regions(low: Column, high: Column, start: int, end: int) -> Column:
    """The lower edges of the regions between ``start`` and ``end`` degrees that a range of values meets."""
    last = (end - start) // REGION_DEGREES - 1
    first, final = (F.least(F.floor((v - start) / REGION_DEGREES), F.lit(last)) for v in (F.greatest(low, F.lit(start)), high))
    return F.when((low <= end) & (high >= start), F.transform(F.sequence(first, final), lambda i: (i * REGION_DEGREES + start).cast("int")))


def _quarter(time: str) -> Column:
    return F.trunc(utc_date(time), "quarter")


def file_report(spark: SparkSession, path: str) -> DataFrame:
    """How many of the files at ``path`` a query must open, by their smallest and
    largest latitude, longitude and time.

    One row per region of ``REGION_DEGREES`` degrees, per UTC quarter, and per pair of
    both that holds rows; the columns of the other part are NULL. Regions include their
    south and west edges, the last ones also the poles and 180 degrees. Rows without
    usable coordinates lie in no region."""
    log = spark.read.schema(SILVER).parquet(path)
    lat_from, lon_from = (_regions(F.col(c), F.col(c), -e, e)[0] for c, e in (("latitude", 90), ("longitude", 180)))
    usable = valid_coordinates("latitude", "longitude")
    counts = log.groupBy(F.when(usable, lat_from).alias("lat_from"), F.when(usable, lon_from).alias("lon_from"), _quarter("time").alias("quarter_start")).agg(F.count("*").alias("n_rows"))

    ranges = [f(_known(a) if a != "time" else F.col(a)).alias(f"{name}_{a}") for a in _AXES for name, f in (("low", F.min), ("high", F.max))]
    files = log.groupBy(F.input_file_name().alias("file")).agg(*ranges)
    lats, lons = (_regions(F.col(f"low_{c}"), F.col(f"high_{c}"), -e, e) for c, e in (("latitude", 90), ("longitude", 180)))
    quarters = F.sequence(_quarter("low_time"), _quarter("high_time"), F.expr("interval 3 months"))
    regions = files.select("file", F.explode(lats).alias("lat_from"), F.lit(lons).alias("lons")).select("file", "lat_from", F.explode("lons").alias("lon_from"))
    periods = files.select("file", F.explode(quarters).alias("quarter_start"))

    region, period = ["lat_from", "lon_from"], ["quarter_start"]
    parts = []
    for keys, met in ((region, regions), (period, periods), (region + period, regions.join(periods, "file"))):
        rows = counts.groupBy(*keys).agg(F.sum("n_rows").alias("n_rows")).dropna(subset=keys)
        opened = met.groupBy(*keys).agg(F.count("*").alias("n_files"))
        parts.append(rows.join(opened, keys))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).select(*region, *period, "n_rows", "n_files")
