"""The event feed as a Spark source.

``FeedDataSource`` is a Python data source (``spark.read.format("quake_feed")``)
that fetches a date range as one-day (or ``step_days``) sub-windows, one input
partition and therefore one parallel task per sub-window, on the executors.
Each task asks the endpoint for ``format=geojson&starttime=...&endtime=...``
and yields the response body untouched; HTTP errors and bodies that are not a
JSON object raise, so a failed window fails the job instead of landing as an
empty day. A ``file://`` endpoint reads ``<folder>/<start>.json`` instead,
which serves recorded responses offline.

``scan_recorded_feed`` answers the same question from a table of recorded
responses: the authoritative body of every sub-window, and the sub-windows
that have none.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from quakelake.operators.feed import latest_usable

FEED_SCHEMA = "ingest_date date, feed string, end_date date, http_status int, body string"


@dataclass
class FeedScan:
    answers: DataFrame
    errors: DataFrame


def _as_date(value: dt.date | str) -> dt.date:
    return dt.date.fromisoformat(value) if isinstance(value, str) else value


def scan_recorded_feed(
    responses: DataFrame,
    start: dt.date | str,
    end: dt.date | str,
    step_days: int = 1,
) -> FeedScan:
    """For every feed and sub-window ``[d, d + step)`` with ``start <= d < end``
    present in ``responses``: the latest usable response (``answers``:
    ingest_date, feed, request_id, body). Sub-windows present without a
    usable response are returned in ``errors`` with their attempt count."""
    start, end = _as_date(start), _as_date(end)
    in_range = responses.where(
        (F.col("start_date") >= F.lit(start))
        & (F.col("start_date") < F.lit(end))
        & (F.col("end_date") == F.date_add("start_date", step_days))
    )
    best = latest_usable(in_range)
    answers = best.select(F.col("start_date").alias("ingest_date"), "feed", "request_id", "body")
    windows = in_range.groupBy("feed", "start_date").agg(F.count(F.lit(1)).alias("n_attempts"))
    errors = windows.join(best.select("feed", "start_date"), ["feed", "start_date"], "left_anti")
    return FeedScan(answers, errors)


class _Window(InputPartition):
    def __init__(self, start: str, end: str):
        super().__init__((start, end))
        self.start = start
        self.end = end


class FeedReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.endpoint = options["endpoint"].rstrip("/")
        self.feed = options.get("feed", self.endpoint)
        self.start = dt.date.fromisoformat(options["start"])
        self.end = dt.date.fromisoformat(options["end"])
        self.step = int(options.get("step_days", "1"))
        self.timeout = float(options.get("timeout_s", "60"))

    def partitions(self):
        out, d = [], self.start
        while d < self.end:
            nxt = min(d + dt.timedelta(days=self.step), self.end)
            out.append(_Window(d.isoformat(), nxt.isoformat()))
            d = nxt
        return out

    def read(self, partition: _Window):
        import json
        import urllib.parse
        import urllib.request

        if self.endpoint.startswith("file://"):
            path = f"{self.endpoint[len('file://'):]}/{partition.start}.json"
            with open(path, encoding="utf-8") as fh:
                status, body = 200, fh.read()
        else:
            query = urllib.parse.urlencode(
                {"format": "geojson", "starttime": partition.start, "endtime": partition.end}
            )
            req = urllib.request.Request(f"{self.endpoint}?{query}")
            # urlopen raises HTTPError for 4xx and 5xx responses.
            with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                status, body = resp.status, resp.read().decode("utf-8")
        parsed = json.loads(body)
        if not isinstance(parsed, dict):
            raise ValueError(f"feed window {partition.start}: body is not a JSON object")
        yield (
            dt.date.fromisoformat(partition.start),
            self.feed,
            dt.date.fromisoformat(partition.end),
            status,
            body,
        )


class FeedDataSource(DataSource):
    """``spark.read.format("quake_feed").option("endpoint", url).option("start",
    "2025-05-28").option("end", "2025-05-29").load()``: one row per window."""

    @classmethod
    def name(cls) -> str:
        return "quake_feed"

    def schema(self) -> str:
        return FEED_SCHEMA

    def reader(self, schema):
        return FeedReader(self.options)


def register(spark) -> None:
    spark.dataSource.register(FeedDataSource)
