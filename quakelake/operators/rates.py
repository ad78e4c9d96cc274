"""How often events happen per country: stored daily summaries that answer for any
longer period, and the dates on which a country's rate changed."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quakelake.functions.columns import utc_date
from quakelake.operators.catalogue import newest_events
from quakelake.operators.geocode import reverse_geocode
from quakelake.session import stored

#: Size of the magnitude sketches; ranks are then off by less than half a percent.
SKETCH_K = 800
PERIODS = ("month", "quarter", "year")
QUANTILES = {"p50_mag": 0.5, "p90_mag": 0.9, "p99_mag": 0.99}


def dated_events(log: DataFrame, places: DataFrame) -> DataFrame:
    """The newest revision of every event that has a time, with ``country_code`` and UTC ``day``."""
    events = newest_events(log).where(F.unix_micros("time") != 0)
    return reverse_geocode(events, places, cells_from=log).withColumn("day", utc_date("time"))


def daily_summaries(log: DataFrame, places: DataFrame) -> DataFrame:
    """Per country and UTC date the number of events and a sketch of their magnitudes.

    A sketch has a bounded size whatever the number of events, and sketches of
    several days can be merged. It is NULL on days without any magnitude."""
    sketch = F.when(F.count("mag") > 0, F.kll_sketch_agg_double("mag", SKETCH_K))
    return dated_events(log, places).groupBy("country_code", "day").agg(F.count("*").alias("n_events"), sketch.alias("magnitudes"))


def period_report(summaries: DataFrame) -> DataFrame:
    """Events and magnitude quantiles per country and UTC month, quarter and year, from daily summaries alone."""
    starts = F.array(*[F.struct(F.lit(p).alias("period"), F.trunc("day", p).alias("period_start")) for p in PERIODS])
    periods = summaries.select("country_code", "n_events", "magnitudes", F.explode(starts).alias("p")).select("*", "p.*")
    merged = periods.groupBy("country_code", "period", "period_start").agg(
        F.sum("n_events").alias("n_events"), F.when(F.count("magnitudes") > 0, F.kll_merge_agg_double("magnitudes", SKETCH_K)).alias("magnitudes")
    )
    quantiles = [F.kll_sketch_get_quantile_double("magnitudes", F.lit(q)).alias(name) for name, q in QUANTILES.items()]
    return merged.select("country_code", "period", "period_start", "n_events", *quantiles)


def _gain(n: np.ndarray, days: np.ndarray) -> np.ndarray:
    return n * np.log(np.where(n > 0, n, 1) / days)


def change_points(counts: np.ndarray, min_days: int, min_score: float) -> list[tuple[int, float, float, float]]:
    """Rows (first day after the change, rate before, rate after, score) for a series of daily counts.

    The best split of a stretch is the one that makes constant rates before and after
    most likely. Both parts are split again, until no split scores enough."""
    total = np.concatenate([[0], np.cumsum(counts)])
    found, stretches = [], [(0, len(counts))]
    while stretches:
        start, end = stretches.pop()
        cuts = np.arange(start + min_days, end - min_days + 1)
        if not len(cuts):
            continue
        n1, n2 = total[cuts] - total[start], total[end] - total[cuts]
        scores = _gain(n1, cuts - start) + _gain(n2, end - cuts) - _gain(n1 + n2, np.array(end - start))
        # Scores that differ by rounding only are equal; the first of them counts.
        best = int(np.argmax(scores >= scores.max() - 1e-9 * max(1.0, total[end] - total[start])))
        if scores[best] >= min_score:
            cut = int(cuts[best])
            found.append((cut, n1[best] / (cut - start), n2[best] / (end - cut), float(scores[best])))
            stretches += [(start, cut), (cut, end)]
    return found


def rate_changes(log: DataFrame, places: DataFrame, min_days: int = 28, min_score: float = 10.0) -> DataFrame:
    """The dates on which a country's number of events per day changed lastingly.

    Rates before and after hold for the stretches that the change parts, of at least
    ``min_days`` each. ``score`` is the gain in log-likelihood over one constant rate.
    Events are counted per country and date first, so a country's search holds one
    number per day, however many events it had."""
    daily = dated_events(log, places).groupBy("country_code", "day").agg(F.count("*").alias("n"))
    daily = stored(daily, "rates/daily")
    first, last = (pd.Timestamp(day) for day in daily.agg(F.min("day"), F.max("day")).first())

    def search(days: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros((last - first).days + 1)
        counts[(pd.to_datetime(days["day"]) - first).dt.days] = days["n"]
        found = change_points(counts, min_days, min_score)
        rows = [(days["country_code"].iloc[0], (first + pd.Timedelta(days=cut)).date(), *rest) for cut, *rest in found]
        return pd.DataFrame(rows, columns=["country_code", "change_date", "rate_before", "rate_after", "score"])

    return daily.groupBy("country_code").applyInPandas(search, "country_code string, change_date date, rate_before double, rate_after double, score double")
