"""Newest revision per key.

The cleaned log is append-only: an event id repeats as later revisions and
whole batches may be appended twice. Reducing it to the newest revision is a
max over ``(updated is not NULL, updated, row)`` per key. Written as an
aggregate rather than a ``row_number`` window, Spark combines rows inside each
map task before the shuffle, so a key holding a third of all rows still sends
only one row per task across the network and never sorts in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Keys with a revision in a window that may be broadcast as a filter ahead of
# the de-duplication (about 50 MB of hashed ids); beyond it every key is reduced.
BROADCAST_MAX_KEYS = 1_000_000


def latest_per_key(
    df: DataFrame,
    key: str | Sequence[str] = "id",
    version: str = "updated",
    prefer: str | None = None,
) -> DataFrame:
    """One row per ``key``: the greatest ``version``, NULL losing to any value.

    ``prefer`` names an optional boolean column that breaks ties on equal
    versions (true wins). Remaining ties between differing rows resolve to the
    largest row, which is deterministic. Exact duplicate rows count once. The
    result keeps the input's columns and order.
    """
    keys = [key] if isinstance(key, str) else list(key)
    cols = df.columns
    rest = [c for c in cols if c not in keys and c != version and c != prefer]
    order = [F.col(version).isNotNull().alias("_has_version"), F.col(version).alias("_version")]
    if prefer is not None:
        order.append(F.coalesce(F.col(prefer), F.lit(False)).alias("_prefer"))
    payload = [F.col(c).alias(c) for c in [version] + rest + ([prefer] if prefer else [])]
    best = F.max(F.struct(*order, F.struct(*payload).alias("_row"))).alias("_best")
    reduced = df.groupBy(*keys).agg(best)
    return reduced.select(*keys, "_best._row.*").select(*cols)


def latest_revisions(df: DataFrame) -> DataFrame:
    """The cleaned log reduced to the newest revision of every event id."""
    return latest_per_key(df, "id", "updated")


def latest_in_window(
    df: DataFrame,
    in_window: Column,
    key: str = "id",
    version: str = "updated",
    max_broadcast_keys: int = BROADCAST_MAX_KEYS,
) -> DataFrame:
    """The newest revision of every key whose newest revision satisfies
    ``in_window``; the same rows as ``latest_per_key(df).where(in_window)``.

    A key whose newest revision lies in the window has at least one revision
    there, so only rows of such keys need reducing. A sketch over the key column
    first estimates how many keys that is. If they are at most
    ``max_broadcast_keys`` and at most half of all, they are broadcast and the log
    is semi-joined to them before the shuffle, so a daily window shuffles a
    day's revisions instead of the whole history. Otherwise every key is reduced,
    as without the window, and no list of keys is made."""
    inside = F.approx_count_distinct(F.when(in_window, F.col(key))).alias("inside")
    n = df.agg(inside, F.approx_count_distinct(key).alias("all")).first()
    if n["inside"] <= min(max_broadcast_keys, n["all"] / 2):
        keys = df.where(in_window).select(F.col(key).alias("_key")).distinct()
        # Null-safe, so rows with a NULL key stay one group of their own.
        df = df.join(F.broadcast(keys), df[key].eqNullSafe(keys["_key"]), "left_semi")
    return latest_per_key(df, key, version).where(in_window)
