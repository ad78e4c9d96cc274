"""Near-duplicate documents by min-max hashing.

Every document is the set of its distinct five-word shingles. Each permutation
hashes a set once and keeps both its smallest and its largest value, so half
the hash evaluations fill a signature, and the two ends together estimate the
similarity with less variance than two separate minima. Signatures are cut
into bands; documents that agree on a whole band are compared on their full
sets.

Large groups of copies never become all their pairs. Texts with equal sets are
one class from the start. In each band bucket every class is first compared
with the bucket's hub, the class with the most company over all its buckets,
which in a family of edited copies is the text they were made from.

Families without such a text, like form letters, are then searched in full.
Small ones are compared pair by pair. In a larger one, what most members hold is
its core, and only the differences from the core decide which members are
alike: two of them with few differences are alike for certain, and any others
that are alike share some differences. So the family is cut by its shared
differences, each of which at most half of the members have, and every part is
searched in the same way.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quakelake.llm.tables import discard, small, stored
from quakelake.llm.words import WordHashes, mix, shingle_set, word_hashes
from quakelake.session import read_table

PERMUTATIONS = 96
BAND_ROWS = 6
#: Copies at least this much alike are near duplicates.
MIN_PERCENT = 80
#: Groups are compared pair by pair up to this product of members and differences from their hub.
PAIRWISE_WORK = 200_000_000
#: Up to this many ids are sent to every executor, so that only the texts they need are moved.
SENT_IDS = 1_000_000
_CHUNK = 4096

_SKETCH = "doc_id long, n_shingles long, set_key binary, bands array<long>"


def _multipliers() -> np.ndarray:
    values = np.random.default_rng(20).integers(1, 1 << 62, PERMUTATIONS, dtype=np.uint64)
    return values * np.uint64(2) + np.uint64(1)


def signature(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """The smallest hash of a non-empty set under every permutation, then the largest ones."""
    low = high = None
    for start in range(0, len(shingles), _CHUNK):
        hashed = shingles[start : start + _CHUNK, None] * multipliers
        a, b = hashed.min(axis=0), hashed.max(axis=0)
        low = a if low is None else np.minimum(low, a)
        high = b if high is None else np.maximum(high, b)
    return np.concatenate([low, high])


def bands(values: np.ndarray) -> np.ndarray:
    """One hash per band of the signature; the band's number is part of it."""
    rows = values.reshape(-1, BAND_ROWS)
    out = np.arange(len(rows), dtype=np.uint64)
    for i in range(BAND_ROWS):
        out = mix(out) + rows[:, i]
    return mix(out)


def _sketches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known, multipliers = WordHashes(), _multipliers()
    for batch in batches:
        sizes, keys, found = [], [], []
        for text in batch.column(1):
            shingles = shingle_set(word_hashes(text.as_py(), known, lower=True))
            sizes.append(len(shingles))
            keys.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
            found.append(bands(signature(shingles, multipliers)).view(np.int64) if len(shingles) else np.empty(0, np.int64))
        offsets = np.concatenate([[0], np.cumsum([len(x) for x in found])])
        values = np.concatenate([*found, np.empty(0, np.int64)])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))],
            ["doc_id", "n_shingles", "set_key", "bands"],
        )


def _sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known = WordHashes()
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            part = batch.slice(start, 256)
            found = [shingle_set(word_hashes(x.as_py(), known, lower=True)).view(np.int64) for x in part.column(1)]
            offsets = np.concatenate([[0], np.cumsum([len(x) for x in found])])
            yield pa.RecordBatch.from_arrays([part.column(0), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(found)))], ["id", "shingles"])


def _in_buckets(spark: SparkSession, keys: DataFrame) -> DataFrame:
    """The rows (id, n, key) of ``keys`` whose bucket holds two classes or more, with the number of its ``members``."""
    sizes = keys.groupBy("key").agg(F.count("*").alias("members")).filter("members > 1")
    return stored(spark, keys.join(sizes, "key"), "near-dedup/members")


def _near_hubs(members: DataFrame) -> DataFrame:
    """Every bucket's members with their hub: rows (key, members, id, n, hub, hub_n)."""
    company = members.groupBy("id").agg(F.sum("members").alias("company"))
    hubs = members.join(company, "id").groupBy("key").agg(F.max(F.struct("company", (-F.col("id")).alias("minus_id"), F.col("n").alias("hub_n"))).alias("hub"))
    return members.join(hubs, "key").select("key", "members", "id", "n", (-F.col("hub.minus_id")).alias("hub"), F.col("hub.hub_n").alias("hub_n"))


def _mixed(groups: DataFrame, *conditions: Column) -> DataFrame:
    """The groups (key, hub, id, component, ...) that could still join two components, equal ones once."""
    wanted = [F.min("component") != F.max("component"), *conditions]
    same = F.xxhash64(F.count("*"), F.bit_xor(F.xxhash64("id")), F.sum(F.xxhash64("id", F.lit(1)) % (1 << 30)))
    kept = groups.groupBy("key").agg(same.alias("same"), reduce(Column.__and__, wanted).alias("wanted")).filter("wanted")
    return groups.join(kept.groupBy("same").agg(F.min("key").alias("key")), "key").select("key", "hub", "id", "component")


def _unlike(x: str | Column, y: str | Column) -> Column:
    """What only one of two arrays holds."""
    return F.concat(F.array_except(x, y), F.array_except(y, x))


def _with_work(groups: DataFrame, from_hub: DataFrame) -> DataFrame:
    """``groups`` with ``work``: about how many shingles a comparison of all pairs of a group reads."""
    sizes = groups.join(from_hub.select("hub", "id", "n_apart"), ["hub", "id"]).groupBy("key")
    return groups.join(sizes.agg((F.count("*") * F.sum("n_apart")).alias("work")), "key")


def _alike_pairs(members: DataFrame, min_percent: int) -> DataFrame:
    """Links (a, b) between the components of all members (key, id, component, n, apart) alike."""
    x, y = members.alias("x"), members.alias("y")
    limit = (100 - min_percent) * (F.col("x.n") + F.col("y.n"))
    near = (100 + min_percent) * F.abs(F.col("x.n") - F.col("y.n")) <= limit
    pairs = x.join(y, (F.col("x.key") == F.col("y.key")) & (F.col("x.component") < F.col("y.component")) & near)
    unlike = F.col("x.n_apart") + F.col("y.n_apart") - 2 * F.size(F.array_intersect("x.apart", "y.apart"))
    return pairs.filter((100 + min_percent) * unlike <= limit).select(F.col("x.component").alias("a"), F.col("y.component").alias("b")).distinct()


def _links_in_families(spark: SparkSession, families: DataFrame, from_hub: DataFrame, min_percent: int) -> DataFrame | None:
    """Links (a, b) that connect all members alike of each family (key, hub, id, component).

    ``from_hub`` has every member's size ``n`` and what its set and its hub's do not
    share (hub, id, n, apart, n_apart). Where that is little, all pairs are compared;
    larger families are cut into parts first. It gives the core as well: the hub's
    set, changed by all the differences that most members have.

    Sets x and y are alike if they differ in at most ``c * (|x| + |y|)``
    shingles, with ``c = (100 - p) / (100 + p)``. With ``excess(x)`` as the
    differences of x from the core less ``c * |x|``, they are alike if their
    excesses add up to 0 or less, and otherwise only if they share at least
    half that sum of differences. All numbers are multiplied by ``100 + p``.
    """
    whole, found = 100 + min_percent, None
    everyone = stored(spark, _with_work(families, from_hub), "near-dedup/families")
    while not everyone.isEmpty():
        whole_groups = everyone.filter(F.col("work") <= PAIRWISE_WORK).join(from_hub, ["hub", "id"])
        alike = stored(spark, _alike_pairs(whole_groups, min_percent), "near-dedup/alike")
        found = alike if found is None else found.union(alike)
        groups = everyone.filter(F.col("work") > PAIRWISE_WORK).drop("work")
        if groups.isEmpty():
            break
        held = groups.join(from_hub, ["hub", "id"])
        sizes = groups.groupBy("key").agg(F.count("*").alias("members"))
        counts = held.select("key", F.explode("apart").alias("shingle")).groupBy("key", "shingle").agg(F.count("*").alias("having"))
        common = counts.join(sizes, "key").filter("2 * having > members").groupBy("key").agg(F.collect_list("shingle").alias("common"))
        apart = _unlike("apart", F.coalesce("common", F.array().cast("array<long>")))
        members = held.join(common, "key", "left").select("key", "hub", "id", "component", "n", apart.alias("apart"))
        excess = whole * F.size("apart").cast("long") - (100 - min_percent) * F.col("n")
        members = apart_from_core = stored(spark, members.withColumn("excess", excess).drop("n"), "near-dedup/apart")

        nearest = members.groupBy("key").agg(F.min(F.struct("excess", "id")).alias("nearest"))
        members = members.join(nearest, "key").withColumn("far", F.col("excess") + F.col("nearest.excess") > 0)
        alike = members.filter("not far and id != nearest.id").select(F.least("id", "nearest.id").alias("a"), F.greatest("id", "nearest.id").alias("b"))
        alike = stored(spark, alike.distinct(), "near-dedup/alike")
        found = found.union(alike)

        # Members alike share so many differences that one remains when each leaves out its most common ones.
        far = members.filter("far").groupBy("key").agg(F.min("excess").alias("far_excess"))
        least = F.col("excess") + F.when(F.col("far"), F.col("nearest.excess")).otherwise(F.col("far_excess"))
        needed = F.floor((least - 1) / (2 * whole)) + 1
        apart = members.join(far, "key").select("key", "id", needed.alias("needed"), F.explode("apart").alias("shingle"))
        shared = apart.groupBy("key", "shingle").agg(F.count("*").alias("having")).filter("having > 1")
        place = F.row_number().over(Window.partitionBy("key", "id").orderBy(F.desc("having"), "shingle"))
        rare = apart.join(shared, ["key", "shingle"]).withColumn("place", place).filter("place >= needed").select("key", "id", "shingle")
        parts = rare.join(members.select("key", "hub", "id", "component", "far"), ["key", "id"])
        parts = parts.select(F.xxhash64("key", "shingle").alias("key"), "hub", "id", "component", "far")
        parts = stored(spark, parts, "near-dedup/parts")
        used = [everyone, apart_from_core, parts]
        everyone = stored(spark, _with_work(_mixed(parts, F.max("far")), from_hub), "near-dedup/families")
        discard(spark, *used)
    discard(spark, everyone)
    return found


def linked_components(spark: SparkSession, docs: DataFrame, classes: DataFrame, min_percent: int = MIN_PERCENT) -> DataFrame:
    """Rows (id, component_id) of the classes with at least ``min_percent``
    similarity to another one. ``classes`` has (id, n, bands)."""
    buckets = _in_buckets(spark, classes.select("id", "n", F.explode("bands").alias("key")))
    near = stored(spark, _near_hubs(buckets), "near-dedup/near")
    discard(spark, buckets)
    texts = docs.select(F.col("doc_id").alias("id"), F.col("text").cast("binary").alias("text"))
    wanted = near.select("id").distinct()
    wanted = F.broadcast(wanted) if small(wanted, SENT_IDS) else wanted
    texts = texts.join(wanted, "id", "left_semi").groupBy("id").agg(F.min("text").alias("text"))
    sets = stored(spark, texts.mapInArrow(_sets, "id long, shingles array<long>"), "near-dedup/sets")
    hubs = sets.select(F.col("id").alias("hub"), F.col("shingles").alias("hub_shingles"))
    members = near.select("hub", "id", "n", "hub_n").distinct().join(sets, "id").join(hubs, "hub")
    from_hub = stored(spark, members.select("hub", "id", "n", "hub_n", _unlike("shingles", "hub_shingles").alias("apart")).withColumn("n_apart", F.size("apart").cast("long")), "near-dedup/from_hub")
    discard(spark, sets)
    both = F.col("n") + F.col("hub_n")
    alike = (100 + min_percent) * F.size("apart") <= (100 - min_percent) * both
    links = from_hub.filter(alike & (F.col("id") != F.col("hub"))).select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b"))
    found = components(spark, links)
    crowded = near.filter("members > 2").join(found, "id", "left").select("key", "hub", "id", F.coalesce("component_id", "id").alias("component"))
    open_keys = crowded.groupBy("key").agg((F.min("component") != F.max("component")).alias("mixed")).filter("mixed").select("key")
    families = crowded.join(open_keys, "key").select(F.col("hub").alias("key"), "hub", "id", "component").distinct()
    more = _links_in_families(spark, _mixed(families), from_hub.drop("hub_n"), min_percent)
    discard(spark, near, from_hub)
    return found if more is None else components(spark, found.select(F.col("component_id").alias("a"), F.col("id").alias("b")).union(more))


def components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach: rows (id, component_id).

    Every pass hangs the larger neighbours of an id on its smallest one, then
    the smaller ones, until nothing changes. The number of passes grows with
    the logarithm of the longest chain.
    """
    edges, before = stored(spark, edges, "near-dedup/edges"), None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = both.filter("b > a").join(least, "a").select(F.col("least").alias("a"), "b").filter("a != b").distinct()
        low = larger.groupBy("b").agg(F.min("a").alias("least"))
        smaller = larger.join(low, "b").select(F.explode(F.array(F.struct("least", F.col("a").alias("id")), F.struct("least", F.col("b").alias("id")))).alias("e"))
        used, edges = edges, stored(spark, smaller.select(F.col("e.least").alias("a"), F.col("e.id").alias("b")).filter("a != b").distinct(), "near-dedup/edges")
        discard(spark, used)
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return edges.select(F.col("b").alias("id"), F.col("a").alias("component_id"))
        before = now


def near_duplicates(spark: SparkSession, docs: DataFrame, min_percent: int = MIN_PERCENT) -> DataFrame:
    """Group documents whose five-word shingle sets are alike.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    one row per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest doc_id reachable over links of at least ``min_percent``
    similarity, itself included) and ``kept`` (true for that smallest document).

    Null and blank texts have no shingles, link with nothing and are kept. Rows
    that repeat a doc_id get the same component. A row without a doc_id has no
    component and is kept. An empty table gives an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    sketches = stored(spark, texts.mapInArrow(_sketches, _SKETCH), "near-dedup/sketches")
    known = sketches.filter("set_key is not null and doc_id is not null")
    classes = stored(spark, known.groupBy("set_key").agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands")), "near-dedup/classes")
    found = linked_components(spark, texts, classes, min_percent)
    named = classes.select("set_key", "id").join(found, "id", "left").select("set_key", F.coalesce("component_id", "id").alias("component_id"))
    component = F.coalesce("component_id", "doc_id")
    return (
        sketches.select("doc_id", "n_shingles", "set_key")
        .join(named, "set_key", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))
    )


def first_of_each_group(spark: SparkSession, docs: DataFrame, min_percent: int = MIN_PERCENT) -> DataFrame:
    """The rows of ``docs`` that ``near_duplicates`` keeps, with all their columns.

    Of rows that repeat a doc_id the one with the smallest text stays; rows without
    a doc_id all stay.
    """
    dropped = stored(spark, near_duplicates(spark, docs, min_percent).filter("not kept").select(F.col("doc_id").alias("_dropped")).distinct(), "near-dedup/dropped")
    kept = docs.join(dropped, docs["doc_id"] == dropped["_dropped"], "left_anti")
    place = F.row_number().over(Window.partitionBy("doc_id").orderBy("text"))
    first = kept.filter("doc_id is not null").withColumn("_place", place).filter("_place = 1").drop("_place")
    return first.union(kept.filter("doc_id is null"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table, over links of 85 percent and more."""
    return near_duplicates(spark, read_table(spark, tables_dir, "documents"), 85)
