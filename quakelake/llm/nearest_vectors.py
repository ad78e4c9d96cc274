"""Nearest vectors by inner product, found with a tree of clusters.

The tree is fitted on a bounded sample, then every vector is placed in it. How
many leaves a search must open is measured, not guessed: some of the queries
are compared with all vectors, and the searches are widened until they would
have found the wanted share of these true neighbours. With vectors that form no
clusters this can mean most of the leaves.

Neighbouring leaves are kept together in cells. Each query travels once to every
cell in which it opens leaves, and large cells, or cells that many queries visit,
are split, so no task holds more than a bounded block of either.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quakelake.llm.tables import stored
from quakelake.llm.vector_tree import VectorTree
from quakelake.session import read_table

NEIGHBOURS = 20
#: About this many vectors, chosen by a hash of their id, are used to fit the tree.
SAMPLE_ROWS = 32_768
LEAF_ROWS = 256
#: Share of the true neighbours that the searches must find, and the queries it is measured on.
RECALL = 0.95
MEASURED_QUERIES = 256
#: Most bytes of vectors, and most queries, that one task compares at a time.
CELL_BYTES = 16 << 20
QUERY_ROWS = 8_192
_SPREAD = 64
_BLOCK = 256

_FOUND = "key binary, scores array<double>, ids array<long>"


def _matrix(column: pa.ChunkedArray | pa.Array, dtype: str) -> np.ndarray:
    """The packed vectors of a column as rows of doubles."""
    packed = column.to_pylist()
    return np.frombuffer(b"".join(packed), dtype).reshape(len(packed), -1).astype(float)


def _usable(vectors: DataFrame, size: int, dtype: str) -> DataFrame:
    """Rows (vec_id, key, vector) of the vectors that can be compared; equal ones have equal keys."""

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array(batch.column(1).flatten().to_numpy(zero_copy_only=False), dtype).reshape(-1, size) + 0.0
            good = np.isfinite(values).all(axis=1) & values.any(axis=1)
            packed = [row.tobytes() for row in values[good]]
            keys = [xxhash.xxh3_128_digest(row) for row in packed]
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(pa.array(good)), pa.array(keys, pa.binary()), pa.array(packed, pa.binary())], ["vec_id", "key", "vector"])

    rows = vectors.filter(F.col("vec_id").isNotNull() & (F.size("embedding") == size))
    return rows.select(F.col("vec_id").cast("long"), "embedding").mapInArrow(pack, "vec_id long, key binary, vector binary")


def _fit(rows: DataFrame, total: int, dtype: str) -> VectorTree | None:
    share = min(1.0, SAMPLE_ROWS / total)
    sample = rows.filter(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) < int(share * (1 << 30))).select("vector").toArrow()
    if not sample.num_rows:
        return None
    return VectorTree.fit(np.unique(_matrix(sample.column(0), dtype), axis=0), max(16, int(share * LEAF_ROWS)))


def _largest(scores: np.ndarray, count: int) -> np.ndarray:
    """The value at place ``count`` of every row, from the largest down."""
    if scores.shape[1] <= count:
        return np.full(len(scores), -np.inf)
    return np.partition(scores, -count, axis=1)[:, -count]


def _visits(rows: DataFrame, queries: DataFrame, tree: VectorTree, dtype: str, neighbours: int) -> int:
    """Leaves to open so that ``RECALL`` of the true neighbours of some queries are found."""
    tried = queries.orderBy(F.xxhash64("key")).limit(MEASURED_QUERIES).toArrow()
    if not tried.num_rows:
        return 1
    asked, own = _matrix(tried.column("vector"), dtype), np.array(tried.column("vec_id"))

    def best(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores, leaves = np.full((len(asked), neighbours), -np.inf), np.zeros((len(asked), neighbours), np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, 2048):
                part = batch.slice(start, 2048)
                vectors = _matrix(part.column(1), dtype)
                found = np.where(own[:, None] == np.array(part.column(0)), -np.inf, asked @ vectors.T)
                scores = np.hstack([scores, found])
                leaves = np.hstack([leaves, np.broadcast_to(tree.leaves_of(vectors), found.shape)])
                top = np.argpartition(-scores, neighbours - 1, axis=1)[:, :neighbours]
                scores, leaves = np.take_along_axis(scores, top, 1), np.take_along_axis(leaves, top, 1)
        query, at = np.nonzero(np.isfinite(scores))
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(scores[query, at]), pa.array(leaves[query, at])], ["query", "score", "leaf"])

    near = rows.select("vec_id", "vector").mapInArrow(best, "query long, score double, leaf long")
    first = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "leaf"))
    order = tree.best_first(asked, len(tree.centres))
    needed = sorted(order[r.query].index(r.leaf) + 1 for r in near.withColumn("place", first).filter(F.col("place") <= neighbours).collect())
    return needed[ceil(RECALL * len(needed)) - 1] if needed else 1


def _cells(tree: VectorTree, sizes: dict[int, int], most: int) -> tuple[np.ndarray, dict[int, int]]:
    """The cell of every leaf, and into how many parts each cell is split.

    A cell is the largest cluster with at most ``most`` vectors, or a single larger leaf.
    """
    total = [sizes.get(node, 0) for node in range(len(tree.centres))]
    for node in reversed(range(len(total))):
        total[node] += sum(total[c] for c in tree.children[node])
    cell, parts, todo = np.zeros(len(total), np.int64), {}, [(0, None)]
    while todo:
        node, above = todo.pop()
        if above is None and (total[node] <= most or not tree.children[node]):
            above, parts[node] = node, max(1, ceil(total[node] / most))
        cell[node] = node if above is None else above
        todo += [(c, above) for c in tree.children[node]]
    return cell, parts


def _routes(queries: DataFrame, tree: VectorTree, cell: np.ndarray, visits: int, dtype: str) -> DataFrame:
    """Every query once for each cell in which it opens leaves: rows (cell, key, vector, leaves)."""

    def route(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _BLOCK):
                part, rows = batch.slice(start, _BLOCK), []
                for i, leaves in enumerate(tree.best_first(_matrix(part.column(1), dtype), visits)):
                    by_cell = {}
                    for leaf in leaves:
                        by_cell.setdefault(int(cell[leaf]), []).append(leaf)
                    rows += [(c, i, found) for c, found in by_cell.items()]
                cells, at, leaves = zip(*rows)
                at = pa.array(at)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(cells, pa.int64()), part.column(0).take(at), part.column(1).take(at), pa.array(leaves, pa.list_(pa.int32()))], ["cell", "key", "vector", "leaves"]
                )

    return queries.select("key", "vector").mapInArrow(route, "cell long, key binary, vector binary, leaves array<int>")


def _compare(dtype: str, count: int):
    """Compares the queries of a cell with the vectors in the leaves that each of them opens."""

    def compare(members: pa.Table, queries: pa.Table) -> pa.Table:
        keys, scores, ids = [], [], []
        if members.num_rows and queries.num_rows:
            members = members.sort_by([("leaf", "ascending"), ("vec_id", "ascending")])
            vectors, vec_id, leaf = _matrix(members["vector"], dtype), np.array(members["vec_id"]), np.array(members["leaf"])
            leaves, first = np.unique(leaf, return_index=True)
            bounds = dict(zip(leaves.tolist(), zip(first, [*first[1:], len(leaf)])))
            for start in range(0, queries.num_rows, _BLOCK):
                part = queries.slice(start, _BLOCK)
                asked, visitors = _matrix(part["vector"], dtype), {}
                for i, opened in enumerate(part["leaves"].to_pylist()):
                    for x in opened:
                        visitors.setdefault(x, []).append(i)
                found = np.full((len(asked), len(vectors)), -np.inf)
                for x in visitors.keys() & bounds.keys():
                    a, b = bounds[x]
                    found[visitors[x], a:b] = asked[visitors[x]] @ vectors[a:b].T
                # Rounding must not decide between equal vectors, so near ties are kept and computed again one by one.
                least = _largest(found, count)
                query, at = np.nonzero((found >= (least - 1e-9 * np.abs(least))[:, None]) & np.isfinite(found))
                exact = np.einsum("ij,ij->i", asked[query], vectors[at])
                order = np.lexsort((vec_id[at], -exact, query))
                ends = np.searchsorted(query[order], np.arange(len(asked) + 1))
                for i, key in enumerate(part["key"].to_pylist()):
                    top = order[ends[i] : min(ends[i] + count, ends[i + 1])]
                    keys.append(key)
                    scores.append(exact[top])
                    ids.append(vec_id[at[top]])
        return pa.table({"key": pa.array(keys, pa.binary()), "scores": pa.array(scores, pa.list_(pa.float64())), "ids": pa.array(ids, pa.list_(pa.int64()))})

    return compare


def nearest(spark: SparkSession, vectors: DataFrame, queries: DataFrame, neighbours: int = NEIGHBOURS) -> DataFrame:
    """The ``neighbours`` vectors with the largest inner product for every query.

    Both tables need ``vec_id`` and ``embedding`` (an array of numbers); other
    columns are ignored. Returns rows (query_id, rank from 1, vec_id, score),
    ties by vec_id; a query never finds its own vec_id. The search is
    approximate: it finds about ``RECALL`` of the true neighbours.

    Vectors that are null, all zero, hold a null or non-finite number or differ
    in length from most others take no part, nor do rows without a vec_id.
    Repeated rows count once. Where a vec_id has several vectors, each can be
    found, and a query uses one of them. Empty tables give an empty result.
    """
    empty = spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    lengths = vectors.filter("size(embedding) > 0").groupBy(F.size("embedding").alias("size")).count()
    length = lengths.orderBy(F.desc("count"), "size").first()
    if length is None:
        return empty
    dtype = "f4" if isinstance(vectors.schema["embedding"].dataType.elementType, T.FloatType) else "f8"
    rows = _usable(vectors, length["size"], dtype)
    tree = _fit(rows, length["count"], dtype)
    if tree is None:
        return empty

    # Equal queries are searched once; ids get their answers at the end.
    asked = stored(spark, _usable(queries, length["size"], dtype), "nearest/queries")
    distinct = asked.groupBy("key").agg(F.min("vec_id").alias("vec_id"), F.first("vector").alias("vector"))
    visits = _visits(rows, distinct, tree, dtype, neighbours)

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = tree.leaves_of(_matrix(batch.column(2), dtype)) if batch.num_rows else np.empty(0, np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaves)], ["vec_id", "key", "vector", "leaf"])

    placed = rows.mapInArrow(place, "vec_id long, key binary, vector binary, leaf long")
    sizes = {r.leaf: r.n for r in placed.groupBy("leaf").agg(F.approx_count_distinct("key").alias("n")).collect()}
    most = min(CELL_BYTES // (length["size"] * int(dtype[1])), max(4096, sum(sizes.values()) // _SPREAD))
    cell, parts = _cells(tree, sizes, most)
    routes = stored(spark, _routes(distinct, tree, cell, visits, dtype), "nearest/routes")
    visitors = {r.cell: r.n for r in routes.groupBy("cell").agg(F.count("*").alias("n")).collect()}
    shares = [(node, n, ceil(visitors[node] / QUERY_ROWS)) for node, n in parts.items() if node in visitors]
    blocks = F.broadcast(spark.createDataFrame(shares, "cell long, parts long, query_parts long"))  # one row per cell, fewer than leaves
    leaf_cells = F.broadcast(spark.createDataFrame([(i, int(c)) for i, c in enumerate(cell)], "leaf long, cell long"))

    # Of many copies of one vector only those with the smallest ids can be among the nearest.
    copy = F.row_number().over(Window.partitionBy("key").orderBy("vec_id"))
    copies = rows.select("key", "vec_id").distinct().withColumn("copy", copy).filter(F.col("copy") <= neighbours + 1)
    different = placed.groupBy("key").agg(F.first("vector").alias("vector"), F.first("leaf").alias("leaf"))
    members = different.join(copies, "key").join(leaf_cells, "leaf").join(blocks, "cell")
    members = members.select(
        "cell", F.pmod(F.xxhash64("vec_id"), "parts").alias("part"), F.explode(F.expr("sequence(0L, query_parts - 1)")).alias("query_part"), "vec_id", "vector", "leaf"
    )
    routed = routes.join(blocks, "cell").select(
        "cell", F.explode(F.expr("sequence(0L, parts - 1)")).alias("part"), F.pmod(F.xxhash64("key"), "query_parts").alias("query_part"), "key", "vector", "leaves"
    )
    block = ["cell", "part", "query_part"]
    found = members.groupBy(*block).cogroup(routed.groupBy(*block)).applyInArrow(_compare(dtype, neighbours + 1), _FOUND)

    hits = F.arrays_zip(F.flatten(F.collect_list("scores")).alias("score"), F.flatten(F.collect_list("ids")).alias("vec_id"))
    best = found.groupBy("key").agg(hits.alias("hits"))
    ordered = F.sort_array(F.transform("hits", lambda h: F.struct((-h["score"]).alias("minus"), h["vec_id"].alias("vec_id"))))
    best = best.select("key", F.slice(ordered, 1, neighbours + 1).alias("hits"))
    ids = asked.groupBy(F.col("vec_id").alias("query_id")).agg(F.min("key").alias("key"))
    others = F.slice(F.filter("hits", lambda h: h["vec_id"] != F.col("query_id")), 1, neighbours)
    ranked = ids.join(best, "key").select("query_id", F.posexplode(others).alias("place", "hit"))
    return ranked.select("query_id", (F.col("place") + 1).alias("rank"), F.col("hit.vec_id").alias("vec_id"), (-F.col("hit.minus")).alias("score"))


def vector_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every twentieth vector of ``embeddings``, by vec_id, with its nearest ones among all."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest(spark, vectors, vectors.filter("vec_id % 20 = 0"))
