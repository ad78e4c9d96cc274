"""Approximate nearest vectors against all inner products."""

import numpy as np
import pytest

from quakelake.llm import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, score string"


def all_products(rows, query, count):
    own = dict(rows)[query]
    scores = sorted((-float(np.dot(np.array(own, float), np.array(v, float))), i) for i, v in rows if i != query)
    return [(i, -s) for s, i in scores[:count]]


@pytest.fixture
def clustered():
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(30, 8)) * 3
    return [(i, (centres[i % 30] + rng.normal(size=8)).astype("f4").tolist()) for i in range(3000)]


def test_finds_most_true_neighbours(spark, clustered, monkeypatch):
    monkeypatch.setattr(nearest_vectors, "LEAF_ROWS", 40)
    monkeypatch.setattr(nearest_vectors, "CELL_BYTES", 200 * 32)
    monkeypatch.setattr(nearest_vectors, "QUERY_ROWS", 20)
    table = spark.createDataFrame([(*r, "x") for r in clustered], SCHEMA).repartition(4)
    got = {}
    for r in nearest_vectors.nearest(spark, table, table.filter("vec_id % 20 = 0"), 10).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    assert sorted(got) == list(range(0, 3000, 20))
    hits = 0
    for query, found in got.items():
        assert sorted(found) == list(range(1, 11))
        listed = [found[k] for k in sorted(found)]
        assert listed == sorted(listed, key=lambda x: (-x[1], x[0]))
        hits += len({i for i, _ in all_products(clustered, query, 10)} & {i for i, _ in listed})
    assert hits >= 0.9 * 10 * len(got)


def test_odd_rows_and_many_copies(spark):
    rng = np.random.default_rng(5)
    same = [1.0, 0.5, -0.25]
    good = [(i, same) for i in range(60)] + [(i, rng.normal(size=3).astype("f4").tolist()) for i in range(60, 90)]
    odd = [(100, None), (120, []), (140, [0.0, 0.0, 0.0]), (160, [1.0, None, 2.0]), (180, [float("nan"), 1.0, 1.0]), (200, [float("inf"), 0.0, 0.0]), (220, [1.0, 2.0]), (None, same)]
    table = spark.createDataFrame([(*r, "x") for r in good + good[:7] + odd], SCHEMA)
    got = {}
    for r in nearest_vectors.nearest(spark, table, table.filter("vec_id % 20 = 0")).orderBy("rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert sorted(got) == [0, 20, 40, 60, 80]
    for query, found in got.items():
        want = all_products(good, query, 20)
        assert [i for i, _ in found] == [i for i, _ in want]
        assert np.allclose([s for _, s in found], [s for _, s in want], rtol=1e-12)


def test_fewer_vectors_than_neighbours(spark):
    table = spark.createDataFrame([(0, [1.0], ""), (1, [2.0], ""), (2, [-1.0], "")], SCHEMA)
    found = nearest_vectors.nearest(spark, table, table.filter("vec_id = 0"))
    assert sorted(tuple(r) for r in found.collect()) == [(0, 1, 1, 2.0), (0, 2, 2, -1.0)]
    assert nearest_vectors.nearest(spark, table.limit(0), table).collect() == []
    assert nearest_vectors.nearest(spark, table, table.limit(0)).collect() == []
    assert nearest_vectors.nearest(spark, table.filter("vec_id = 0"), table).filter("query_id = 0").collect() == []
