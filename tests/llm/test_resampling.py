"""Importance resampling against a plain version that hashes every feature with zlib."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np

from quakelake.llm import resampling
from quakelake.llm.crc import word_and_pair_checksums


def test_checksums_equal_zlib():
    rng = random.Random(1)
    sizes = [1, 3, 8, 30, 31, 32, 62, 63, 64, 65, 128, 200, 5000]
    words = [bytes(rng.choice(b"abcz09\xc3\xa9\xff") for _ in range(rng.choice(sizes))) for _ in range(400)]
    single, pairs = word_and_pair_checksums(np.frombuffer(b" ".join(words) + b" ", np.uint8))
    assert single.tolist() == [zlib.crc32(w) for w in words]
    assert pairs.tolist() == [zlib.crc32(a + b" " + b) for a, b in zip(words, words[1:])]


def plain_features(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return len(words), [zlib.crc32(f.encode()) % 10000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def plain_importance(docs, target):
    features = {i: plain_features(t) for i, t in docs}
    s, t = Counter(b for _, f in features.values() for b in f), Counter(b for x in target for b in plain_features(x)[1])
    all_s, all_t = sum(s.values()), sum(t.values())
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (all_s + 10000) / ((s[b] + 1) * (all_t + 10000)))) for b in s}
    rows = {}
    for i, (_, found) in features.items():
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        rows[i] = (len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))))
    able = sorted((i for i in rows if features[i][0] >= 20), key=lambda i: (-rows[i][2], i))
    ranks = {i: r + 1 for r, i in enumerate(able[: 25 * len(able) // 100])}
    return {i: (*row, ranks.get(i)) for i, row in rows.items()}


def corpus():
    rng = random.Random(4)
    words = [a + b for a in "bdfgklmnprst" for b in ("an", "EL", "ír", "ost", "um", "9", "漢")]
    texts = [None, "", " .,\n", "one", "x" * 3000, "a b " * 700_000, "Wort" * 40 + " " + "z" * 70 + "-y"]
    texts += [rng.choice([" ", ", ", "--"]).join(rng.choices(words, k=rng.randint(1, 90))) for _ in range(200)]
    return list(enumerate(texts + texts[-30:])), [" ".join(rng.choices(words[:20], k=30)) for _ in range(12)] + [None, ""]


def test_importance_equals_plain_version(spark):
    docs, target = corpus()
    table = spark.createDataFrame([(i, t, i, "n") for i, t in docs], "doc_id long, text string, score long, rank string").repartition(5)
    goal = spark.createDataFrame([(t,) for t in target], "text string")
    got = resampling.importance(spark, table, goal)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    want = plain_importance(docs, target)
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == want
    drawn = resampling.resample(spark, table, goal)
    assert drawn.columns == table.columns
    assert {r.doc_id for r in drawn.collect()} == {i for i, row in want.items() if row[3]}


def test_importance_of_empty_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "a b " * 15)] * 8 + [(None, None)], "doc_id long, text string")
    nothing = docs.limit(0)
    assert resampling.importance(spark, nothing, docs).collect() == []
    got = resampling.importance(spark, docs, nothing.select("text")).collect()
    assert sorted(r["rank"] for r in got if r["rank"]) == [1, 2]
    assert [r.n_features for r in got if r.doc_id is None] == [0]
