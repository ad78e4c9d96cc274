"""Runs of repeated words against a search through all periods and places."""

import random

import numpy as np

from quakelake.llm import repeats
from quakelake.llm.common_prefix import CommonPrefix


def test_common_prefixes_equal_word_by_word_comparison():
    rng = random.Random(3)
    for _ in range(150):
        words = np.array([rng.randint(1, rng.choice([1, 2, 3])) for _ in range(rng.randint(1, 150))] + [9])
        places = np.array([(a, b) for a, b in (rng.choices(range(len(words)), k=2) for _ in range(60)) if a != b]).reshape(-1, 2)

        def alike(a, b):
            n = 0
            while max(a, b) + n < len(words) and words[a + n] == words[b + n]:
                n += 1
            return n

        assert CommonPrefix(words)(places[:, 0], places[:, 1]).tolist() == [alike(a, b) for a, b in places]


def plain_runs(words):
    found = {}
    for p in range(1, len(words) // 4 + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            if j > i and j + p - i >= max(6, 4 * p):
                found.setdefault((i, j + p), p)
            i = max(j, i + 1)
    return sorted((s, e - s, p) for (s, e), p in found.items())


def test_runs_equal_plain_search(spark):
    rng = random.Random(8)
    texts = [None, "", " \n ", "one", "a " * 6, "a " * 5, "ab\x1cc é " * 7, "a " * 50_000, "x" * 200_000]
    for _ in range(400):
        words = [str(rng.randint(1, rng.choice([1, 2, 3, 60]))) for _ in range(rng.randint(0, 90))]
        if words and rng.random() < 0.6:
            a, p = rng.randrange(len(words)), rng.randint(1, 9)
            words = words[:a] + (words[a : a + p] * 30)[: rng.randint(0, 60)] + words[a:]
        texts.append(rng.choice([" ", "\n", " \t"]).join(words))
    docs = spark.createDataFrame([(i, t, "r") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    got = {r.doc_id: r for r in repeats.collapse_repeats(docs).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        want = [(0, 50_000, 1)] if len(words) == 50_000 else plain_runs(words)
        dropped = {w for s, n, p in want for w in range(s + p, s + n)}
        assert [tuple(r) for r in got[i].runs] == want
        assert got[i].text.encode() == b" ".join(w for k, w in enumerate(words) if k not in dropped)


def test_report_names_the_longest_run(spark):
    docs = spark.createDataFrame([(1, "x " + "a b " * 6 + "y " + "c d e " * 4 + "z " + "f " * 12), (1, None), (None, "a " * 7)], "doc_id long, text string")
    rows = sorted((tuple(r)[:6] for r in repeats.run_report(docs).collect()), key=repr)
    assert rows == [(1, 0, None, None, None, None), (1, 3, 1, 12, 2, 6000), (None, 1, 0, 7, 1, 7000)]
    assert repeats.run_report(docs.limit(0)).collect() == []
