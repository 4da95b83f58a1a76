"""Quality by held-out accuracy; periodic runs and ranked search against brute-force versions."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tablesync.llm import ranking
from tablesync.llm.periodic import periodic_runs, run_digests, with_periodic_runs
from tablesync.llm.quality import document_quality, scored, train
from tablesync.llm.tables import read_table


def test_quality_of_held_out_documents(spark, sf):
    got = document_quality(spark, sf)
    assert got.count() == read_table(spark, sf, "documents").count()
    labels = read_table(spark, sf, "labels").select("doc_id", "quality")
    unseen = {r.doc_id: r for r in got.where("held_out").join(labels, "doc_id").collect()}
    for quality in (0, 1):
        rows = [r for r in unseen.values() if r.quality == quality]
        assert len(rows) > 10 and sum(r.predicted == quality for r in rows) >= 0.95 * len(rows)


def test_quality_of_odd_rows(spark):
    texts = ["a plain line of words\n", "!!! ### !!!\n", "", None, " \t\n"]
    docs = spark.createDataFrame([(i, texts[i % 5], int(i % 5 == 0), "x") for i in range(200)], "doc_id long, text string, good int, score string")
    out = {r.doc_id: r.score for r in scored(docs, train(docs, "good")).collect()}
    assert len(out) == 200 and out[0] > 0.5 > out[1] and out[2] == out[3]
    assert {r.score for r in scored(docs, train(docs.limit(0), "good")).collect()} == {0.5}
    assert scored(docs.limit(0), None).count() == 0


def runs_by_definition(words, times, least):
    out = []
    for q in range(1, len(words) // times + 1):
        same = [i + q < len(words) and words[i] == words[i + q] for i in range(len(words))]
        for i in range(len(words)):
            if same[i] and not (i and same[i - 1]):
                length = same.index(False, i) - i + q
                part = words[i : i + length]
                if length >= max(least, times * q) and not any(part[r:] == part[:-r] for r in range(1, q)):
                    out.append((i, length, q))
    return sorted(out)


@pytest.mark.parametrize("times,least", [(2, 2), (3, 4), (4, 6)])
def test_periodic_runs_by_definition(times, least):
    rng = random.Random(times)
    for _ in range(400):
        words = [rng.randrange(rng.choice([1, 2, 3, 5])) for _ in range(rng.randrange(40))]
        if words and rng.random() < 0.5:
            words = words[: rng.randrange(len(words))] + words[: rng.randint(1, 6)] * rng.randint(1, 8)
        assert list(map(tuple, periodic_runs(words, times, least).tolist())) == runs_by_definition(words, times, least)


def test_runs_of_texts(spark):
    texts = ["x a b a b a b a b y", "no runs here", "", None, "z z  z\nz z z z", "a b a b a b", "é é é é é é é", "a b a b a b a b"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(None, "k k k k k k", 1)] * 2, "doc_id long, text string, runs int")
    rows = with_periodic_runs(docs).collect()
    got = {r.doc_id: r for r in rows}
    assert len(rows) == 10 and [tuple(x) for x in got[0].runs] == [(1, 8, 2)]
    assert [got[i].collapsed for i in range(8)] == ["x a b y", "no runs here", "", "", "z", "a b a b a b", "é", "a b"]
    assert got[None].collapsed == "k" and got[3].n_words == 0
    best = {r.doc_id: r for r in run_digests(docs).collect()}
    assert tuple(best[4])[1:6] == (1, 0, 7, 1, 7000) and tuple(best[1])[1:6] == (0, None, None, None, None)


def ranks_by_definition(docs, queries, best):
    low = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    terms = lambda text: re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", (text or "").translate(low))
    held = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    n, total = len(held), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item, text in queries:
        scores = []
        for i, c in held:
            m = 25 + 75 * sum(c.values()) * n // total
            weight = lambda t: math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
            scores.append((-sum(weight(t) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(text) if t in c), i))
        ranked = sorted(s for s in scores if s[0] < 0 and s[1] is not None)[:best]
        out += [(item, k + 1, i, -s) for k, (s, i) in enumerate(ranked)]
    return out


@pytest.mark.parametrize("block_bytes", [1 << 24, 400])
def test_ranked_search_by_definition(spark, monkeypatch, block_bytes):
    rng = np.random.default_rng(3)
    word = lambda: f"W{int(rng.zipf(1.3)) % 300}é"
    docs = [(i, " ".join(word() for _ in range(rng.integers(0, 60)))) for i in range(600)]
    docs += [(600 + i, docs[5][1]) for i in range(30)] + [(700, None), (701, "!? --"), (None, docs[7][1])]
    queries = [(i, ", ".join(word() for _ in range(12))) for i in range(20)] + [(20, docs[5][1]), (21, None), (22, "unheard of")]
    monkeypatch.setattr(ranking, "FIRST_SEARCHED", 50)
    left = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, length int").repartition(5)
    right = spark.createDataFrame(queries + queries[:3], "item_id long, text string")
    got = ranking.best_documents(left, right, block_bytes=block_bytes)
    assert sorted(map(tuple, got.collect())) == sorted(ranks_by_definition(docs, queries, 10))
    assert ranking.best_documents(left, right.limit(0)).count() == 0
    assert ranking.best_documents(left.limit(0), right).count() == 0
