"""Ranked search returns what scoring every document would."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from chortle.llm import ranked_search as rs


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def score_all(docs, queries, k):
    counts = [(d, Counter(terms(text))) for d, text in docs]
    counts = [(d, c, sum(c.values())) for d, c in counts if c]
    n_docs, total = len(counts), sum(n for *_, n in counts)
    df = Counter(t for _, c, _ in counts for t in c)
    out = []
    for i, text in queries:
        scored = []
        for d, c, n in counts:
            m = 10 + 90 * n * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in set(terms(text)) if c[t])
            if score > 0 and d is not None:
                scored.append((-score, d))
        out += [(i, rank, d, -s) for rank, (s, d) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("leaf", [1, 8])
def test_intervals_down_to_single_documents(monkeypatch, leaf):
    monkeypatch.setattr(rs, "LEAF_DOCS", leaf)
    monkeypatch.setattr(rs, "FRONTIER", 3)
    rng = np.random.default_rng(15)
    for _ in range(60):
        held = rng.random((9, 200)) < rng.random((9, 1))
        impact = np.where(held, rng.integers(1, 6, held.shape), 0)
        term, doc = np.nonzero(held)
        index = rs.BlockIndex(term, doc, impact[term, doc], 200)
        own, weights, ids = np.array([0, 2, 3, 7]), np.array([5, 0, 2, 9]), rng.permutation(200)
        best = rs.Best(10)
        rs.search_block(index, own, weights, ids, best)
        scores = weights @ impact[own]
        want = sorted((-s, i) for s, i in zip(scores.tolist(), ids.tolist()) if s > 0)[:10]
        assert list(zip((-best.scores).tolist(), best.ids.tolist())) == want


def test_equals_scoring_all(spark):
    rng = random.Random(14)
    words = ["the", "of", "É", "é", "Zug", "a1"] + [f"w{k}" for k in range(60)]
    text = lambda n: " ".join(words[min(int(rng.expovariate(0.08)), len(words) - 1)] for _ in range(n))
    docs = [(k, text(rng.choice([1, 5, 30, 400]))) for k in range(700)]
    docs += [(1000 - k, docs[3][1]) for k in range(40)]  # equal scores
    docs += [(2000, None), (2001, ""), (2002, "... !"), (2003, "w1-W2_w3"), (2004, "w5 " * 400_000), (None, "w1 w2"), (7, "w9 w9")]
    queries = [(k, text(12)) for k in range(20)] + [(30, None), (31, ""), (32, "unknown"), (33, docs[3][1]), (33, "w1")]
    table = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, score int, query string").repartition(5)
    asked = spark.createDataFrame([(*q, 0) for q in queries], "item_id long, text string, rank int")
    got = sorted((r["item_id"], r["rank"], r["doc_id"], r["score"]) for r in rs.search(table, asked).collect())
    assert got == score_all(docs, queries, 10)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    asked = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert rs.search(docs.limit(0), asked).count() == 0
    assert rs.search(docs, asked.limit(0)).count() == 0
