"""Friend suggestions, word signals, yearly vocabularies and trend slopes on small made-up tables."""

from __future__ import annotations

import datetime
import random
from collections import Counter

import numpy as np
import pytest

from chortle.operators import reviews as rv
from chortle.operators import text as tx
from chortle.operators import trends, users as us


@pytest.mark.parametrize("cell", [2, 1000])
def test_friend_suggestions(spark, cell):
    rng = random.Random(8)
    ids = [f"u{k}" for k in range(60)]
    lists = {u: [rng.choice(ids + ["gone", "u0", "u0", "u1"]) for _ in range(rng.randrange(12))] for u in ids}
    lists["u0"] = ids[:40]  # lists many and is listed by many
    rows = [*lists.items(), ("none", None), (None, ["u0"]), ("u5", ["u7", None])]
    known = {u: {v for v in f if v != u and v in {*ids, "none"}} for u, f in lists.items()}
    known["u5"] |= {"u7"}
    want = set()
    for u in ids:
        mutual = Counter(w for v in known[u] for w in known.get(v, ()) if w != u and w not in known[u])
        best = sorted(mutual.items(), key=lambda x: (-x[1], x[0]))[:10]
        want |= {(u, w, n, k) for k, (w, n) in enumerate(best, 1)}
    got = us.friend_suggestions(spark.createDataFrame(rows, "user_id string, friends array<string>"), cell=cell)
    assert {tuple(r) for r in got.collect()} == want and got.count() == len(want)
    assert us.friend_suggestions(spark.createDataFrame([], "user_id string, friends array<string>")).count() == 0


def reviews(spark, rows):
    return spark.createDataFrame([(d, text, (0, funny, 0)) for d, text, funny in rows],
                                 "date date, text string, votes struct<cool:bigint,funny:bigint,useful:bigint>")


def test_word_signals(spark):
    rng = random.Random(9)
    rows = [(None, "every " + " ".join(rng.choice("abcdefg") + "x" for _ in range(rng.randrange(9))), rng.randrange(6)) for _ in range(200)]
    got = {r.token: r for r in tx.word_signals(reviews(spark, rows + [(None, "ax", None)]), ["gx"]).collect()}
    votes = np.array([v for *_, v in rows], dtype=float)
    assert set(got) == {"every", *(c + "x" for c in "abcdef")} and got["every"].r == 0
    for word in "abcdef":
        has = np.array([f"{word}x" in text.split() for _, text, _ in rows])
        row = got[f"{word}x"]
        assert (row.n_reviews, row.mean_funny) == (has.sum(), pytest.approx(votes[has].mean()))
        assert row.r == pytest.approx(np.corrcoef(has, votes)[0, 1], abs=1e-6)
    assert {r.r for r in tx.word_signals(reviews(spark, [(None, "a b", 3), (None, "b", 3)]), []).collect()} == {0.0}


def test_vocabulary_drift(spark):
    day = lambda y: datetime.date(y, 5, 1)
    rows = [(day(2010), "goat soup", 4), (day(2010), "dull", 1), (day(2011), "the", 2), (day(2012), "Goat ham", 1), (day(2013), "x", 0), (None, "y", 9)]
    vocabularies = tx.yearly_vocabularies(rv.label_by_year(rv.voted_reviews(reviews(spark, rows).selectExpr("'r' AS review_id", "*"))), ["the"])
    assert [tuple(r) for r in tx.vocabulary_drift(vocabularies).collect()] == [(2012, 2010, 2, 2, 1, pytest.approx(1 / 3))]


def test_trend_slopes(spark):
    rng = random.Random(10)
    series = {t: [(rng.randrange(1981, 2009), rng.randrange(1 << 40)) for _ in range(30)] for t in "abc"}
    series |= {"flat": [(1990, 5), (1995, 5)], "once": [(1990, 5), (1990, 9)]}
    rows = [(t, y, n) for t, points in series.items() for y, n in points]
    got = {r.term: r for r in trends.trend_slopes(spark.createDataFrame(rows, "term string, year int, match_count long")).collect()}
    for t in "abc":
        assert got[t].slope == pytest.approx(np.polyfit(*np.array(series[t], dtype=float).T, 1)[0], rel=1e-9)
    assert (got["flat"].slope, got["once"].slope, got["once"].trend_rank) == (0.0, None, 5)
    assert [r.term for r in sorted(got.values(), key=lambda r: r.trend_rank)][:4] == sorted([*"abc", "flat"], key=lambda t: -got[t].slope)
