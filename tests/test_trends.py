"""Word-trend operators on small hand-made series, with a NumPy brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from chortle.functions.keys import short_decimal, single_quoted
from chortle.operators import reports
from chortle.operators import trends as ops
from chortle.sources import ngram_lines as lines_src

SERIES = {
    "dbl": {1981: 2, 1982: 4, 1983: 6, 1984: 8},
    "down": {1981: 9, 1982: 6, 1983: 3},
    "flat": {1981: 5, 1982: 5, 1983: 5},
    "mix": {1981: 1, 1982: 3, 1983: 2, 1984: 5},
    "two": {1981: 1, 1982: 9},
    "up": {1980: 999, 1981: 1, 1982: 2, 1983: 3, 1984: 4},
    "far": {2000: 7},
}


@pytest.fixture
def ngrams(spark):
    rows = [(t, y, c) for t, ys in SERIES.items() for y, c in ys.items()]
    return spark.createDataFrame(rows, "term string, year int, match_count bigint")


def test_totals_and_ranked_terms(ngrams):
    totals = {r.term: r.total for r in ops.term_totals(ngrams).collect()}
    assert totals == {"dbl": 20, "down": 18, "flat": 15, "mix": 11, "two": 10, "up": 10, "far": 7}
    top = [r.term for r in ops.top_terms(ops.term_totals(ngrams), 5).orderBy("rank").collect()]
    assert top == ["dbl", "down", "flat", "mix", "two"]
    rare = [r.term for r in ops.rarest_terms(ops.term_totals(ngrams), 2).orderBy("rank").collect()]
    assert rare == ["far", "two"]


def test_pair_correlations_cases(spark, ngrams):
    terms = ops.term_totals(ngrams)
    corr = {(r.term_a, r.term_b): (r.r, r.n_overlap) for r in ops.pair_correlations(ngrams, terms).collect()}
    assert len(corr) == 21
    assert sum(1 for r, _ in corr.values() if r != 0) == 6
    assert corr[("up", "dbl")] == (1.0, 4)
    assert corr[("mix", "dbl")] == (0.831522, 4)
    assert corr[("up", "mix")] == (0.831522, 4)
    assert corr[("mix", "down")] == (-0.5, 3)
    assert corr[("down", "dbl")] == (-1.0, 3)
    assert corr[("up", "down")] == (-1.0, 3)
    assert corr[("up", "flat")] == (0.0, 3)
    assert corr[("up", "two")] == (0.0, 2)
    assert corr[("up", "far")] == (0.0, 0)
    both = ops.both_directions(ops.pair_correlations(ngrams, terms))
    assert both.count() == 42
    assert ops.distinct_pairs(both).count() == 21
    high = [(r.term_a, r.term_b) for r in ops.highest_correlations(ops.pair_correlations(ngrams, terms)).orderBy("rank").collect()]
    assert high[:3] == [("up", "dbl"), ("mix", "dbl"), ("up", "mix")]
    low = [(r.term_a, r.term_b) for r in ops.lowest_correlations(ops.pair_correlations(ngrams, terms)).orderBy("rank").collect()]
    assert low[:2] == [("down", "dbl"), ("up", "down")]


def test_repeated_years_multiply(spark):
    rows = [("a", 1981, 1), ("a", 1981, 3), ("a", 1982, 5), ("b", 1981, 2), ("b", 1982, 8)]
    df = spark.createDataFrame(rows, "term string, year int, match_count bigint")
    r = ops.pair_correlations(df, ops.term_totals(df)).collect()
    assert [(x.term_a, x.term_b, x.r, x.n_overlap) for x in r] == [("b", "a", 0.866025, 3)]


def _brute(rows, terms):
    by = {}
    for t, y, c in rows:
        by.setdefault(t, []).append((y, c))
    out = {}
    for a in terms:
        for b in terms:
            if not a > b:
                continue
            pts = [(x, y) for (ya, x) in by.get(a, []) for (yb, y) in by.get(b, []) if ya == yb]
            n = len(pts)
            if n < 3:
                r = 0.0
            else:
                xs = np.array([p[0] for p in pts], dtype=float)
                ys = np.array([p[1] for p in pts], dtype=float)
                r = 0.0 if xs.min() == xs.max() or ys.min() == ys.max() else round(float(np.corrcoef(xs, ys)[0, 1]), 6)
            out[(a, b)] = (r + 0.0, n)
    return out


def test_correlations_match_numpy_with_repeats(spark):
    rng = random.Random(7)
    terms = [f"t{i}" for i in range(12)] + ["Écu_NOUN", "a|b"]
    rows = []
    for t in terms:
        for y in rng.sample(range(1981, 2009), rng.randint(0, 12)):
            rows.append((t, y, rng.choice([0, 1, 5, 2**33, rng.randint(1, 10**6)])))
            if rng.random() < 0.2:
                rows.append(rows[-1])
    df = spark.createDataFrame(rows, "term string, year int, match_count bigint").repartition(5)
    got = {(r.term_a, r.term_b): (r.r, r.n_overlap) for r in ops.pair_correlations(df, ops.term_totals(df)).collect()}
    want = _brute(rows, {t for t, _, _ in rows})
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][1] == want[k][1], k
        assert got[k][0] == pytest.approx(want[k][0], abs=1.5e-6), k
    assert all(-1.0 <= v[0] <= 1.0 for v in got.values())


def test_term_series_sorted_with_repeats(spark):
    rows = [("a", 1990, 3), ("a", 1985, 9), ("a", 1985, 1), ("a", 1970, 4)]
    df = spark.createDataFrame(rows, "term string, year int, match_count bigint")
    (r,) = ops.term_series(df).collect()
    assert [(p.year, p.match_count) for p in r.series] == [(1985, 1), (1985, 9), (1990, 3)]


@pytest.mark.parametrize(
    "line, expected",
    [
        ("pear  1990  7 2", ("pear", 1990, 7, None)),
        ("\tÉcu_NOUN\t2001\t4000000000\t3\t1", ("Écu_NOUN", 2001, 4000000000, None)),
        ("pear 1990 7", ("pear", 1990, 7, None)),
        ("pear 1990", (None, None, None, "too_few_fields")),
        ("pear x 7", (None, None, None, "bad_year")),
        ("pear 19x5 7", (None, None, None, "bad_year")),
        ("pear 1990 1.5", (None, None, None, "bad_count")),
        ("pear 99999999999 1", (None, None, None, "bad_year")),
        ("", (None, None, None, "too_few_fields")),
        ("   \t ", (None, None, None, "too_few_fields")),
        ("pear +1990 -7", ("pear", 1990, -7, None)),
    ],
)
def test_parse_lines(spark, line, expected):
    df = spark.createDataFrame([("p", line)], "shard string, line string")
    r = lines_src.classify_lines(df).collect()[0]
    got = (r.term, r.year, r.match_count, r.reason) if r.reason is None else (None, None, None, r.reason)
    assert got == expected


def test_report_formatting(spark):
    df = spark.createDataFrame(
        [("up|dbl", 1.0, 4), ("it's\\x", -0.5, 3), ("z", 1e-06, 3), ("n", -0.0, 0), ("m", 0.831522, 4)],
        "pair_key string, r double, n_overlap bigint",
    )
    full = [r[0] for r in df.select(reports.full_line()).collect()]
    assert full == ["('up|dbl', 1.0, 4)", "('it\\'s\\\\x', -0.5, 3)", "('z', 0.000001, 3)", "('n', 0.0, 0)",
                    "('m', 0.831522, 4)"]
    assert df.select(reports.ranked_line()).first()[0] == "(1.0, ('up|dbl', 4))"
    assert df.select(short_decimal("r")).first()[0] == "1.0"
    assert df.select(single_quoted(F.lit("a'b"))).first()[0] == "'a\\'b'"


def test_ordered_rank_matches_global_order(spark):
    rows = [Row(term_a=a, term_b=b) for a in "dcba" for b in "xyz"]
    df = spark.createDataFrame(rows).repartition(3)
    got = sorted((r.rank, r.term_a, r.term_b) for r in ops.ordered_rank(df, "term_a", "term_b").collect())
    want = [(i + 1, a, b) for i, (a, b) in enumerate(sorted((r.term_a, r.term_b) for r in rows))]
    assert got == want
