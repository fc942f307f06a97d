"""Near-duplicate components equal a comparison of all pairs, hub-shaped groups included."""

from __future__ import annotations

import random
import re

from chortle.llm.near_duplicates import _apart, close_gaps, near_duplicate_components


def components(rows, width, percent):
    sets = {}
    for d, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[d] = {tuple(words[i: i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()
    root = {d: d for d in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]):
                root[max(find(a), find(b))] = min(find(a), find(b))
    return {d: (len(s), find(d)) for d, s in sets.items()}


def test_equals_all_pairs(spark):
    rng = random.Random(12)
    base = [f"w{rng.randrange(500)}" for _ in range(120)]
    rows = [(500, " ".join(base))]
    for k in range(120):  # each edit is its own, so copies may be near the first text only
        words = list(base)
        for _ in range(rng.randrange(9)):
            words[rng.randrange(len(words))] = f"x{k}-{rng.randrange(10**6)}"
        rows.append((1000 + k, " ".join(words)))
    rows += [(k, " ".join(f"w{rng.randrange(40)}" for _ in range(rng.randrange(6)))) for k in range(80)]
    rows += [(200, None), (201, ""), (202, " \n"), (203, "One"), (204, "one")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, component_id string")
    for width in (2, 5):
        got = near_duplicate_components(docs, width=width).collect()
        assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == components(rows, width, 80)
        assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in got)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (None, "a b c")], "doc_id long, text string")
    got = near_duplicate_components(docs).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0, r["kept"]) for r in got) == [(0, 0, True), (1, 1, True), (1, 1, True)]
    assert near_duplicate_components(docs.limit(0)).count() == 0


def test_short_pages_among_longer_ones_with_their_passage(spark):
    rng = random.Random(13)
    words = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    passage = words(60)
    rows = [(k, f"{passage} {words(3 if k in (700, 1400) else 25)}") for k in range(3000)]
    got = near_duplicate_components(spark.createDataFrame(rows, "doc_id long, text string"), width=2).where("NOT kept").collect()
    assert [(r["doc_id"], r["component_id"]) for r in got] == [(1400, 700)]


def test_different_texts_with_one_id(spark):
    one, two = (" ".join(f"{c}{k}" for k in range(60)) for c in "xy")
    rows = [(1, one), (2, two), (5, one + " end"), (5, two + " end")]
    got = near_duplicate_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["component_id"], r["kept"]) for r in got) == [(1, 1, True), (2, 2, True), (5, 1, False), (5, 2, False)]


def test_pairs_within_a_component_are_not_compared_again(spark):
    pairs = spark.createDataFrame([(1, 2), (2, 5), (5, 6), (7, 8)], "a long, b long")
    roots = spark.createDataFrame([(2, 1), (6, 5)], "id long, component long")
    got = {(r["a"], r["b"], r["low"], r["high"]) for r in _apart(pairs, roots).collect()}
    assert got == {(2, 5, 1, 5), (7, 8, 7, 8)}


def test_texts_that_share_one_rare_passage_are_not_paired(spark):
    rng = random.Random(14)
    words = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    near = words(60)
    rows = [(k, f"{words(30)} one rare pair {words(30)}") for k in range(200)] + [(200, near), (201, near + " end")]
    roots = spark.createDataFrame([], "id long, component long")
    got = close_gaps(spark.createDataFrame(rows, "node long, text string"), roots, 2, 80).collect()
    assert [(r["a"], r["b"]) for r in got] == [(200, 201)]
