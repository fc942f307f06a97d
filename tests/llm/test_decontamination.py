"""Benchmark passages found by suffix arrays agree with a search of every window."""

from __future__ import annotations

import hashlib
import random
import re

from chortle.llm import decontamination as dec


def words(text):
    return re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())


def expected(text, items, window=13):
    own = words(text)
    hit, ids = set(), set()
    for item_id, item in items:
        test = words(item)
        n = min(window, len(test))
        for i in range(len(test) - n + 1) if n else []:
            for p in range(len(own) - n + 1):
                if own[p: p + n] == test[i: i + n]:
                    hit |= set(range(p, p + n))
                    ids.add(str(item_id))
    return len(own), len(hit), len(ids), hashlib.sha256(",".join(sorted(ids)).encode()).hexdigest(), \
        bool(hit) and 20 * len(hit) >= len(own)


def made_up_rows():
    rng = random.Random(5)
    vocabulary = ["ab", "Cé", "x1", "the", "of", "zz"]
    text = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(k, text(n)) for k, n in enumerate([40, 13, 12, 5, 1, 14, 0, 30])] + [(8, None), (9, "QQ"), (10, text(40))]
    docs = [text(rng.choice([0, 3, 20, 200])) for _ in range(60)]
    docs += [f"{text(50)}, {(items[0][1]).upper()}! {text(9)}", items[1][1], items[3][1] + " " + text(400), None, "", " ?", "qq",
             items[7][1], items[7][1] + " " + items[7][1]]
    return [(k, d) for k, d in enumerate(docs)], items


def test_matches_every_window_search(spark, monkeypatch):
    docs, items = made_up_rows()
    documents = spark.createDataFrame(docs, "doc_id long, text string").withColumnRenamed("text", "body")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    want = {d: expected(t, items) for d, t in docs}
    for chars in (dec.BLOCK_CHARS, 200):  # one block of items, then several
        monkeypatch.setattr(dec, "BLOCK_CHARS", chars)
        got = dec.benchmark_matches(documents, benchmark, text_column="body").collect()
        assert len(got) == len(docs)
        for r in got:
            ids = sorted({m["item_id"] for m in r["matches"]})
            assert (r["n_words"], r["n_hit"], len(ids), hashlib.sha256(",".join(ids).encode()).hexdigest(),
                    r["contaminated"]) == want[r["doc_id"]], r


def test_longest_match_and_its_place(spark):
    item = " ".join(f"w{k}" for k in range(30))
    docs = spark.createDataFrame([(1, "start here w3 " + " ".join(f"w{k}" for k in range(4, 25)) + " end")], "doc_id long, text string")
    row = dec.benchmark_matches(docs, spark.createDataFrame([("a", item)], "item_id string, text string")).first()
    assert [tuple(m) for m in row["matches"]] == [("a", 2, 22)]


def test_repeated_rows_empty_tables_and_extra_columns(spark):
    item = " ".join(f"w{k}" for k in range(20))
    docs = spark.createDataFrame([(1, item, "x"), (1, item, "x"), (None, "clean text", "y")], "doc_id long, text string, matches string")
    items = spark.createDataFrame([(1, item), (1, item)], "item_id long, text string")
    assert sorted(r["n_hit"] for r in dec.benchmark_matches(docs, items).collect()) == [0, 20, 20]
    kept = dec.without_contaminated(docs, items)
    assert [tuple(r) for r in kept.collect()] == [(None, "clean text", "y")]
    assert dec.benchmark_matches(docs, items.limit(0)).where("n_hit > 0").count() == 0
    assert dec.benchmark_matches(docs.limit(0), items).count() == 0
