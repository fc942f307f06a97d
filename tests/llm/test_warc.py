"""Archives survive a round trip, and merged histories equal a full sort."""

from __future__ import annotations

import base64
import hashlib
import random

from chortle.llm import warc


def test_loser_tree_merges_like_a_sort():
    rng = random.Random(6)
    for k in range(9):
        runs = [sorted(rng.choice("abcdef") * rng.randrange(3) for _ in range(rng.randrange(7))) for _ in range(k)]
        assert list(warc.merge_runs(runs)) == sorted(x for r in runs for x in r)


def test_round_trip(spark, scratch, monkeypatch):
    monkeypatch.setattr(warc, "CAPTURES_PER_RANGE", 40)
    monkeypatch.setattr(warc, "FILE_BYTES", 20_000)
    rng = random.Random(7)
    # Made-up pages, some with text that looks like a record border.
    bodies = [None, "", "a", "é\r\n\r\nWARC/1.0\r\nWARC-Type: response\r\n\r\n", "x" * 5000, *(f"page {k}" for k in range(40))]
    rows = [(k, rng.choice(["http://b.example.com/x", "http://A.example.com:80/?q=1", "not a url\r\n", None, "http://[bad"]), rng.choice(bodies), "z")
            for k in range(300)]
    pages = spark.createDataFrame(rows + [(None, None, "no id", "z"), (7, rows[7][1], rows[7][2], "z")], "page_id long, url string, html string, size string")
    warc.write_archives(pages, f"{scratch}/archives")
    index = warc.capture_index(spark, f"{scratch}/archives").orderBy("range", "place").collect()
    assert len({r["range"] for r in index}) > 3 and len({r["file"] for r in index}) > 1
    order = [(r["url_key"], r["captured"], -1 if r["page_id"] is None else r["page_id"]) for r in index]
    assert order == sorted(order) and len(index) == 302
    first = {}
    for k, _, html, _ in rows:
        first.setdefault(html or "", k)
    by_id = {r["page_id"]: r for r in index}
    for k, _, html, _ in rows:
        payload, r = (html or "").encode(), by_id[k]
        response = first[html or ""]
        assert r["payload_bytes"] == len(payload)
        assert r["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (r["record_type"], r["refers_to"]) == (("response", None) if response == k else ("revisit", response))
    assert by_id[None]["record_type"] == "response"


def test_empty_table(spark, scratch):
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/none")
    assert warc.capture_index(spark, f"{scratch}/none").count() == 0
