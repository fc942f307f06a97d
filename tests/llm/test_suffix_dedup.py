"""Removed bytes equal a search of every window, in prose, periodic text and copies."""

from __future__ import annotations

import random

import numpy as np
import pytest

from chortle.llm import suffix_dedup as sd


def expected(docs, n):
    """Remaining bytes and number of removed runs, by a dictionary of all windows."""
    seen, out = {}, {}
    for d, text in sorted(docs):
        raw = (text or "").encode()
        gone = np.zeros(len(raw) + 1, bool)
        for i in range(len(raw) - n + 1):
            if raw[i: i + n] in seen:
                gone[i: i + n] = True
            seen.setdefault(raw[i: i + n], (d, i))
        out[d] = (len(raw), int(gone.sum()), int((gone[1:] & ~gone[:-1]).sum() + gone[0]), bytes(b for b, g in zip(raw, gone) if not g))
    return out


def test_merged_transforms_group_equal_strings():
    rng = random.Random(9)
    strings = [bytes(rng.choice(b"ab") for _ in range(rng.randrange(8, 40))) for _ in range(12)]
    shards = [sd.Transform(strings[:5], 8), sd.Transform(strings[5:6], 8), sd.Transform(strings[6:], 8)]
    places, interval = sd.merge_transforms(shards, 6)
    loops = []
    for shard, own in zip(shards, (strings[:5], strings[5:6], strings[6:])):
        starts = [s + b"\0" for s in own]
        text = [(s * 9)[i: i + 6] for s in starts for i in range(len(s))]
        loops += [text[k] for k in shard.order]
    merged = [loops[p] for p in places]
    assert merged == sorted(loops)
    assert all((a == b) == (x == y) for a, b, x, y in zip(merged, merged[1:], interval, interval[1:]))


@pytest.mark.parametrize("shard_bytes", [sd.SHARD_BYTES, 300])
def test_equals_window_search(spark, monkeypatch, shard_bytes):
    monkeypatch.setattr(sd, "SHARD_BYTES", shard_bytes)
    rng = random.Random(10)
    prose = lambda n: "".join(rng.choice(["the ", "é", "of\n", "xyz ", "q", "lorem "]) for _ in range(n))
    shared = [prose(60) for _ in range(4)]
    docs = [(k, prose(rng.randrange(80)) + rng.choice(shared)[: rng.randrange(300)] + prose(rng.randrange(50))) for k in range(80)]
    docs[3] = (3, prose(200))
    docs += [(100, docs[3][1]), (101, "ab" * 2000), (102, "x" + "ab" * 90), (103, None), (104, ""), (-5, shared[0] + shared[0]), (105, "z" * 99)]
    frame = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, spans string").repartition(5)
    want = expected(docs, 100)
    got = sd.remove_repeats(frame).collect()
    assert len(got) == len(docs)
    for r in got:
        assert (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) == want[r["doc_id"]], r["doc_id"]
    if shard_bytes == 300:
        assert sd.remove_repeats(frame.limit(0)).count() == 0
        twins = sd.remove_repeats(frame.where("doc_id IN (3, 100)").union(frame.where("doc_id = 3"))).collect()
        assert sorted((r["doc_id"], r["n_removed"] > 0) for r in twins) == [(3, False), (3, False), (100, True)]


def test_rows_that_share_an_id_but_not_their_text(spark):
    rng = random.Random(12)
    word = lambda n: "".join(rng.choice("abcdefghij ") for _ in range(n))
    head, tail = word(400), word(300)
    docs = [(1, head + word(50)), (1, head + word(50)), (2, "x" + tail), (3, word(20) + tail + word(20)), (None, head)]
    got = sd.remove_repeats(spark.createDataFrame(docs, "doc_id long, text string").repartition(4)).collect()
    assert sorted((r["doc_id"] or 0, r["n_removed"]) for r in got) == [(0, 0), (1, 0), (1, 0), (2, 0), (3, 300)]
