"""Counts kept through edits equal a fresh count of the edited text."""

from __future__ import annotations

import random

from chortle.llm import token_counts as tc

# Made-up pieces that move pre-token borders when they meet.
PIECES = [" ", "  ", "\n", "a", "word", " word", "'s", "'", "12", " 3", "!?", "é", " ", " the", "日本", "x y z ", "\t ", "\U0001f600"]


def test_edits_keep_the_count():
    encoder = tc.encoding(tc.token_ranks())
    rng = random.Random(4)
    text = lambda n: "".join(rng.choice(PIECES) for _ in range(rng.randrange(n)))
    for _ in range(300):
        tree = tc.TokenTree(start := text(80), encoder, leaf_chars=rng.choice([1, 4, 16]))
        now = start
        for _ in range(12):
            at, length, new = rng.randrange(len(now) + 3), rng.randrange(12), text(rng.choice([2, 6, 60]))
            tree.edit(at, length, new)
            at = min(at, len(now))
            now = now[:at] + new + now[at + length:]
            assert tree.text == now and tree.n_tokens == len(encoder.encode_ordinary(now))


def test_only_touched_regions_are_encoded():
    tree = tc.TokenTree("some words here " * 20_000, tc.encoding(tc.token_ranks()))
    before = tree.encoded_chars
    tree.edit(150_000, 4, "others")
    assert tree.encoded_chars - before < 4 * tc.LEAF_CHARS


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, "one two", "x"), (1, "one two", "x"), (2, None, "x"), (None, "a", "x"), (3, "", "x")],
                                 "doc_id long, text string, start string")
    edits = spark.createDataFrame([(1, 1, 0, 3, "three four"), (1, 2, None, None, None), (2, 1, 99, 5, "new"), (None, 1, 0, 1, "z"), (8, 1, 0, 1, "z")],
                                  "doc_id long, step int, start int, length int, replacement string")
    got = tc.edited_token_counts(docs, edits, tc.token_ranks()).collect()
    assert sorted((r["doc_id"] or 0, r["n_tokens_before"], r["n_tokens"], r["n_chars"]) for r in got) == [
        (0, 1, 1, 1), (1, 2, 3, 14), (1, 2, 3, 14), (2, 0, 1, 3), (3, 0, 0, 0)]
    assert tc.edited_token_counts(docs.limit(0), edits, tc.token_ranks()).count() == 0
