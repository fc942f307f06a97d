"""Repairs are the cheapest of all edits, and the grammar changes nothing about them."""

from __future__ import annotations

import heapq
import random
import re

import numpy as np

from chortle.llm import conversation_repair as cr


def search_all(shape):
    """(cost, edits) by best-first search over single edits."""
    todo = [(0, "", 0, "")]
    seen = set()
    while todo:
        cost, edits, at, roles = heapq.heappop(todo)
        if at == len(shape) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits
        if (at, roles[-2:], len(roles) > 0) in seen or not re.fullmatch("s?(ua)*u?", roles):
            continue
        seen.add((at, roles[-2:], len(roles) > 0))
        todo_next = [(cost + 5, edits + "I", at, roles + r) for r in "ua"]
        if at < len(shape):
            row = shape[at]
            extra = 5 if row.isupper() else 0
            todo_next.append((cost + 2, edits + "D", at + 1, roles))
            if row != "d":
                todo_next += [(cost + 1 + extra, edits + "R", at + 1, roles + r) for r in "ua"]
                todo_next.append((cost + extra, edits + "K", at + 1, roles + row.lower()))
        for item in todo_next:
            heapq.heappush(todo, item)


def test_cheapest_edits():
    rng = random.Random(6)
    shapes = ["", "s", "u", "ua", "sua", "uaua", "x", "dd", "UA", "aU"] + [
        "".join(rng.choice(rng.choice(["ua", cr.SYMBOLS])) for _ in range(rng.randrange(12))) for _ in range(600)]
    assert cr.cheapest_edits(shapes) == [search_all(s) for s in shapes]


def test_grammar_restores_the_sequences():
    rng = np.random.default_rng(7)
    sequences = [rng.integers(0, 3, rng.integers(0, 40)) for _ in range(50)] + [np.zeros(n, np.int64) for n in range(9)]
    rules, rest = cr.build_grammar(sequences)

    def expand(symbol):
        return [symbol] if symbol < len(cr.SYMBOLS) else [x for part in rules[symbol - len(cr.SYMBOLS)] for x in expand(part)]

    assert [[x for s in r.tolist() for x in expand(s)] for r in rest] == [s.tolist() for s in sequences]
    assert sum(map(len, rest)) < sum(map(len, sequences)) / 3


def test_long_conversations_share_their_rules():
    (cost, edits), = cr.cheapest_edits(["ua" * 50_000 + "u" + "ua" * 50_000])
    assert (cost, edits) == (2, "K" * 100_000 + "D" + "K" * 100_000)


def test_repair(spark):
    # Made-up turns, most of them faulty.
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."), (1, 2, "assistant", "Hello."), (1, 5, "user", "Bye."),
        (2, None, "user", " \t"), (2, 7, None, "What?"), (2, 8, "tool", "So."), (3, None, None, None), (None, 1, "user", "cut of"), (None, 2, "assistant", None),
        (4, 1, "user", "x" * 2_000_000 + "?"), (4, 2, "assistant", "é!\v"),
    ]
    table = spark.createDataFrame([(*r, "x", 5) for r in rows], "conv_id long, turn int, role string, text string, rows string, cost int")
    got = {r["conv_id"]: r for r in cr.repair_conversations(table).collect()}
    figures = lambda c: tuple(got[c][1:8])
    assert figures(1) == (2, 0, 1, 0, 1, 4, "KKKDD")
    assert [(m["role"], m["text"]) for m in got[1]["messages"]] == [("system", "Be brief."), ("user", "Hi!"), ("assistant", "Hello.")]
    assert figures(2) == (0, 1, 0, 0, 2, 4, "DRR")
    assert [(m["role"], m["text"]) for m in got[2]["messages"]] == [("user", "What?"), ("assistant", "So.")]
    assert figures(3) == (0, 0, 0, 0, 0, 0, "") and got[3]["messages"] == []
    assert figures(None) == (0, 1, 0, 1, 0, 4, "DD")
    assert figures(4) == (0, 0, 0, 0, 0, 0, "KK")
    assert cr.repair_digests(cr.repair_conversations(table.limit(0))).count() == 0
