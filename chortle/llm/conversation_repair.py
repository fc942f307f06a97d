"""Repair of damaged conversations by the cheapest edits, solved on a shared grammar.

A conversation should read: an optional system turn, then user and assistant in
turn, the assistant last.  Each row is reduced to a symbol of its role and its
fault.  Sequences of such symbols repeat all over a corpus, so a Re-Pair grammar
is built over all conversations of a batch: frequent neighbours become rules, and
neighbours of those become rules again.

Every symbol and every rule has one transfer matrix: from each state of the turn
order to each other, the least cost of the edits and the edits themselves as a
rope.  A rule's matrix is the min-plus product of its two parts, so what many
conversations share is worked out once, and a conversation is the product of the
few symbols that are left of it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLANK = " \t\n\v\f\r"
KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED_COST = 5
# States of the turn order: nothing yet, after system, after user, after assistant.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
NEXT = {"s": {START: AFTER_SYSTEM}, "u": {START: AFTER_USER, AFTER_SYSTEM: AFTER_USER, AFTER_ASSISTANT: AFTER_USER},
        "a": {AFTER_USER: AFTER_ASSISTANT}}
COMPLETE = (START, AFTER_ASSISTANT)
LEGAL_NEIGHBOURS = {"su", "ua", "au"}
# Symbols: a role's initial (x: any other), in capitals when the text breaks off, or d for a row that must go.
SYMBOLS = "suaxSUAXd"

# A rope is a string or a pair of ropes; a matrix maps (from, to) to (cost, rope).
LONGEST_LEAF = 64


def _joined(a, b):
    if isinstance(a, str) and isinstance(b, str) and len(a) + len(b) <= LONGEST_LEAF:
        return a + b
    return a if b == "" else b if a == "" else (a, b)


def _leaves(rope) -> Iterator[str]:
    todo = [rope]
    while todo:
        part = todo.pop()
        if isinstance(part, str):
            yield part
        else:
            todo += [part[1], part[0]]


def _precedes(a, b) -> bool:
    """Whether rope ``a`` comes before ``b`` in ASCII order.  Equally dear edits of the same rows never start one another."""
    if a is b:
        return False
    if isinstance(a, str) and isinstance(b, str):
        return a < b
    left, right = _leaves(a), _leaves(b)
    x = y = ""
    while True:
        x, y = x or next(left, ""), y or next(right, "")
        n = min(len(x), len(y))
        if n == 0 or x[:n] != y[:n]:
            return x < y
        x, y = x[n:], y[n:]


def _offer(matrix: dict, key: tuple[int, int], cost: int, rope) -> None:
    known = matrix.get(key)
    if known is None or cost < known[0] or cost == known[0] and _precedes(rope, known[1]):
        matrix[key] = cost, rope


def _product(a: dict, b: dict) -> dict:
    out: dict = {}
    for (i, j), (cost_a, rope_a) in a.items():
        for k in range(4):
            if (j, k) in b:
                cost_b, rope_b = b[j, k]
                known = out.get((i, k))
                if known is None or cost_a + cost_b <= known[0]:
                    _offer(out, (i, k), cost_a + cost_b, _joined(rope_a, rope_b))
    return out


def _insertions() -> dict:
    """Any number of inserted turns; going round a circle never pays."""
    step = {(i, j): (COSTS[INSERT], INSERT) for role in "ua" for i, j in NEXT[role].items()}
    none = {(i, i): (0, "") for i in range(4)}
    out = none
    for _ in range(3):
        longer = _product(out, step)
        out = dict(out)
        for key, (cost, rope) in longer.items():
            _offer(out, key, cost, rope)
    return out


INSERTIONS = _insertions()


def _row_matrix(symbol: str) -> dict:
    """Edits of one row, after any insertions before it."""
    out = {(i, i): (COSTS[DELETE], DELETE) for i in range(4)}
    if symbol != "d":
        extra = TRUNCATED_COST if symbol.isupper() else 0
        for i, j in NEXT.get(symbol.lower(), {}).items():
            _offer(out, (i, j), COSTS[KEEP] + extra, KEEP)
        for role in "ua":
            for i, j in NEXT[role].items():
                _offer(out, (i, j), COSTS[REROLE] + extra, REROLE)
    return _product(INSERTIONS, out)


ROW_MATRICES = [_row_matrix(s) for s in SYMBOLS]


def build_grammar(sequences: list[np.ndarray]) -> tuple[list[tuple[int, int]], list[np.ndarray]]:
    """(rules, sequences): Re-Pair over all ``sequences`` together.

    Rule k replaces a pair of symbols by the symbol ``len(SYMBOLS) + k``.  Each
    round replaces the most frequent pairs that have no symbol in common.
    """
    rules: list[tuple[int, int]] = []
    owner = np.repeat(np.arange(len(sequences)), [len(s) for s in sequences])
    text = np.concatenate([np.zeros(0, np.int64), *sequences]).astype(np.int64)
    while len(text) > 1:
        n_symbols = len(SYMBOLS) + len(rules)
        inside = owner[1:] == owner[:-1]
        pairs, counts = np.unique((text[:-1] * n_symbols + text[1:])[inside], return_counts=True)
        order = np.argsort(-counts, kind="stable")
        chosen, used = {}, set()
        for pair, count in zip(pairs[order].tolist(), counts[order].tolist()):
            a, b = divmod(pair, n_symbols)
            if count < 2:
                break
            if a not in used and b not in used:
                used |= {a, b}
                chosen[pair] = len(SYMBOLS) + len(rules)
                rules.append((a, b))
        if not chosen:
            break
        keys = np.array(sorted(chosen))
        new = np.array([chosen[k] for k in keys.tolist()])
        code = np.where(inside, text[:-1] * n_symbols + text[1:], -1)
        at = np.minimum(np.searchsorted(keys, code), len(keys) - 1)
        hit = keys[at] == code
        # In a run of one symbol, every other place starts a pair.
        start = hit & ~np.append(False, hit[:-1])
        since = np.arange(len(hit)) - np.maximum.accumulate(np.where(start, np.arange(len(hit)), 0))
        hit &= since % 2 == 0
        text[:-1][hit] = new[at[hit]]
        left = np.append(True, ~hit)
        text, owner = text[left], owner[left]
    bounds = np.searchsorted(owner, np.arange(len(sequences) + 1))
    return rules, [text[a:b] for a, b in zip(bounds[:-1], bounds[1:])]


def cheapest_edits(shapes: list[str]) -> list[tuple[int, str]]:
    """(cost, edits) for each string of ``SYMBOLS``: cheapest first, then least in ASCII order."""
    codes = np.zeros(256, dtype=np.int64)
    codes[np.frombuffer(SYMBOLS.encode(), np.uint8)] = np.arange(len(SYMBOLS))
    rules, rest = build_grammar([codes[np.frombuffer(s.encode(), np.uint8)] for s in shapes])
    matrices = list(ROW_MATRICES)
    for a, b in rules:
        matrices.append(_product(matrices[a], matrices[b]))
    out = []
    for sequence in rest:
        state = {(START, START): (0, "")}
        for symbol in sequence.tolist():
            state = _product(state, matrices[symbol])
        state = _product(state, INSERTIONS)
        best: dict = {}
        for end in COMPLETE:
            if (START, end) in state:
                _offer(best, (0, 0), *state[START, end])
        cost, rope = best[0, 0]
        out.append((cost, "".join(_leaves(rope))))
    return out


def _shape(rows: list[tuple]) -> tuple[str, int, int, int]:
    """(symbols, blank, duplicate, truncated) of a conversation's rows (turn, role, text)."""
    seen, symbols, counts = set(), [], [0, 0, 0]
    for _, role, text in rows:
        said = text.rstrip(BLANK)
        fault = 0 if not said else 1 if (role, text) in seen else 2 if said[-1] not in ".!?" else None
        seen.add((role, text))
        symbol = role[:1] if role[:1] in ("s", "u", "a") else "x"
        if fault is not None:
            counts[fault] += 1
            symbol = symbol.upper() if fault == 2 else "d"
        symbols.append(symbol)
    return "".join(symbols), *counts


def _repaired(rows: list[tuple], edits: str) -> list[dict]:
    """The messages that ``edits`` make of ``rows``."""
    out, state, at = [], START, iter(rows)
    for edit in edits:
        role, text = ("", "") if edit == INSERT else next(at)[1:]
        if edit == DELETE:
            continue
        if edit != KEEP:
            role = "assistant" if state == AFTER_USER else "user"
        state = NEXT[role[:1]][state]
        out.append({"role": role, "text": text})
    return out


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        talks = [[(r["turn"], r["role"] or "", r["text"] or "") for r in rows] for rows in batch.column(1).to_pylist()]
        shapes = [_shape(rows) for rows in talks]
        distinct = sorted({s[0] for s in shapes})
        solved = dict(zip(distinct, cheapest_edits(distinct)))
        out = []
        for rows, (shape, blank, duplicate, truncated) in zip(talks, shapes):
            turns = {t for t, *_ in rows if t is not None}
            gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
            initials = [role[:1] for _, role, _ in rows]
            illegal = sum(a + b not in LEGAL_NEIGHBOURS for a, b in zip(initials, initials[1:]))
            cost, edits = solved[shape]
            out.append((gaps, blank, duplicate, truncated, illegal, cost, edits, _repaired(rows, edits)))
        columns = list(zip(*out)) if out else [[]] * 8
        message = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *(pa.array(c, pa.int64()) for c in columns[:6]), pa.array(columns[6], pa.string()), pa.array(columns[7], message)],
            names=["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "messages"])


def repair_conversations(rows: DataFrame) -> DataFrame:
    """One row per conv_id of ``rows`` (conv_id, turn, role, text): its faults and its repair.

    Rows are taken by turn, null turns first and equal ones by role and text.
    ``gaps`` counts turn numbers that are missing between the first and the last.
    Each row has at most one fault: ``blank``, ``duplicate`` (role and text came
    before) or ``truncated`` (doesn't end in ``.``, ``!`` or ``?``).  ``illegal``
    counts neighbours whose roles don't follow one another.

    ``audit`` has the edits in order: K keeps a row, R gives it the role that is
    due, D deletes it and I inserts an empty turn.  They are the cheapest (0, 1, 2
    and 5; a truncated row that stays adds 5) that give an optional system turn
    and then user and assistant in turn, or nothing; blank and duplicate rows
    always go.  Among equally cheap ones the least in ASCII order is taken.
    ``messages`` holds the repaired conversation.

    Null texts and roles are empty, and an empty role is never kept.  A row with
    neither only announces its conversation, so one without messages comes out
    too, with zeros.  A conversation is handled in one piece, as its repair is
    one value; a null conv_id counts as an id.
    """
    message = F.when(F.col("role").isNotNull() | F.col("text").isNotNull(), F.struct(F.col("turn").cast("long").alias("turn"), "role", "text"))
    talks = rows.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list(message)).alias("rows"))
    return talks.mapInArrow(_repair, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
                                     "audit string, messages array<struct<role:string,text:string>>")


def repair_digests(repaired: DataFrame) -> DataFrame:
    """``repaired`` with a SHA-256 of its ``role:text`` lines in place of the messages."""
    lines = F.array_join(F.transform("messages", lambda m: F.concat(m["role"], F.lit(":"), m["text"])), "\n")
    return repaired.withColumn("repaired_sha256", F.sha2(lines, 256)).drop("messages")
