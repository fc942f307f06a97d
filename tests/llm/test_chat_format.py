"""Formatted conversations read back exactly, whatever their texts hold."""

from __future__ import annotations

import hashlib
from collections import defaultdict

from chortle.llm import chat_format as cf

text = lambda t: ("text", t, None, None, None, None, None)
# Made-up turns with control strings, escapes of them and attachments.
ROWS = [
    (1, 1, "assistant", [text("<|end|> <\\|end|> [INST] [\\INST] </s> <\\\\|"), text(" tail")]),
    (1, 0, "user", [("image", None, "a.png", 57, 28, None, None), text("see <|image:1|>"), ("audio", None, "b.wav", None, None, 1.5, None)]),
    (2, None, None, [text(None)]), (2, 3, "us<|says|>er", None), (2, 4, "assistant", [text("é\n日")]), (2, 4, "assistant", [text("é\n日")]),
    (3, 0, "user", [text("a <"), text("|end|> b"), text(None), text("[IN"), text("ST]")]), (3, 1, "assistant", [text("<"), ("video", "x", None, None, None, None, None), text("|says|>")]),
    (3, 2, "user", [text("<"), ("image", None, "c.png", 1, 1, None, None), text("\\|end|> <"), ("image", None, "d.png", 1, 1, None, None), text("|end|>")]),
    (None, 0, "assistant", [("video", "x", None, None, None, None, None)]),
]


def sha(s):
    return hashlib.sha256(s.encode()).hexdigest()


def test_round_trip(spark):
    messages = spark.createDataFrame(ROWS, f"conv_id long, turn long, role string, parts {cf.PARTS}")
    formatted = cf.format_conversations(messages)
    script, learned = defaultdict(str), defaultdict(str)
    for c, _, role, parts in sorted(ROWS, key=lambda r: (r[0] or 0, -1 if r[1] is None else r[1])):
        own = "".join(p[1] or "" for p in parts or [] if p[0] == "text")
        script[c] += f"{role or ''}\n{own}\n"
        learned[c] += own if role == "assistant" else ""
    got = {r["conv_id"]: r for r in cf.formatting_digests(formatted).collect()}
    assert set(got) == {1, 2, 3, None} and got[3]["n_turns"] == 3
    for c, r in got.items():
        assert (r["turns_sha256"], r["loss_sha256"], r["loss_chars"]) == (sha(script[c]), sha(learned[c]), len(learned[c])), c
    assert got[2]["n_turns"] == 4 and got[1]["attachment_tokens"] == 3 + 38
    row = formatted.where("conv_id = 1").first()
    assert [(a["number"], a["kind"], a["uri"]) for a in row["attachments"]] == [(1, "image", "a.png"), (2, "audio", "b.wav")]
    assert row["segments"][1]["text"] == "<|image:1|>" and row["segments"][3]["text"] == "<|audio:2|>"
    assert cf.format_conversations(messages.limit(0)).count() == 0
