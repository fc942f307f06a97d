"""Rule figures equal a plain Python count, and common lines follow their host."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from chortle.llm import line_rules


def figures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = Counter(tuple(words[i: i + 3]) for i in range(len(words) - 2))
    covered = {i + k for i in range(len(words) - 2) if runs[tuple(words[i: i + 3])] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered), failed)


def test_figures(spark):
    rng = random.Random(8)
    word = lambda: rng.choice(["a", "bé", "#c", "<d>", "日", "e f", "g|"]) + str(rng.randrange(9))
    texts = [None, "", " \n\t", "a b c a b c", "a a a a"]
    texts += ["".join(word() + rng.choice([" ", "  ", "\n", "\r\n", "\x0b"]) for _ in range(rng.choice([2, 60, 300]))) for _ in range(60)]
    docs = spark.createDataFrame([(k, t, "h") for k, t in enumerate(texts)], "doc_id long, text string, source string")
    for r in line_rules.judge_documents(docs).collect():
        assert tuple(r)[1:7] == figures(texts[r["doc_id"]]), texts[r["doc_id"]]


def test_common_lines(spark):
    own = lambda k: " ".join(f"w{k}x{i}" for i in range(60))
    menu = " ".join(f"menu{i}" for i in range(70))
    rows = [(k, f"{own(k)}\n{own(k + 100)}\n{menu}", "a", "x") for k in range(4)] + [(9, f"{own(9)}\n{menu.upper()}", "a", "x")]
    rows += [(20, f"{own(20)}\n{menu}", "b", "x"), (21, f"{own(21)}\n{menu}", None, "x"), (None, None, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, host string")
    got = {r["doc_id"]: (r["kept"], r["n_common_words"]) for r in line_rules.judge_documents(docs, most_documents=4).collect()}
    assert got == {**{k: (True, 70) for k in range(4)}, 9: (False, 70), 20: (True, 0), 21: (True, 0), None: (False, 0)}
    clashing = docs.withColumn("of", F.lit(1)).withColumn("Common_Lines", F.lit("x"))
    cleaned = {r["doc_id"]: r["text"] for r in line_rules.clean_documents(clashing, most_documents=4).collect()}
    assert cleaned[0] == f"{own(0)}\n{own(100)}" and cleaned[20] == rows[5][1] and set(cleaned) == {0, 1, 2, 3, 20, 21}
    assert line_rules.judge_documents(docs.limit(0)).count() == 0
