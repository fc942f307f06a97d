"""The factorisation machine equals its plain definition and learns from labels."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from chortle.llm import quality_model as qm
from chortle.sources.tables import read_table


def test_linear_time_sum_equals_all_pairs():
    rng = np.random.default_rng(3)
    model = qm.Model(0.3, rng.normal(size=qm.n_inputs(1)).astype(np.float32),
                     rng.normal(size=(qm.n_inputs(1), qm.RANK)).astype(np.float32) / 4)
    texts = pa.array(["a b c a", None, "", "é #x 12\nA", "w " * 400])
    for first, last, x in qm.text_inputs(texts, [np.array([4, np.nan, 0, 7, 800.0])]):
        got = qm.score_rows(model, x)
        for r in range(last - first):
            at, value = x.at[x.bounds[r]: x.bounds[r + 1]], x.value[x.bounds[r]: x.bounds[r + 1]].astype(np.float64)
            assert len(set(at.tolist())) == len(at)
            total = model.bias + model.weights[at] @ value
            total += sum(value[i] * value[j] * float(model.factors[at[i]] @ model.factors[at[j]])
                         for i in range(len(at)) for j in range(i))
            assert abs(got[r] - 1 / (1 + np.exp(-np.clip(total, -30, 30)))) < 1e-3


def test_held_out_accuracy(spark, data_root):
    report = qm.quality_report(spark, str(data_root / "sf0.01"))
    labels = read_table(spark, str(data_root / "sf0.01"), "labels")
    rows = report.where("held_out").join(labels, "doc_id").select("predicted", "quality").collect()
    assert len(rows) > 50 and sum(r[0] == r[1] for r in rows) / len(rows) > 0.93


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, "good text", None, "x", 7, "o"), (None, None, 3, "y", 7, "o"), (1, "good text", None, "x", 7, "o")],
                                 "doc_id long, text string, n_chars long, quality_score string, label int, of string")
    labels = spark.createDataFrame([(1, 1), (None, 0), (9, 5)], "doc_id long, label int")
    scored = qm.score(docs, qm.train(docs, labels)).collect()
    assert len(scored) == 3 and all(0 <= r["quality_score"] <= 1 for r in scored)
    unlabelled = qm.score(docs, qm.train(docs, labels.limit(0)))
    assert [r["quality_score"] for r in unlabelled.collect()] == [0.5] * 3
    assert qm.score(docs.limit(0), qm.train(docs.limit(0), labels)).count() == 0
