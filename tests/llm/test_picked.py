"""Rows picked by key equal those of a semi join."""

from __future__ import annotations

from chortle.llm.picked import picked_rows


def test_equals_a_semi_join(spark):
    rows = [(k % 1000 - 500, k % 7, f"text {k}") for k in range(5000)] + [(None, 1, "no id"), (3, None, "no part")]
    table = spark.createDataFrame(rows, "id long, part int, text string")
    keys = table.where("id % 50 = 0 AND part < 3").select("part", "id").distinct()
    want = {r for r in rows if r[0] is not None and r[0] % 50 == 0 and r[1] is not None and r[1] < 3}
    got = picked_rows(table, keys)
    assert got.columns == table.columns and len(want) > 20
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert picked_rows(table, keys.limit(0)).count() == 0
