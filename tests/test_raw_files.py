"""Jobs fed from raw text files, and user tables refreshed where they lie."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from chortle.plans import word_trends
from chortle.sources import ngram_lines
from chortle.sources.sinks import replace_table

# Profiles and reviews made up for these tests.
USER = {"user_id": "u1", "name": "Ann", "friends": ["u2"], "fans": 3, "compliments": {"funny": 2}}
REVIEW = {"review_id": "r1", "text": "a b", "votes": {"funny": 4, "cool": 0, "useful": 1}, "date": "2015-02-03"}


def test_word_trends_from_shard_files(spark, tmp_path):
    rows = [(1990, 1, 30), (1991, 2, 20), (1992, 3, 10)]
    (tmp_path / "1gram-2012-q").write_text("".join(f"quay\t{y}\t{a}\t1\n" for y, a, _ in rows))
    (tmp_path / "1gram-2012-R.txt").write_text("".join(f"rye {y} {b} 1\n" for y, _, b in rows))
    (tmp_path / "1gram-2012-b").write_text("bay 1990 5 1\n")
    lines = ngram_lines.read_shard_files(spark, [str(p) for p in sorted(tmp_path.iterdir())])
    assert {r.shard for r in lines.collect()} == {"q", "r", "b"}
    report = word_trends.word_trend_job(lines, str(tmp_path / "out")).collect()
    assert report and all("quay" in str(r) and "rye" in str(r) and "bay" not in str(r) for r in report)


def test_failed_write_keeps_the_old_table(spark, tmp_path):
    path = str(tmp_path / "numbers")
    replace_table(spark.range(3), path)
    with pytest.raises(Exception, match="made to fail"):
        replace_table(spark.read.parquet(path).select(F.raise_error(F.lit("made to fail")).cast("long").alias("id")), path)
    assert spark.read.parquet(path).count() == 3
