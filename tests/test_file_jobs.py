"""Jobs from raw files to written files, and the texts they leave behind."""

from __future__ import annotations

import csv
import json
from pathlib import Path

import pytest

from chortle.operators.reports import correlation_report_lines
from chortle.plans import classifier, user_tables, word_trends
from chortle.sources import ngram_lines
from chortle.sources.tables import read_table
from tests.plain_bayes import PlainModel


def text_of(folder: Path) -> list[str]:
    """Lines of a text folder, part files in order of their names."""
    return [line for part in sorted(folder.glob("part-*")) for line in part.read_text().splitlines()]


# Review and user records below are made up for these tests.
def review(rid, text, funny, **more):
    return {"review_id": rid, "text": text, "votes": {"funny": funny, "cool": 0, "useful": None}, **more}


def test_trend_reports_from_files(spark, tmp_path):
    shards = tmp_path / "shards"
    shards.mkdir()
    quay = [(1990, 1), (1991, 2), (1992, 3), (1990, 1)]
    (shards / "one-1gram-q").write_bytes("".join(f"quay\t{y}\t{n}\t1\n" for y, n in quay[:2]).encode())
    (shards / "two-1gram-q").write_bytes("\r".join(f"quay\t{y}\t{n}\t1" for y, n in quay[2:]).encode())
    (shards / "1gram-r.txt").write_bytes(b"rye 1990 9 1\r\nrye 1991 6\r\nrye 1992 1 1\nrye\n")
    (shards / "1gram-b").write_text("bay 1990 5 1\nbay 1991 6 1\nbay 1992 7 1\n")
    (shards / "1gram-qr").write_text("other 1990 5 1\n")
    lines = word_trends.trend_reports_from_files(spark, str(shards), str(tmp_path / "out")).collect()
    assert {r.report for r in lines} == {"full", "ascending", "descending"}
    for name in ("full", "ascending", "descending"):
        want = [r.line for r in sorted(lines, key=lambda r: r.rank) if r.report == name]
        assert text_of(tmp_path / "out" / name) == want and len(want) == 2
        assert all("'rye|quay'" in line and ", 4)" in line for line in want)
    rejects = spark.read.parquet(str(tmp_path / "out" / "parsed")).where("status = 'rejected'").collect()
    assert [(r.shard, r.line, r.reason) for r in rejects] == [("r", "rye", "too_few_fields")]


def test_missing_shards_are_no_error(spark, tmp_path):
    (tmp_path / "1gram-b").write_text("bay 1990 5 1\n")
    assert ngram_lines.read_shard_folder(spark, str(tmp_path), ["q", "r"]).count() == 0


def test_written_correlation_reports(spark, data_root, tmp_path):
    lines = read_table(spark, str(data_root / "sf0.001"), "ngram_lines")
    stored = word_trends.word_trend_job(lines, str(tmp_path))
    want = correlation_report_lines(stored).collect()
    for name in ("full", "ascending", "descending"):
        assert text_of(tmp_path / name) == [r.line for r in sorted(want, key=lambda r: r.rank) if r.report == name]


def test_friend_export_from_files(spark, tmp_path):
    users = [
        {"user_id": 'a"b', "friends": ["é", "u2"], "fans": 3, "compliments": {"funny": 2}},
        {"user_id": "u2", "friends": [], "fans": 0, "compliments": None},
        {"user_id": "u2", "friends": ["x"], "fans": 1, "compliments": {"cool": 4}},
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "1").write_bytes((json.dumps(users[0]) + "\r" + json.dumps(users[1]) + "\r\n").encode())
    (tmp_path / "in" / "2").write_text(json.dumps(users[2], ensure_ascii=False) + "\n{\n" + json.dumps({"user_id": "u"}) + "\n")
    got = user_tables.export_from_files(spark, str(tmp_path / "in"), str(tmp_path / "out")).collect()
    assert sorted((r.user_id, r.friend_count, r.fans, r.funny) for r in got) == [('a"b', 2, 3, 2), ("u2", 0, 0, 0), ("u2", 1, 1, 0)]
    written = text_of(tmp_path / "out" / "friend-lists")
    assert sorted(written) == sorted(r.line for r in got)
    assert sorted(csv.reader(written)) == [['a"b', "2", "é", "u2"], ["u2", "0", ""], ["u2", "1", "x"]]
    rejects = spark.read.parquet(str(tmp_path / "out" / "quarantine")).collect()
    assert sorted(r.reason for r in rejects) == ["malformed_json", "missing_field"]


def test_retraining_from_files(spark, data_root, tmp_path):
    tables = str(data_root / "sf0.01")
    stops = [r.word for r in read_table(spark, tables, "stop_words").collect()]
    reviews, dump = read_table(spark, tables, "reviews"), read_table(spark, tables, "review_dump")
    dump.where("line IS NOT NULL").write.text(str(tmp_path / "in"))
    got = classifier.retrain_from_files(reviews, str(tmp_path / "in"), stops, str(tmp_path / "out")).collect()
    merged = spark.read.parquet(str(tmp_path / "out" / "reviews")).collect()
    old = PlainModel([(r.text, r.votes.funny) for r in reviews.collect()], set(stops))
    new = PlainModel([(r.text, r.votes.funny) for r in merged], set(stops))
    assert [r.token for r in spark.read.parquet(str(tmp_path / "out" / "new" / "vocabulary")).orderBy("idx").collect()] == new.words
    want = sorted((r.review_id, r.source, old.margin(r.text), new.margin(r.text)) for r in merged)
    assert len(got) == len(want)
    for row, (rid, source, before, after) in zip(sorted(got, key=lambda r: (r.review_id, r.source, r.old_margin, r.new_margin)), want):
        assert (row.review_id, row.source) == (rid, source)
        assert (row.old_margin, row.new_margin) == (pytest.approx(before, abs=2e-6), pytest.approx(after, abs=2e-6))
        assert row.changed == ((row.old_margin > 0) != (row.new_margin > 0))


def test_holdout_evaluation(spark, data_root):
    tables = str(data_root / "sf0.01")
    stops = {r.word for r in read_table(spark, tables, "stop_words").collect()}
    rows = read_table(spark, tables, "reviews").where("date IS NOT NULL").collect()
    early = [(r.text, r.votes.funny) for r in rows if r.date < classifier.HOLDOUT_START]
    late = [(r.text, r.votes.funny) for r in rows if r.date >= classifier.HOLDOUT_START and r.votes.funny]
    model, want = PlainModel(early, stops), {(a, b): 0 for a in (0, 1) for b in (0, 1)}
    for text, score in late:
        want[model.label(score), int(round(model.margin(text), 6) > 0)] += 1
    assert {(r.label, r.prediction): r.n_rows for r in classifier.holdout_evaluation(spark, tables).collect()} == want


def test_useful_votes(spark, data_root):
    tables = str(data_root / "sf0.01")
    stops = {r.word for r in read_table(spark, tables, "stop_words").collect()}
    rows = [(r.text, r.votes.useful) for r in read_table(spark, tables, "reviews").collect() if r.votes.useful is not None]
    model = classifier.train_useful_classifier(spark, tables).where("label = 0").orderBy("idx").collect()
    assert [r.token for r in model] == PlainModel(rows, stops).words
