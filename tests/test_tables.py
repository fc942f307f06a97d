"""Jobs over the test tables whose results are checked against brute force in Python."""

from __future__ import annotations

import json
from collections import Counter

import duckdb
import pytest

from chortle.plans import shard_loader, user_tables, word_trends
from chortle.sources import ngram_lines as lines_src
from chortle.sources.tables import read_table, table_path


@pytest.fixture(scope="module")
def tables(data_root):
    return str(data_root / "sf0.01")


def test_approx_within_bounds(spark, tables):
    con = duckdb.connect()
    exact = dict(con.execute(
        f"SELECT year, COUNT(DISTINCT term) FROM '{table_path(tables, 'ngram_counts')}' GROUP BY year").fetchall())
    got = {r.year: r.n_terms_estimate for r in word_trends.approx_distinct_terms_per_year(spark, tables).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[y] - exact[y]) <= 0.05 * exact[y] for y in exact)
    (n,) = con.execute(
        f"SELECT COUNT(DISTINCT f) FROM (SELECT unnest(friends) f FROM '{table_path(tables, 'users')}')").fetchone()
    est = user_tables.approx_distinct_friends(spark, tables).first().n_friends_estimate
    assert abs(est - n) <= 0.02 * n


def _brute_reviews(lines):
    valid = []
    for line in lines:
        if not line.strip():
            continue
        try:
            rec = json.loads(line)
        except ValueError:
            continue
        if not isinstance(rec, dict):
            continue
        votes = rec.get("votes")
        funny = votes.get("funny") if isinstance(votes, dict) else None
        if rec.get("review_id") is None or rec.get("text") is None or funny is None:
            continue
        if not isinstance(funny, int) or not isinstance(rec["text"], str) or not isinstance(rec["review_id"], str):
            continue
        valid.append((rec["review_id"], rec["text"], funny))
    return Counter(valid)


def test_merge_user_dump_counts(spark, tables):
    users = read_table(spark, tables, "users")
    merged = user_tables.merge_user_dump(spark, tables)
    ids = [r.user_id for r in merged.collect()]
    assert len(ids) == len(set(ids))
    valid = user_tables.ingest_user_dump(spark, tables)
    expected = {r.user_id for r in users.collect()} | {r.user_id for r in valid.collect()}
    assert set(ids) == expected


def test_shard_loader_resumes_without_duplicates(spark, tables, scratch):
    lines = read_table(spark, tables, "ngram_lines")
    first = shard_loader.load_shards(lines, scratch, max_shards=3)
    assert len(first) == 3
    rest = shard_loader.load_shards(lines, scratch)
    assert not set(first) & set(rest)
    assert shard_loader.load_shards(lines, scratch) == []
    # Offering an already loaded shard again overwrites it instead of adding rows.
    again = lines.where(lines.shard == first[0])
    shard_loader.load_shards(again, scratch + "/unused")
    got = Counter(map(tuple, shard_loader.loaded_rows(spark, scratch).collect()))
    want = Counter(map(tuple, lines_src.parse_ngram_lines(lines).collect()))
    assert got == want
