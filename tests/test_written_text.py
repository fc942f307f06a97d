"""Reports and friend lists read back from their folders, and stop words taken out of token lists."""

from __future__ import annotations

import csv

import pytest

from chortle.functions.text import without_words
from chortle.plans.user_tables import export_friends
from chortle.sources.sinks import write_ranked_text


def text_of(folder):
    """All lines of a text folder, part files in the order of their names."""
    return [line for part in sorted(folder.glob("part-*")) for line in part.read_text().splitlines()]


@pytest.mark.parametrize("single_file", [False, True])
def test_report_files_keep_the_rank_order(spark, tmp_path, single_file):
    rows = [(k, f"('a+b{k}', {k / 7})") for k in range(200)]
    mixed = spark.createDataFrame(rows[::-1], "rank int, line string").repartition(7)
    write_ranked_text(mixed, str(tmp_path / "report"), single_file)
    assert text_of(tmp_path / "report") == [line for _, line in rows]
    assert not single_file or len(list((tmp_path / "report").glob("part-*"))) == 1


def test_friend_lists_are_read_back_by_a_csv_reader(spark, tmp_path):
    users = {"u1": ["u2", 'q"x', "a,b"], "u2": [], "u3": ["u1"]}
    export_friends(spark.createDataFrame(list(users.items()), "user_id string, friends array<string>"), str(tmp_path / "lists"))
    read = {row[0]: (int(row[1]), [f for f in row[2:] if f]) for row in csv.reader(text_of(tmp_path / "lists"))}
    assert read == {user: (len(friends), friends) for user, friends in users.items()}


def test_stop_words_go_and_other_tokens_keep_their_order(spark):
    rows = [(["the", "cat", "the", "theme", "a", "cat"],), ([],), (None,), (["a", "the"],)]
    frame = spark.createDataFrame(rows, "tokens array<string>").coalesce(1)
    assert [r[0] for r in frame.select(without_words("tokens", ["a", "the"])).collect()] == [["cat", "theme", "cat"], [], None, []]
    assert [r[0] for r in frame.select(without_words("tokens", [])).collect()] == [row[0] for row in rows]
