"""User operators on hand-made profiles, plus brute-force graph checks."""

from __future__ import annotations

import random

import pytest

from chortle.operators import users as us
from chortle.operators.graph import connected_components
from chortle.operators.skew import hot_key_join

SCHEMA = "user_id string, friends array<string>, fans bigint, compliments map<string,bigint>"
HAND_MADE = [
    ("u1", ["u2", "u3"], 4, {"funny": 2}),
    ("u2", [], 0, {"cool": 1}),
    ("u3", ["u1", "u1"], 1, None),
    ("u4", ['a"b'], 2, {"funny": None}),
]


@pytest.fixture
def users(spark):
    return spark.createDataFrame(HAND_MADE, SCHEMA)


def test_export_lines_and_engagement(users):
    lines = {r.user_id: (r.friend_count, r.line) for r in us.friend_list_lines(users).collect()}
    assert lines == {"u1": (2, '"u1",2,"u2","u3"'), "u2": (0, '"u2",0,""'), "u3": (2, '"u3",2,"u1","u1"'),
                     "u4": (1, '"u4",1,"a""b"')}
    eng = {r.user_id: (r.fans, r.funny) for r in us.user_engagement(users).collect()}
    assert eng == {"u1": (4, 2), "u2": (0, 0), "u3": (1, 0), "u4": (2, 0)}


def test_edges_dangling_reciprocal(users):
    edges = {(r.user_id, r.friend_id, r.known) for r in us.friend_edges(users).collect()}
    assert edges == {("u1", "u2", True), ("u1", "u3", True), ("u3", "u1", True), ("u4", 'a"b', False)}
    assert {(r.user_id, r.friend_id) for r in us.dangling_friends(users).collect()} == {("u4", 'a"b')}
    assert [(r.user_a, r.user_b) for r in us.reciprocal_friend_pairs(users).collect()] == [("u1", "u3")]


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comp = {n: find(n) for n in nodes}
    size = {}
    for c in comp.values():
        size[c] = size.get(c, 0) + 1
    return {n: (comp[n], size[comp[n]]) for n in nodes}


def test_components_match_union_find(spark):
    rng = random.Random(11)
    nodes = [f"n{i:03d}" for i in range(300)]
    hub = "n150"
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(150)]
    edges += [(hub, n) for n in rng.sample(nodes, 60)]
    edges += [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(200, 260)]  # a long path
    got = connected_components(
        spark.createDataFrame([(n,) for n in nodes], "id string"),
        spark.createDataFrame(edges, "src string, dst string").repartition(4),
    )
    want = _union_find(nodes, [(a, b) for a, b in edges if a != b])
    assert {r.id: (r.component, r.component_size) for r in got.collect()} == want


def test_friend_components_ignore_dangling(users):
    comps = {r.user_id: (r.component_id, r.component_size) for r in us.friend_components(users).collect()}
    assert comps == {"u1": ("u1", 3), "u2": ("u1", 3), "u3": ("u1", 3), "u4": ("u4", 1)}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_hot_key_join_equals_plain_join(spark, how):
    rng = random.Random(5)
    big = spark.createDataFrame([(rng.choice(["hot"] * 30 + list("abcdefg") + [None]), i) for i in range(400)],
                                "k string, v int")
    small = spark.createDataFrame([(k, k.upper()) for k in ["hot", "a", "c", "z"]], "k string, w string")
    got = sorted(map(tuple, hot_key_join(big, small, "k", how).collect()), key=str)
    want = sorted(map(tuple, big.join(small, "k", how).collect()), key=str)
    assert got == want


def test_engagement_correlation_guards(spark):
    flat = spark.createDataFrame([("a", [], 3, {"funny": 1}), ("b", [], 3, {"funny": 5})], SCHEMA)
    assert us.engagement_correlation(flat).first().r == 0.0
    one = spark.createDataFrame([("a", [], 3, {"funny": 1})], SCHEMA)
    assert tuple(us.engagement_correlation(one).first()) == (1, 0.0)


def test_merge_takes_greatest_line(spark):
    users = spark.createDataFrame([("u1", ["x"], 1, None), ("u2", [], 2, None)], SCHEMA)
    dumped = spark.createDataFrame(
        [("L1", "u2", ["y"], 5, None), ("L9", "u2", ["z"], 7, None), ("L5", "u3", [], 0, {"funny": None})],
        "line string, " + SCHEMA,
    )
    cols = ["user_id", "friends", "fans", "compliments"]
    merged = {r.user_id: (r.friends, r.fans, r.source) for r in us.merge_users(users, dumped, cols).collect()}
    assert merged == {"u1": (["x"], 1, "users"), "u2": (["z"], 7, "dump"), "u3": ([], 0, "dump")}
