"""Links and components of embeddings equal a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from chortle.llm import embedding_links as el

SCHEMA = "vec_id long, embedding array<float>, component_id string, node long"


def compare_all(rows, cosine=0.95):
    """(n_links, component) of each row, from all pairs."""
    vectors = [None if v is None or None in v or not np.isfinite(v).all() or not np.any(v) else np.float32(v).astype(float) for _, v in rows]
    root = list(range(len(rows)))
    links = [0] * len(rows)

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, x in enumerate(vectors):
        for b, y in enumerate(vectors[:a]):
            if x is not None and y is not None and len(x) == len(y) and x @ y >= cosine * np.linalg.norm(x) * np.linalg.norm(y):
                links[a], links[b] = links[a] + 1, links[b] + 1
                root[max(find(a), find(b), key=lambda k: rows[k][0])] = min(find(a), find(b), key=lambda k: rows[k][0])
    return sorted((rows[k][0], links[k], rows[find(k)][0]) for k in range(len(rows)))


def found(spark, rows, **options):
    table = spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], "x", 0) for i, v in rows], SCHEMA)
    got = el.embedding_components(table, **options).collect()
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in got)
    return sorted((r["vec_id"], r["n_links"], r["component_id"]) for r in got)


def near(rng, centre, n, spread):
    return centre / np.linalg.norm(centre) + rng.normal(size=(n, len(centre))) * spread / np.sqrt(len(centre))


def test_groups_copies_and_odd_vectors(spark):
    rng = np.random.default_rng(3)
    vectors = [*rng.normal(size=(150, 24)), *near(rng, rng.normal(size=24), 12, 0.15)]
    vectors += [vectors[5], vectors[5], vectors[5] * 3, vectors[7] * 1e-30, vectors[155]]
    vectors += [None, [], np.zeros(24), [float("nan")] * 24, [float("inf"), *[1.0] * 23], [None, *[1.0] * 23], [1.0], [2.0], [-1.0], vectors[5][:20]]
    rows = list(zip(rng.permutation(len(vectors)).tolist(), vectors))
    assert found(spark, rows) == compare_all(rows)


@pytest.mark.parametrize("cell", [16, 2048])
def test_crowds_with_members_at_the_edge(spark, monkeypatch, cell):
    monkeypatch.setattr(el, "CELL", cell)
    rng = np.random.default_rng(4)
    centre = rng.normal(size=32)
    # Some lie inside a ball, some have links to only a part of it, and some to none.
    vectors = np.concatenate([near(rng, centre, 150, 0.1), near(rng, centre, 40, 0.3), near(rng, centre, 20, 0.6), rng.normal(size=(50, 32))])
    rows = list(zip(range(len(vectors)), vectors))
    got, want = found(spark, rows), compare_all(rows)
    assert sum(n for _, n, _ in want) * 0.999 <= sum(n for _, n, _ in got) <= sum(n for _, n, _ in want)
    assert [g[2] for g in got] == [w[2] for w in want]


def test_pairs_at_the_threshold_are_found(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(1000, 64))
    x /= np.linalg.norm(x, axis=1)[:, None]
    z = rng.normal(size=(1000, 64))
    z -= (z * x).sum(axis=1)[:, None] * x
    z /= np.linalg.norm(z, axis=1)[:, None]
    for cosine, least in ((0.9501, 985), (0.97, 998), (0.9499, 0)):
        y = cosine * x + np.sqrt(1 - cosine**2) * z
        links = sum(n for _, n, _ in found(spark, list(enumerate([*x, *y])))) / 2
        assert least <= links <= (1000 if least else 0)


def test_odd_ids_and_empty_tables(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (1, [1.0, 2.0]), (None, [1.0, 2.0]), (1, [5.0, -1.0])], "vec_id long, embedding array<double>")
    got = el.embedding_components(table).collect()
    assert sorted((r["vec_id"] or 0, r["n_links"], r["component_id"] or 0, r["kept"]) for r in got) == [
        (0, 0, 0, True), (1, 0, 1, True), (1, 1, 1, True), (1, 1, 1, True)]
    assert el.embedding_components(table.limit(0)).count() == 0
