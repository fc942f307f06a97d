"""Near-duplicate embeddings: cross-polytope hashing with multiprobe buckets and verified pairs.

*Hashing.*  A vector is turned by a random rotation, made of three rounds of
random signs and a fast Hadamard transform, and named by its largest coordinate
and that one's sign.  ``HASHES`` such names form the key of one table.  A vector
lives in one bucket of each of ``TABLES`` tables and also visits the ``PROBES``
buckets that it missed by least.  Two vectors are compared where a visitor meets
a resident.  In 64 dimensions that finds 99.8 % of the pairs at cosine 0.95 and
practically all from 0.97 on.

*What travels.*  Keys go first, without vectors; only vectors that have company
in a bucket follow.  A crowded bucket is dealt into cells of bounded size.  Pairs
are never written out: a cell returns link counts and a spanning forest.  A pair
that meets in several buckets counts in the first only.

*Large groups.*  Where one bucket holds many vectors, their mean serves as the
centre of a ball as wide as half the allowed angle.  All vectors in a ball are
linked with one another by the triangle inequality, so they need no comparison.
Vectors outside are compared with members only if they lie near enough to the
centre to have a link, again by the triangle inequality, so no link is lost.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chortle.operators.graph import component_roots
from chortle.session import shared_dir
from chortle.sources.tables import read_table

HASHES, TABLES, PROBES = 3, 6, 5
# Rows of one side of a cell.
CELL = 2048
# A ball is worth forming for so many vectors, and for this share of them at
# least, so there are never more than 1000 centres to broadcast.
BALL_LEAST, BALL_SHARE = 64, 1 / 1000
# Pairs compared at once where many small cells lie side by side.
PAIRS_AT_ONCE = 1 << 17

_RANKS = list(itertools.product(range(3), repeat=HASHES))


def _rotated(vectors: np.ndarray, seed: int) -> np.ndarray:
    """``vectors`` under a random rotation (and a fixed scale); rows are padded to a power of two."""
    n, d = vectors.shape
    width = max(4, 1 << (d - 1).bit_length())
    out = np.zeros((n, width))
    out[:, :d] = vectors
    signs = np.random.default_rng([seed, width]).choice([-1.0, 1.0], size=(3, width))
    for sign in signs:
        out = out * sign
        half = 1
        while half < width:
            pair = out.reshape(n, width // (2 * half), 2, half)
            out = np.stack([pair[:, :, 0] + pair[:, :, 1], pair[:, :, 0] - pair[:, :, 1]], axis=2).reshape(n, width)
            half *= 2
    return out


def bucket_keys(vectors: np.ndarray) -> np.ndarray:
    """Keys of each vector, (rows, TABLES, 1 + PROBES): its own bucket first, then those it visits."""
    keys = np.empty((len(vectors), TABLES, 1 + PROBES), dtype=np.int64)
    for table in range(TABLES):
        names, losses = [], []
        for k in range(HASHES):
            turned = _rotated(vectors, table * HASHES + k)
            size = np.abs(turned)
            best = np.argsort(-size, axis=1, kind="stable")[:, :3]
            top = np.take_along_axis(size, best, 1)
            names.append(2 * best + (np.take_along_axis(turned, best, 1) < 0))
            losses.append((top[:, :1] - top) ** 2)
        loss = np.stack([sum(losses[k][:, r[k]] for k in range(HASHES)) for r in _RANKS], axis=1)
        base = 2 * turned.shape[1]
        name = np.stack([sum(names[k][:, r[k]] * base**k for k in range(HASHES)) for r in _RANKS], axis=1)
        keys[:, table] = np.take_along_axis(name, np.argsort(loss, axis=1, kind="stable")[:, : 1 + PROBES], 1) * TABLES + table
    return keys


def _matrix(column: pa.Array, kind: str) -> np.ndarray:
    """Equally long vectors stored as bytes, as rows of doubles."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype=kind).reshape(len(column), -1).astype(np.float64)


def _unit(vectors: np.ndarray) -> np.ndarray:
    # Scaling by the largest component first keeps squares of very large or small numbers finite.
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def _as_bytes(kind: str):
    """Vectors as bytes; null for those that can't be compared."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for v in batch.column(1):
                values = None if not v.is_valid else v.values
                if values is None or not len(values) or values.null_count:
                    out.append(None)
                    continue
                x = values.to_numpy(zero_copy_only=False).astype(kind)
                out.append(x.tobytes() if np.isfinite(x).all() and x.any() else None)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, pa.binary())], names=["vec_id", "vector"])

    return run


def _by_length(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The batches, split so that all vectors of one have the same length."""
    for batch in batches:
        sizes = np.array([len(v.as_buffer()) for v in batch.column(column)], dtype=np.int64)
        for size in np.unique(sizes):
            yield batch.take(pa.array(np.flatnonzero(sizes == size)))


def _spots(kind: str):
    """The bucket by which crowds are found, from the first names of the first table."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _by_length(batches, "vector"):
            vectors = _matrix(batch.column("vector"), kind)
            turned = [_rotated(vectors, k) for k in range(2)]
            best = [np.abs(t).argmax(axis=1) for t in turned]
            spot = sum((2 * b + (t[np.arange(len(t)), b] < 0)) * (2 * t.shape[1]) ** k for k, (t, b) in enumerate(zip(turned, best)))
            spot = spot * (1 << 20) + vectors.shape[1]
            yield pa.RecordBatch.from_arrays([batch.column("node"), batch.column("vector"), pa.array(spot, pa.int64())],
                                             names=["node", "vector", "spot"])

    return run


def _sums(kind: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in _by_length(batches, "vector"):
            vectors, spots = _unit(_matrix(batch.column("vector"), kind)), batch.column("spot").to_numpy()
            for spot in np.unique(spots):
                sums[int(spot)] = sums.get(int(spot), 0) + vectors[spots == spot].sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int64()), pa.array([s.tolist() for s in sums.values()], pa.list_(pa.float64()))],
                                         names=["spot", "total"])

    return run


def ball_centres(nodes: DataFrame, kind: str) -> list[np.ndarray]:
    """Unit vectors in the middle of crowded buckets, the most crowded first; at most 1 / BALL_SHARE."""
    spots = nodes.select("node", "vector").mapInArrow(_spots(kind), "node long, vector binary, spot long")
    least = max(BALL_LEAST, math.ceil(nodes.count() * BALL_SHARE))
    crowded = {r["spot"]: r["n"] for r in spots.groupBy("spot").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least).collect()}
    if not crowded:
        return []
    sums = spots.where(F.col("spot").isin(list(crowded))).mapInArrow(_sums(kind), "spot long, total array<double>")
    totals = (
        sums.select("spot", F.posexplode("total").alias("at", "x")).groupBy("spot", "at").agg(F.sum("x").alias("x"))
        .groupBy("spot").agg(F.array_sort(F.collect_list(F.struct("at", "x"))).alias("total")).collect()
    )
    found = {r["spot"]: np.array([p["x"] for p in r["total"]]) for r in totals}
    return [_unit(found[s][None])[0] for s in sorted(found, key=lambda s: (-crowded[s], s)) if found[s].any()]


def _placed(centres: list[np.ndarray], kind: str, angle: float):
    """Each node's ball (-1: none), and the balls before its own that may hold links of it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _by_length(batches, "vector"):
            vectors = _unit(_matrix(batch.column("vector"), kind))
            own = [k for k, c in enumerate(centres) if len(c) == vectors.shape[1]]
            ball, near = np.full(len(vectors), -1), [[]] * len(vectors)
            if own:
                away = np.arccos(np.clip(vectors @ np.array([centres[k] for k in own]).T, -1, 1))
                inside = away <= angle / 2 - 1e-6
                first = np.where(inside.any(axis=1), inside.argmax(axis=1), len(own))
                ball = np.append(own, -1)[first]
                close = (away <= 1.5 * angle + 1e-6) & (np.arange(len(own)) < first[:, None])
                near = [[own[k] for k in np.flatnonzero(row)] for row in close]
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(ball, pa.int32()), pa.array(near, pa.list_(pa.int32()))],
                                             names=["node", "ball", "near"])

    return run


def _key_rows(kind: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _by_length(batches, "vector"):
            for at in range(0, len(batch), 4096):
                part = batch.slice(at, 4096)
                vectors = _matrix(part.column("vector"), kind)
                keys = bucket_keys(vectors).reshape(len(part), -1)
                home = np.tile(np.arange(1 + PROBES) == 0, len(part) * TABLES)
                node = np.repeat(part.column("node").to_numpy(), keys.shape[1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(node), pa.array(np.full(len(node), vectors.shape[1]), pa.int32()), pa.array(keys.ravel()), pa.array(home)],
                    names=["node", "width", "bucket", "home"])

    return run


def _cells(rows: DataFrame, blocks_left, blocks_right) -> DataFrame:
    """``rows`` dealt into the cells of their bucket.

    ``left`` and ``right`` say which side a row is on, possibly both.  Every left
    block meets every right block in a cell (i, j) of its own.
    """
    deal = lambda n: F.pmod(F.xxhash64("node"), n).cast("int")
    every = lambda n: F.sequence(F.lit(0), (n - 1).cast("int"))
    as_left = F.when(F.col("left"), F.transform(every(blocks_right), lambda j: F.struct(deal(blocks_left).alias("i"), j.alias("j"))))
    as_right = F.when(F.col("right"), F.transform(every(blocks_left), lambda i: F.struct(i.alias("i"), deal(blocks_right).alias("j"))))
    none = F.array().cast("array<struct<i:int,j:int>>")
    cells = F.array_union(F.coalesce(as_left, none), F.coalesce(as_right, none))
    return (
        rows.withColumn("cell", F.explode(cells))
        .withColumn("left", F.col("left") & (F.col("cell.i") == deal(blocks_left)))
        .withColumn("right", F.col("right") & (F.col("cell.j") == deal(blocks_right)))
        .select("width", "bucket", "cell.i", "cell.j", "node", "home", "left", "right", "copies", "vector")
    )


def _pairs(vectors: np.ndarray, left: np.ndarray, right: np.ndarray, bounds: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows (a, b) of the pairs, one from each side of a cell, that reach ``cosine``; ``bounds`` part the cells."""
    lefts, rights = np.flatnonzero(left), np.flatnonzero(right)
    low, high = np.searchsorted(lefts, bounds), np.searchsorted(rights, bounds)
    n_left, n_right = np.diff(low), np.diff(high)
    found = []
    small = n_left * n_right <= 256
    for c in np.flatnonzero(~small):
        a, b = lefts[low[c]: low[c + 1]], rights[high[c]: high[c + 1]]
        x, y = np.nonzero(vectors[a] @ vectors[b].T >= cosine)
        found.append((a[x], b[y]))
    cells = np.flatnonzero(small & (n_left * n_right > 0))
    counts = (n_left * n_right)[cells]
    stops = np.cumsum(counts)
    at = 0
    while at < len(cells):
        to = max(at + 1, int(np.searchsorted(stops, (stops[at - 1] if at else 0) + PAIRS_AT_ONCE)))
        own, n = cells[at:to], counts[at:to]
        place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        a = lefts[np.repeat(low[own], n) + place // np.repeat(n_right[own], n)]
        b = rights[np.repeat(high[own], n) + place % np.repeat(n_right[own], n)]
        good = (vectors[a] * vectors[b]).sum(axis=1) >= cosine
        found.append((a[good], b[good]))
        at = to
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def _meet_here(raw: np.ndarray, a: np.ndarray, b: np.ndarray, bucket: np.ndarray) -> np.ndarray:
    """Whether ``bucket`` is the first in which each pair meets."""
    rows, inverse = np.unique(np.concatenate([a, b]), return_inverse=True)
    keys = bucket_keys(raw[rows])
    out = np.empty(len(a), dtype=bool)
    for at in range(0, len(a), PAIRS_AT_ONCE):
        part = slice(at, at + PAIRS_AT_ONCE)
        x, y = keys[inverse[: len(a)][part]], keys[inverse[len(a):][part]]
        # Meetings by table: in the bucket where x lives, or in that where y does.
        none = np.iinfo(np.int64).max
        at_x = np.where((x[:, :, :1] == y).any(axis=2), x[:, :, 0], none)
        at_y = np.where((y[:, :, :1] == x).any(axis=2), y[:, :, 0], none)
        place = np.minimum(at_x, at_y)
        first = (place != none).argmax(axis=1)
        out[part] = place[np.arange(len(place)), first] == bucket[part]
    return out


def _forest(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The smallest row that each of ``n`` rows is connected with."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _links(kind: str, cosine: float, hashed: bool):
    """(node, other, n_links) of sorted cells: links of each node, and a node it is connected with."""

    def compare(table: pa.Table) -> Iterator[pa.RecordBatch]:
        columns = {c: table[c].to_numpy() for c in ("width", "bucket", "i", "j", "node", "home", "left", "right", "copies")}
        for width in np.unique(columns["width"]):
            rows = np.flatnonzero(columns["width"] == width)
            own = {c: v[rows] for c, v in columns.items()}
            raw = _matrix(table["vector"].take(pa.array(rows)).combine_chunks(), kind)
            new = np.any([own[c][1:] != own[c][:-1] for c in ("bucket", "i", "j")], axis=0)
            bounds = np.concatenate([[0], np.flatnonzero(new) + 1, [len(rows)]])
            a, b = _pairs(_unit(raw), own["left"], own["right"], bounds, cosine)
            # Where both live in the bucket, each sees the other; one of the two counts.
            keep = (own["node"][a] != own["node"][b]) & (~own["home"][b] | (own["node"][a] < own["node"][b]))
            a, b = a[keep], b[keep]
            if hashed and len(a):
                keep = _meet_here(raw, a, b, own["bucket"][a])
                a, b = a[keep], b[keep]
            if not len(a):
                continue
            nodes, place = np.unique(own["node"], return_inverse=True)
            a, b, copies = place[a], place[b], np.zeros(len(nodes), dtype=np.int64)
            copies[place] = own["copies"]
            links = np.bincount(a, copies[b], len(nodes)) + np.bincount(b, copies[a], len(nodes))
            linked = np.flatnonzero(links)
            yield pa.RecordBatch.from_arrays([pa.array(nodes[linked]), pa.array(nodes[_forest(a, b, len(nodes))[linked]]), pa.array(links[linked].astype(np.int64))],
                                             names=["node", "other", "n_links"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if waiting is None else pa.concat_tables([waiting, table])
            # The last cell may go on in the next batch.
            last = [table[c].to_numpy() for c in ("width", "bucket", "i", "j")]
            other = np.flatnonzero(np.any([c != c[-1] for c in last], axis=0)) if len(table) else []
            whole = int(other[-1]) + 1 if len(other) else 0
            if whole:
                yield from compare(table.slice(0, whole))
            waiting = table.slice(whole)
        if waiting is not None and len(waiting):
            yield from compare(waiting)

    return run


def _compared(cells: DataFrame, kind: str, cosine: float, hashed: bool) -> DataFrame:
    place = ["width", "bucket", "i", "j"]
    return cells.repartition(*place).sortWithinPartitions(*place).mapInArrow(
        _links(kind, cosine, hashed), "node long, other long, n_links long")


def embedding_components(embeddings: DataFrame, cosine: float = 0.95, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``embeddings``.

    Rows whose vectors reach ``cosine`` are linked; ``n_links`` counts a row's
    links, ``component_id`` is the smallest id reachable over links and ``kept``
    marks that row.  Vectors that are null, empty or zero, or hold null or
    non-finite components, link with nothing, and so do rows without an id.
    Vectors of different lengths don't link.  Rows that repeat an id are each
    returned and labelled.  ``cosine`` must lie between 0.5 and 1.
    """
    if not 0.5 < cosine < 1:
        raise ValueError("cosine must lie between 0.5 and 1")
    shared_dir(embeddings.sparkSession)
    kind = "<f4" if embeddings.schema[vector_column].dataType.elementType.typeName() == "float" else "<f8"
    values = F.col(vector_column).cast("array<float>" if kind == "<f4" else "array<double>")
    rows = (
        embeddings.select(F.col(id_column).cast("long").alias("vec_id"), values.alias("vector"))
        .mapInArrow(_as_bytes(kind), "vec_id long, vector binary")
        # Two hashes name a vector's content; equal vectors become one node.
        .select("vec_id", "vector", F.xxhash64("vector").alias("x"), F.xxhash64(F.lit(1), "vector").alias("y"))
    )
    nodes = (
        rows.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull()).groupBy("x", "y")
        .agg(F.first("vector").alias("vector"), F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("least"))
        .withColumn("node", F.monotonically_increasing_id()).checkpoint()
    )
    centres = ball_centres(nodes, kind)
    placed = nodes.select("node", "vector").mapInArrow(_placed(centres, kind, math.acos(cosine)), "node long, ball int, near array<int>").checkpoint()
    content = nodes.select("node", "vector", "copies")

    balls = placed.where("ball >= 0").join(nodes.select("node", "copies"), "node").groupBy("ball").agg(
        F.sum("copies").alias("in_ball"), F.count(F.lit(1)).alias("n_members"), F.min("node").alias("middle"))
    visits = placed.select("node", F.explode("near").alias("ball"))
    guests = visits.groupBy("ball").agg(F.count(F.lit(1)).alias("n_guests"))
    # One row per ball, at most 1 / BALL_SHARE of them.
    visited = F.broadcast(balls.join(guests, "ball").select("ball", "n_members", "n_guests"))
    sides = placed.where("ball >= 0").select("node", "ball", F.lit(True).alias("left")).union(visits.select("node", "ball", F.lit(False)))
    beside = sides.join(visited, "ball").join(content, "node").select(
        F.lit(0).alias("width"), F.col("ball").cast("long").alias("bucket"), "node", F.lit(False).alias("home"), "left", (~F.col("left")).alias("right"),
        "copies", "vector", "n_members", "n_guests")
    near_balls = _compared(_cells(beside, F.ceil(F.col("n_members") / CELL), F.ceil(F.col("n_guests") / CELL)), kind, cosine, hashed=False)

    keys = placed.where("ball < 0").select("node").join(content.select("node", "vector"), "node").mapInArrow(
        _key_rows(kind), "node long, width int, bucket long, home boolean")
    bucket = Window.partitionBy("width", "bucket")
    company = keys.select("*", F.count(F.lit(1)).over(bucket).alias("n"), F.max("home").over(bucket).alias("lived_in")).where("n > 1 AND lived_in")
    meeting = company.join(content, "node").withColumn("left", F.col("home")).withColumn("right", F.lit(True))
    blocks = F.ceil(F.col("n") / CELL)
    links = near_balls.union(_compared(_cells(meeting, blocks, blocks), kind, cosine, hashed=True)).checkpoint()

    in_ball = placed.where("ball >= 0").join(F.broadcast(balls), "ball").select("node", "middle", "in_ball")
    roots = component_roots(links.select(F.col("node").alias("src"), F.col("other").alias("dst")).union(in_ball.select("node", "middle")))
    counted = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    labelled = (
        nodes.select("node", "x", "y", "copies", "least").join(counted, "node", "left").join(in_ball, "node", "left")
        .join(roots.withColumnRenamed("id", "node"), "node", "left")
        .select("x", "y", "least", F.coalesce("component", "node").alias("component"),
                (F.coalesce("n_links", F.lit(0)) + F.coalesce("in_ball", "copies") - 1).alias("n_links"))
    )
    least = labelled.groupBy("component").agg(F.min("least").alias("component_id"))
    labels = labelled.join(least, "component").select("x", "y", "n_links", "component_id")
    alone = F.col("vec_id").isNull() | F.col("vector").isNull() | F.col("component_id").isNull()
    component = F.when(alone, F.col("vec_id")).otherwise(F.col("component_id"))
    return rows.select("vec_id", "x", "y", F.when(F.col("vector").isNotNull(), F.lit(True)).alias("vector")).join(labels, ["x", "y"], "left").select(
        "vec_id", F.when(alone, F.lit(0)).otherwise(F.col("n_links")).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))


def embedding_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of ``embeddings`` at cosine 0.95."""
    return embedding_components(read_table(spark, tables_dir, "embeddings"))
