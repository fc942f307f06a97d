"""Removal of long byte strings that occur earlier in the corpus, exact to the byte.

A position is removed when it lies in a string of ``length`` bytes that also
starts earlier: in a document with a smaller id, or further left in the same one.

*Where strings meet.*  Every window of ``length`` bytes is named by the smallest
hash among the shorter strings inside it.  Equal windows have equal names, and
neighbouring windows mostly share one, so a text falls into pieces that carry
about thirty windows each.  Names and digests of pieces are compared first.  They
settle equal pieces, and unique text never leaves its task: only pieces that
share a name but differ, or that are periodic, are cut out and compared.

*How repeats are found.*  Pieces with one name meet in one bucket, where they form shards.  Each shard is
sorted by itself and gives its Burrows-Wheeler transform.  The transforms are
merged by refining their interleaving: every round sorts by one more character,
using only the transforms and their last-to-first maps, and splits the intervals
of suffixes that agree so far.  After ``length`` rounds the intervals that still
hold several suffixes are the repeats, and suffixes are never compared again.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chortle.llm.packed_text import BYTE_CODES, blocks, mix64, powers
from chortle.llm.stored import stored
from chortle.session import shared_dir
from chortle.sources.tables import read_table

LENGTH = 100
# Bytes of the strings whose hashes name a window.
NAME_BYTES = 36
# Text that one bucket gets on average, pieces overlapping included: little, so that merging stays in the processor's cache.
BUCKET_BYTES = 1 << 18
SHARD_BYTES = 1 << 16
# Longest piece, in windows; only periodic text reaches it.
MOST_WINDOWS = 1024

# What is known of a piece from its own block: nothing, that it may repeat inside itself, or that it equals an earlier one.
OPEN, PERIODIC, SETTLED = 0, 1, 2
_PIECE = "name long, digest long, doc_id long, version int, start long, n_windows long, kind int"


def window_names(data: np.ndarray, length: int) -> np.ndarray:
    """The smallest hash of a NAME_BYTES string in each window of ``length`` bytes."""
    power, inverse = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(BYTE_CODES[data] * power[:-1], out=sums[1:])
    hashes = mix64((sums[NAME_BYTES:] - sums[:-NAME_BYTES]) * inverse[: len(data) + 1 - NAME_BYTES])
    # Sliding minimum: the best of a suffix of one stretch and a prefix of the next.
    width = length - NAME_BYTES + 1
    padded = np.full(-(-len(hashes) // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[: len(hashes)] = hashes
    grid = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(grid, axis=1).ravel()
    behind = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(hashes) - width + 1
    return np.minimum(behind[:n], ahead[width - 1: width - 1 + n])


def _recurs(text: bytes, n_windows: int, length: int) -> bool:
    """Whether a window may occur twice in a piece: then what all its windows share comes again."""
    return n_windows > length - NAME_BYTES + 1 or text.find(text[n_windows - 1: n_windows - 1 + NAME_BYTES], n_windows) >= 0


def _pieces(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, versions = (batch.column(c).to_numpy(zero_copy_only=False) for c in (0, 2))
            for block in blocks(batch.column(1)):
                if len(block.data) < length:
                    continue
                names = window_names(block.data, length)
                at = np.arange(len(names))
                doc = np.searchsorted(block.offsets, at, side="right") - 1
                inside = at + length <= block.offsets[doc + 1]
                new = np.ones(len(names), dtype=bool)
                new[1:] = (names[1:] != names[:-1]) | (doc[1:] != doc[:-1])
                new |= (at - np.maximum.accumulate(np.where(new, at, 0))) % MOST_WINDOWS == 0
                first = np.flatnonzero(new & inside)
                if not len(first):
                    continue
                counts = np.add.reduceat(inside.astype(np.int64), np.flatnonzero(new))[inside[new]]
                raw = block.data.tobytes()
                texts = [raw[a: a + n + length - 1] for a, n in zip(first.tolist(), counts.tolist())]
                digest = np.frombuffer(b"".join(blake2b(t, digest_size=8).digest() for t in texts), dtype=np.int64)
                kind = np.where([_recurs(t, n, length) for t, n in zip(texts, counts.tolist())], PERIODIC, OPEN)
                name, row = names[first], doc[first]
                owner, start = ids[block.first + row], first - block.offsets[row]
                # The first of equal pieces stands for all: the others are repeats, or the same place in a row that comes twice.
                order = np.lexsort((start, owner, digest, name))
                leads = np.append(True, (digest[order][1:] != digest[order][:-1]) | (name[order][1:] != name[order][:-1]))
                lead = np.empty(len(order), dtype=np.int64)
                lead[order] = order[np.maximum.accumulate(np.where(leads, np.arange(len(order)), 0))]
                later = (owner != owner[lead]) | (start != start[lead])
                kind[later] = SETTLED
                used = np.flatnonzero(later | (lead == np.arange(len(lead))))
                # Settled neighbours become one span, and its name only serves to spread them.
                head = np.ones(len(used), dtype=bool)
                head[1:] = ~(later[used][1:] & later[used][:-1] & (np.diff(used) == 1) & (row[used][1:] == row[used][:-1]))
                counts = np.add.reduceat(counts[used], np.flatnonzero(head))
                used = used[head]
                spread = mix64(owner.astype(np.uint64) ^ mix64(start.astype(np.uint64)))
                name = np.where(later, spread, name)[used]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(name.view(np.int64)), pa.array(digest[used]), pa.array(owner[used], pa.int64()),
                     pa.array(versions[block.first + row[used]], pa.int32()), pa.array(start[used]), pa.array(counts), pa.array(kind[used], pa.int32())],
                    names=["name", "digest", "doc_id", "version", "start", "n_windows", "kind"])

    return run


class Transform:
    """The Burrows-Wheeler transform of a shard of strings, as one loop per string.

    ``order`` sorts the shard's positions by what follows them, ``last`` holds the
    byte before each, and ``step`` leads from a sorted place to that byte's own.
    """

    def __init__(self, strings: list[bytes], depth: int):
        ends = np.cumsum([len(s) + 1 for s in strings])
        text = np.frombuffer(b"\0".join(strings) + b"\0", dtype=np.uint8)
        before = np.arange(-1, len(text) - 1)
        before[np.append(0, ends[:-1])] = ends - 1
        after = np.empty(len(text), dtype=np.int64)
        after[before] = np.arange(len(text))
        rank, reach, jump = text.astype(np.int64), 1, after
        while reach < depth:
            key = rank * (int(rank.max()) + 1) + rank[jump]
            rank = np.unique(key, return_inverse=True)[1]
            jump, reach = jump[jump], reach * 2
        self.order = np.argsort(rank, kind="stable")
        place = np.empty(len(text), dtype=np.int64)
        place[self.order] = np.arange(len(text))
        self.last = text[before[self.order]]
        self.step = place[before[self.order]]


def merge_transforms(shards: list[Transform], depth: int, repeats_only: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """(places, interval): all shards' sorted places interleaved, and which agree in ``depth`` bytes.

    Places count through the shards one after the other.  Intervals hold the same
    number for places whose next ``depth`` bytes are the same.  With
    ``repeats_only``, most places that stand alone in their interval are left out:
    an interval is only ever split, so they never gain company.
    """
    base = np.cumsum([0, *(len(s.order) for s in shards)])
    last = np.concatenate([s.last for s in shards])
    step = np.concatenate([s.step + b for s, b in zip(shards, base)])
    places, interval = np.arange(base[-1]), np.zeros(base[-1], dtype=np.int32)
    for done in range(depth):
        bytes_ = last[places]
        order = np.argsort(bytes_, kind="stable")
        bytes_, places, interval = bytes_[order], step[places[order]], interval[order]
        edge = np.zeros(len(order), dtype=np.int32)
        edge[1:] = (bytes_[1:] != bytes_[:-1]) | (interval[1:] != interval[:-1])
        interval = np.cumsum(edge, dtype=np.int32)
        if repeats_only and done % 8 == 7:
            edge[:1] = 1
            company = (edge == 0) | (np.append(edge[1:], 1) == 0)
            places, interval = places[company], interval[company]
    return places, interval


def _later_windows(doc: np.ndarray, start: np.ndarray, texts: list[bytes], length: int) -> Iterator[tuple[int, int, int]]:
    """(doc_id, start, stop) of windows in ``texts`` that an earlier one equals, runs joined."""
    shards, members, size = [], [[]], 0
    for k, text in enumerate(texts):
        if size > SHARD_BYTES:
            members.append([])
            size = 0
        members[-1].append(k)
        size += len(text)
    owner, offset = [], []
    for own in members:
        shard = Transform([texts[k] for k in own], length)
        sizes = np.array([len(texts[k]) + 1 for k in own])
        which = np.repeat(np.array(own), sizes)
        inner = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        owner.append(which[shard.order])
        offset.append(inner[shard.order])
        shards.append(shard)
    places, interval = merge_transforms(shards, length, repeats_only=True)
    owner, offset = np.concatenate(owner)[places], np.concatenate(offset)[places]
    whole = offset + length <= np.array([len(t) for t in texts])[owner]
    owner, offset, interval = owner[whole], offset[whole], interval[whole]
    at = start[owner] + offset
    order = np.lexsort((at, doc[owner], interval))
    new = np.ones(len(order), dtype=bool)
    new[1:] = interval[order][1:] != interval[order][:-1]
    lead = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    # Rows that share an id may hold one string at one place.
    found = order[(doc[owner[order]] != doc[owner[lead]]) | (at[order] != at[lead])]
    doc, at = doc[owner[found]], at[found]
    order = np.lexsort((at, doc))
    doc, at = doc[order], at[order]
    edge = np.flatnonzero(np.append(True, (doc[1:] != doc[:-1]) | (at[1:] > at[:-1] + 1))) if len(at) else np.zeros(0, int)
    stop = np.append(edge[1:], len(at)) - 1 if len(at) else edge
    yield from zip(doc[edge].tolist(), at[edge].tolist(), (at[stop] + length).tolist())


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for doc, text, version, places in zip(*(batch.column(c) for c in range(4))):
            raw = (text.as_py() or "").encode()
            own = [p for p in places.as_py() if p["version"] == version.as_py()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([p["bucket"] for p in own], pa.int64()), pa.array([doc.as_py()] * len(own), pa.int64()), pa.array([p["start"] for p in own], pa.int64()),
                 pa.array([raw[p["start"]: p["stop"]] for p in own], pa.binary())], names=["bucket", "doc_id", "start", "text"])


def _repeats(length: int):
    def run(table: pa.Table) -> pa.Table:
        doc, start = (table[c].to_numpy() for c in ("doc_id", "start"))
        columns = zip(*_later_windows(doc, start, table["text"].to_pylist(), length))
        return pa.table([pa.array(list(c), pa.int64()) for c in list(columns) or ([], [], [])], names=["of", "start", "stop"])

    return run


def repeated_spans(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """(of, spans): for each document with repeats, the byte spans to remove, in no order and overlapping.

    ``texts`` has a long ``doc_id``, never null, and ``text``.
    """
    long = texts.where(F.octet_length("text") >= length).select("doc_id", "text", F.hash("text").alias("version"))
    pieces = long.mapInArrow(_pieces(length), _PIECE).repartition("name")
    equal = Window.partitionBy("name", "digest").orderBy("doc_id", "start")
    named = Window.partitionBy("name")
    later = (F.col("kind") == SETTLED) | (F.col("place") > 1)
    met = (
        pieces.withColumn("place", F.rank().over(equal))
        .withColumn("differ", F.min("digest").over(named) != F.max("digest").over(named))
        .where(later | F.col("differ") | (F.col("kind") == PERIODIC))
        .select("name", "doc_id", "version", "start", "n_windows", (F.col("start") + F.col("n_windows") + length - 1).alias("stop"), later.alias("later"))
    )
    met = stored(met, "pieces")
    compared = met.where("NOT later").drop("later").distinct()
    size = compared.select(F.sum(F.col("stop") - F.col("start"))).first()[0] or 0
    bucket = F.pmod("name", F.lit(max(1, size // BUCKET_BYTES)))
    places = compared.groupBy("doc_id").agg(F.collect_list(F.struct(bucket.alias("bucket"), "version", "start", "stop")).alias("places"))
    found = (
        texts.join(places, "doc_id").select("doc_id", "text", F.hash("text").alias("version"), "places")
        .mapInArrow(_cut_out, "bucket long, doc_id long, start long, text binary")
        .groupBy("bucket").applyInArrow(_repeats(length), "of long, start long, stop long")
    )
    spans = found.union(met.where("later").select("doc_id", "start", "stop"))
    return spans.groupBy("of").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, spans in zip(batch.column(1), batch.column(2)):
            raw = (text.as_py() or "").encode()
            kept, at, n_spans = [], 0, 0
            for start, stop in sorted((s["start"], s["stop"]) for s in spans.as_py() or []):
                if start > at or not n_spans:
                    kept.append(raw[at:start])
                    n_spans += 1
                at = max(at, stop)
            rows.append((len(raw), n_spans, b"".join([*kept, raw[at:]])))
        size, n_spans, left = zip(*rows) if rows else ([], [], [])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(size, pa.int64()), pa.array([n - len(x) for n, x in zip(size, left)], pa.int64()),
             pa.array(n_spans, pa.int64()), pa.array(left, pa.binary())], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for every row of ``docs``.

    ``kept`` is what remains, as bytes: a cut may fall inside a character.
    Null texts are empty.  A row without an id is left whole and is no earlier
    occurrence for others; rows that repeat an id are cut alike.
    """
    shared_dir(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    named = texts.where("doc_id IS NOT NULL")
    spans = repeated_spans(named, length)
    cut = named.join(spans, named["doc_id"] == spans["of"], "left").select("doc_id", "text", "spans")
    whole = texts.where("doc_id IS NULL").select("doc_id", "text", F.lit(None).cast(cut.schema["spans"].dataType).alias("spans"))
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    return cut.mapInArrow(_cut, schema).union(whole.mapInArrow(_cut, schema))


def repeats_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each of ``documents`` repeats 100 bytes or more from earlier in the corpus."""
    left = remove_repeats(read_table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
