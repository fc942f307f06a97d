"""Packing documents into fixed-length training sequences, with a certificate of how well it went.

Documents become runs of token ids, each closed by an end id.  Only runs longer
than a sequence are cut.  The pieces are dealt at random to groups of bounded
size, and each group packs its own by best-fit decreasing.  A lower bound from
dual-feasible functions tells how many sequences a group needs at least: where
the packing meets it, nothing better exists.  Groups above their bound, and the
emptiest sequence of every other group, give up their pieces; these are dealt
anew and packed again, until that saves nothing more.

Only lengths and places move between tasks, never texts.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chortle.llm.tokens import tokenizer_json, word_encoder
from chortle.session import shared_dir
from chortle.sources.tables import read_table

SEQUENCE_TOKENS = 4096
END_ID = 1
# Pieces in a group on average: small for a task, large enough to pack tightly.
GROUP_PIECES = 20_000

_PIECES = "doc_id long, copy long, piece int, start long, length long, ids_crc32 long"


def _cut(definition, capacity: int, end_id: int, with_ids: bool):
    end = np.array([end_id], dtype=np.uint32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(definition.value)
        for batch in batches:
            for first, last, ids, bounds in encoder.encode(batch.column(1)):
                owner, piece, start, length, crc, tokens = [], [], [], [], [], []
                for k in range(last - first):
                    own = np.concatenate([ids[bounds[k]: bounds[k + 1]], end]).astype("<u4")
                    for n, at in enumerate(range(0, len(own), capacity)):
                        part = own[at: at + capacity]
                        owner.append(first + k)
                        piece.append(n)
                        start.append(at)
                        length.append(len(part))
                        crc.append(zlib.crc32(part.tobytes()))
                        if with_ids:
                            tokens.append(part.astype(np.int32))
                rows = pa.array(owner, pa.int64())
                arrays = [batch.column(0).take(rows), batch.column(2).take(rows), pa.array(piece, pa.int32()),
                          pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(crc, pa.int64())]
                names = ["doc_id", "copy", "piece", "start", "length", "ids_crc32"]
                if with_ids:
                    arrays.append(pa.array(tokens, pa.list_(pa.int32())))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(arrays, names=names)

    return run


def token_pieces(docs: DataFrame, definition: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID,
                 with_ids: bool = False) -> DataFrame:
    """Each document's ids plus ``end_id`` as pieces of at most ``capacity`` ids.

    Columns doc_id, copy, piece, start, length, ids_crc32 and, if asked for, ids.
    ``copy`` tells rows with the same doc_id and text apart only by chance; it is
    a hash of the text, so repeated rows stay alike.  Null texts are empty.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("copy"))
    return texts.mapInArrow(
        _cut(docs.sparkSession.sparkContext.broadcast(definition), capacity, end_id, with_ids),
        _PIECES + (", ids array<int>" if with_ids else ""),
    )


def least_sequences(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the sequences that ``lengths`` need, from dual-feasible functions.

    Such a function maps lengths to sizes so that whatever fits one sequence
    still fits after mapping; the mapped total is thus a bound.  Tried are the
    identity and, for each threshold t up to half of it, the function that counts lengths over
    capacity - t as whole sequences and drops lengths under t.
    """
    lengths = np.sort(lengths.astype(np.int64))
    if len(lengths) == 0:
        return 0
    sums = np.concatenate([[0], np.cumsum(lengths)])
    t = np.arange(capacity // 2 + 1)
    low, high = np.searchsorted(lengths, t), np.searchsorted(lengths, capacity - t, side="right")
    bound = (len(lengths) - high) * capacity + sums[high] - sums[low]
    return int(-(-bound.max() // capacity))


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(sequence, offset) of each length by best-fit decreasing, and the free room of each sequence."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    room: list[int] = []
    by_room: dict[int, list[int]] = {}
    levels: list[int] = []
    sizes = lengths.tolist()
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = sizes[i]
        at = bisect_left(levels, size)
        if at == len(levels):
            s, free = len(room), capacity
            room.append(capacity)
        else:
            free = levels[at]
            s = by_room[free].pop()
            if not by_room[free]:
                del levels[at]
        sequence[i], offset[i] = s, capacity - free
        room[s] = free = free - size
        if free:
            if not by_room.setdefault(free, []):
                insort(levels, free)
            by_room[free].append(s)
    return sequence, offset, np.array(room, dtype=np.int64)


def _pack_group(capacity: int):
    def run(pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values(["length", "doc_id", "copy", "piece"], ascending=[False, True, True, True], ignore_index=True)
        lengths = pieces["length"].to_numpy()
        sequence, offset, room = best_fit(lengths, capacity)
        least = least_sequences(lengths, capacity)
        if len(room) > least:
            leaves = room > 0
        else:
            leaves = np.arange(len(room)) == np.argmax(room)
        pieces["number"], pieces["offset"], pieces["leaves"] = sequence, offset, leaves[sequence] & (room[sequence] > 0)
        return pieces

    return run


def _n_groups(pieces: DataFrame) -> int:
    return max(1, round(pieces.count() / GROUP_PIECES))


def _pack_round(pieces: DataFrame, capacity: int, step: int) -> DataFrame:
    groups = _n_groups(pieces)
    group = F.pmod(F.xxhash64("doc_id", "copy", "piece", F.lit(step)), F.lit(groups))
    columns = [c for c in pieces.columns if c not in ("step", "group", "number", "offset", "leaves")]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.select(*columns).schema)
    return (
        pieces.select(*columns, F.lit(step).alias("step"), group.alias("group")).groupBy("group")
        .applyInPandas(_pack_group(capacity), f"{schema}, step int, group long, number long, offset long, leaves boolean")
        .checkpoint()
    )


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with sequence_id and offset: where each lies among the packed sequences.

    ``length`` must not exceed ``capacity``.  Repacking ends when a round saves
    no sequence, which also bounds its number of rounds.
    """
    shared_dir(pieces.sparkSession)
    sequences = F.count_distinct("step", "group", "number")
    pieces = pieces.checkpoint()
    groups = _n_groups(pieces)  # later rounds have fewer pieces, so no more groups
    packed = _pack_round(pieces, capacity, 0)
    done = None
    for step in count(1):
        leaving = packed.where("leaves")
        before = leaving.select(sequences).first()[0]
        again = _pack_round(leaving, capacity, step) if before > 1 else None
        if again is None or again.select(sequences).first()[0] >= before:
            break
        stays = packed.where(~F.col("leaves"))
        done = stays if done is None else done.unionByName(stays)
        packed = again
    packed = packed if done is None else done.unionByName(packed)
    number = (F.col("step") * F.lit(groups).cast("long") + F.col("group")) * F.lit(1 << 24) + F.col("number")
    return packed.withColumn("sequence_id", number).drop("step", "group", "number", "leaves")


def packed_sequences(docs: DataFrame, definition: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """(sequence_id, ids): the packed training sequences themselves, each at most ``capacity`` ids."""
    packed = pack(token_pieces(docs, definition, capacity, end_id, with_ids=True), capacity)
    return (
        packed.groupBy("sequence_id").agg(F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("parts"))
        .select("sequence_id", F.flatten(F.col("parts.ids")).alias("ids"))
    )


def pack_documents(docs: DataFrame, definition: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Place of every piece of every row of ``docs``: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    Null texts are empty and take one end id; repeated rows are each packed.
    """
    pieces = token_pieces(docs, definition, capacity, end_id)
    return pack(pieces, capacity).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def packing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ``documents`` packed into sequences of 4096 tokens of the lower-case word tokenizer."""
    return pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_json("word_bpe_49k.json"))
