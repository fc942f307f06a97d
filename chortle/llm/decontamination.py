"""Benchmark decontamination: verbatim benchmark passages found with suffix arrays of the documents.

Documents are read in shards of about a megabyte.  Each shard gets a suffix
array over its words: all positions that can begin a benchmark passage, sorted
by the words that follow.  Every suffix of every benchmark item is then looked
up by binary search, all suffixes at once, word by word, until the wanted
window length is matched.  The occurrences give the words covered, and runs of
neighbouring occurrences the longest verbatim match of each item with its place.

The documents stay where they are; only the benchmark travels, in blocks of at
most ``BLOCK_CHARS`` characters, so any number of items can be tested.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chortle.llm.packed_text import LOWER_CODES, NOT_ALPHANUMERIC, blocks, mix64, span_hashes, word_spans
from chortle.sources.tables import read_table

WINDOW = 13
BLOCK_CHARS = 16_000_000

_MATCH = "struct<item_id: string, start: bigint, length: bigint>"
_SCHEMA = (
    "doc_id long, n_words long, mark long, "
    f"spans array<struct<start: bigint, stop: bigint>>, matches array<{_MATCH}>"
)


class TestSuffixes(NamedTuple):
    """All suffixes of the benchmark items that are long enough to hold a window."""

    words: np.ndarray  # word hashes of all items, each item followed by a 0
    at: np.ndarray  # where each suffix begins in ``words``
    need: np.ndarray  # words that an occurrence must share with the suffix
    item: np.ndarray  # index of its item
    openings: np.ndarray  # sorted hashes of the suffixes' first two words (one for one-word items)
    item_ids: list[str]


def _pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix64(first + second * np.uint64(0x9E3779B97F4A7C15))


def test_suffixes(items: pa.Table, window: int) -> TestSuffixes:
    """Word-hash suffixes of ``items`` (item_id string, text)."""
    words, at, need, item = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    size = 0
    for block in blocks(items["text"]):
        starts, ends, bounds = word_spans(block.data, block.offsets, NOT_ALPHANUMERIC)
        hashes = span_hashes(block.data, starts, ends, LOWER_CODES) | np.uint64(1)
        for k in range(block.last - block.first):
            own = hashes[bounds[k]: bounds[k + 1]]
            if len(own):
                n = max(len(own) - window + 1, 1)
                at.append(size + np.arange(n))
                need.append(np.full(n, min(window, len(own))))
                item.append(np.full(n, block.first + k))
                words += [own, np.zeros(1, np.uint64)]
                size += len(own) + 1
    words, at, need, item = map(np.concatenate, (words, at, need, item))
    second = np.where(need > 1, words[np.minimum(at + 1, max(size - 1, 0))], np.uint64(0)) if size else words
    return TestSuffixes(words, at, need, item, np.unique(_pairs(words[at], second)), items["item_id"].to_pylist())


def _among(values: np.ndarray, sorted_set: np.ndarray) -> np.ndarray:
    if len(sorted_set) == 0:
        return np.zeros(len(values), dtype=bool)
    return sorted_set[np.minimum(np.searchsorted(sorted_set, values), len(sorted_set) - 1)] == values


def suffix_array(words: np.ndarray, room: np.ndarray, at: np.ndarray, depth: int) -> np.ndarray:
    """Positions ``at`` sorted by their next ``depth`` words; ``room`` words remain in each one's document.

    Only suffixes that still tie are compared further, so text without
    repeats costs a few rounds.
    """
    group = np.zeros(len(at), dtype=np.int64)
    open_ = np.arange(len(at))
    for k in range(depth):
        if len(open_) == 0:
            break
        here = at[open_]
        word = np.where(room[here] > k, words[np.minimum(here + k, len(words) - 1)], np.uint64(0))
        order = np.lexsort((word, group[open_]))
        at[open_], word, owner = here[order], word[order], group[open_][order]
        new = np.ones(len(order), dtype=bool)
        new[1:] = (owner[1:] != owner[:-1]) | (word[1:] != word[:-1])
        group[open_] = open_[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
        single = new & np.append(new[1:], True)
        open_ = open_[~single]
    return at


def search(words: np.ndarray, room: np.ndarray, array: np.ndarray, test: TestSuffixes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(suffix, low, high): for each test suffix that occurs, its range in the suffix array."""
    which = np.arange(len(test.at))
    low, high = np.zeros(len(which), np.int64), np.full(len(which), len(array))
    found = []
    for k in range(int(test.need.max(initial=0))):
        wanted = test.words[test.at[which] + k]
        edges = []
        for strict in (False, True):
            a, b = low.copy(), high.copy()
            while np.any(a < b):
                mid = (a + b) >> 1
                here = array[np.minimum(mid, len(array) - 1)]
                word = np.where(room[here] > k, words[np.minimum(here + k, len(words) - 1)], np.uint64(0))
                right = ((word <= wanted) if strict else (word < wanted)) & (a < b)
                a, b = np.where(right, mid + 1, a), np.where(right | (a >= b), b, mid)
            edges.append(a)
        low, high = edges
        alive = low < high
        done = alive & (test.need[which] == k + 1)
        found.append((which[done], low[done], high[done]))
        rest = alive & ~done
        which, low, high = which[rest], low[rest], high[rest]
        if len(which) == 0:
            break
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (which, low, high)


def _occurrences(words, bounds, test: TestSuffixes) -> tuple[np.ndarray, np.ndarray]:
    """(position, suffix) of every place in the shard where a test suffix's window occurs."""
    if len(words) == 0 or len(test.at) == 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    room = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(words))
    following = np.where(room > 1, np.append(words[1:], np.uint64(0)), np.uint64(0))
    at = np.flatnonzero(_among(_pairs(words, following), test.openings) | _among(_pairs(words, np.uint64(0) * words), test.openings))
    array = suffix_array(words, room, at, int(test.need.max()))
    if len(array) == 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    suffix, low, high = search(words, room, array, test)
    counts = high - low
    slot = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return array[np.repeat(low, counts) + slot], np.repeat(suffix, counts)


def _runs(start: np.ndarray, stop: np.ndarray) -> Iterator[tuple[int, int]]:
    """Union of half-open spans sorted by start."""
    top = np.maximum.accumulate(stop)
    new = np.flatnonzero(np.append(True, start[1:] > top[:-1]))
    return zip(start[new].tolist(), top[np.append(new[1:], len(start)) - 1].tolist())


def _find(broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        test = broadcast.value
        for batch in batches:
            for block in blocks(batch.column(1)):
                starts, ends, bounds = word_spans(block.data, block.offsets, NOT_ALPHANUMERIC)
                words = span_hashes(block.data, starts, ends, LOWER_CODES) | np.uint64(1)
                n_docs = block.last - block.first
                spans, matches = [[] for _ in range(n_docs)], [[] for _ in range(n_docs)]
                place, suffix = _occurrences(words, bounds, test)
                if len(place):
                    owner = np.searchsorted(bounds, place, side="right") - 1
                    need = test.need[suffix]
                    order = np.argsort(place, kind="stable")
                    for d, (i, j) in _slices(owner[order]):
                        own = order[i:j]
                        local = place[own] - bounds[d]
                        spans[d] = [{"start": a, "stop": b} for a, b in _runs(local, local + need[own])]
                    # Occurrences that follow each other in item and document alike form one match.
                    shift = place - test.at[suffix]
                    order = np.lexsort((place, shift, test.item[suffix], owner))
                    own, item, shift, place = owner[order], test.item[suffix][order], shift[order], place[order]
                    new = np.ones(len(order), dtype=bool)
                    new[1:] = (own[1:] != own[:-1]) | (item[1:] != item[:-1]) | (shift[1:] != shift[:-1]) | (place[1:] != place[:-1] + 1)
                    first = np.flatnonzero(new)
                    last = np.append(first[1:], len(order)) - 1
                    length = place[last] - place[first] + need[order][last]
                    best: dict[tuple[int, int], tuple[int, int]] = {}
                    for d, q, p, n in zip(own[first].tolist(), item[first].tolist(), place[first].tolist(), length.tolist()):
                        best[d, q] = max(best.get((d, q), (0, 0)), (n, -(p - int(bounds[d]))))
                    for (d, q), (n, p) in best.items():
                        matches[d].append({"item_id": test.item_ids[q], "start": -p, "length": n})
                sums = np.concatenate([[np.uint64(0)], np.cumsum(words, dtype=np.uint64)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, n_docs), pa.array(np.diff(bounds)),
                     pa.array((sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64)),
                     pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))),
                     pa.array(matches, pa.list_(pa.struct([("item_id", pa.string()), ("start", pa.int64()), ("length", pa.int64())])))],
                    names=["doc_id", "n_words", "mark", "spans", "matches"],
                )

    return run


def _slices(owner: np.ndarray) -> Iterator[tuple[int, tuple[int, int]]]:
    edges = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
    for i, j in zip(edges.tolist(), np.append(edges[1:], len(owner)).tolist()):
        yield int(owner[i]), (i, j)


def benchmark_matches(docs: DataFrame, items: DataFrame, window: int = WINDOW, percent: int = 5,
                      id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, n_words, n_hit, matches, contaminated) for every row of ``docs``.

    ``items`` has item_id and text.  Words are runs of ASCII letters, digits and
    non-ASCII characters, letter case aside.  A document word is hit when it lies
    in an occurrence of ``window`` consecutive words of an item, or of a whole
    shorter item.  ``matches`` holds each found item once, with its longest
    verbatim match: first word and number of words.  A document is contaminated
    when at least ``percent`` hundredths of its words are hit, and one at least.
    Null and empty texts have no words and are clean; null, empty and repeated
    items are harmless, and items that share an id count as one in ``matches``.
    Repeated documents are each returned.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    items = items.select(F.col("item_id").cast("string"), "text").where(F.col("text").isNotNull())
    n_blocks = 1 + (items.select(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS
    found = None
    for k in range(n_blocks):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == k).toArrow()
        part = texts.mapInArrow(_find(spark.sparkContext.broadcast(test_suffixes(block, window))), _SCHEMA)
        found = part if found is None else found.unionByName(part)
    if n_blocks > 1:
        found = (
            found.groupBy("doc_id", "n_words", "mark")
            .agg(F.flatten(F.collect_list("spans")).alias("spans"), F.flatten(F.collect_list("matches")).alias("matches"),
                 F.count(F.lit(1)).alias("copies"))
            .withColumn("copy", F.explode(F.sequence(F.lit(1), (F.col("copies") / n_blocks).cast("int"))))
        )
    covered = F.aggregate(
        F.array_sort("spans"),
        F.struct(F.lit(0).cast("long").alias("stop"), F.lit(0).cast("long").alias("n")),
        lambda so_far, span: F.struct(
            F.greatest(so_far["stop"], span["stop"]).alias("stop"),
            (so_far["n"] + F.greatest(F.lit(0).cast("long"), span["stop"] - F.greatest(so_far["stop"], span["start"]))).alias("n"),
        ),
        lambda so_far: so_far["n"],
    )
    return found.select(
        "doc_id", "n_words", covered.alias("n_hit"), "matches",
    ).withColumn("contaminated", (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= percent * F.col("n_words")))


def without_contaminated(docs: DataFrame, items: DataFrame, window: int = WINDOW, percent: int = 5) -> DataFrame:
    """The rows of ``docs`` that aren't contaminated, with their columns.

    Rows are removed by doc_id; a row without one is kept.
    """
    bad = benchmark_matches(docs, items, window, percent).where("contaminated").select("doc_id").distinct()
    return docs.join(bad, docs["doc_id"] == bad["doc_id"], "left_anti")


def contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each of ``documents`` repeats ``benchmark`` items word for word."""
    found = benchmark_matches(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    ids = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item_id"])))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size(ids).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", ids), 256).alias("items_sha256"), "contaminated", "matches",
    )
