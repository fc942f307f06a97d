"""Ranked lexical search with range-maximum tables over posting lists.

Texts are read once and leave only the terms that queries use.  Each block of
documents then gets an inverted index: per term the documents that hold it and
their impact, which grows with the term's frequency and falls with the
document's length.  A sparse table over a posting list tells the place of the
largest impact in any range in constant time.

A query starts with the interval of all documents of a block.  The sum over its
terms of the largest impacts inside bounds the score of every document there.
The intervals with the best bounds go first: each is split at the document with
the largest single impact, which is scored, and the two parts are bounded anew.
What can't reach the best scores found so far is never looked at.  Intervals of
few documents are scored whole.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chortle.llm.packed_text import LOWER_CODES, NOT_ALPHANUMERIC, blocks, span_hashes, word_spans
from chortle.session import work_dir
from chortle.sources.tables import read_table

# Share of document length in the impact, in hundredths.
LENGTH_SHARE = 90
# Queries that one pass over the documents answers; more take further passes.
QUERIES_AT_ONCE = 5000
# Documents in a block, intervals looked at together, and documents scored whole.
BLOCK_DOCS, FRONTIER, LEAF_DOCS = 8192, 32, 64

_POSTINGS = "doc_id long, n_terms long, terms array<int>, counts array<int>"


def _terms(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, last row, term hashes, bounds) for runs of rows."""
    for block in blocks(column):
        starts, ends, bounds = word_spans(block.data, block.offsets, NOT_ALPHANUMERIC)
        yield block.first, block.last, span_hashes(block.data, starts, ends, LOWER_CODES), bounds


def query_terms(texts: list[str | None]) -> list[np.ndarray]:
    """Hashes of each text's distinct terms."""
    found = []
    for _, _, terms, bounds in _terms(pa.array(texts, pa.string())):
        found += [np.unique(terms[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
    return found


def _postings(vocabulary: np.ndarray):
    """Length of each document, and which of the vocabulary's terms it holds how often."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, terms, bounds in _terms(batch.column(1)):
                n = last - first
                at = np.minimum(np.searchsorted(vocabulary, terms), max(len(vocabulary) - 1, 0))
                known = np.flatnonzero(vocabulary[at] == terms) if len(vocabulary) else np.zeros(0, np.int64)
                doc = np.searchsorted(bounds, known, side="right") - 1
                pairs, counts = np.unique(doc * max(len(vocabulary), 1) + at[known], return_counts=True)
                doc, term = np.divmod(pairs, max(len(vocabulary), 1))
                stops = pa.array(np.searchsorted(doc, np.arange(n + 1)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, n), pa.array(np.diff(bounds).astype(np.int64)),
                     pa.ListArray.from_arrays(stops, pa.array(term.astype(np.int32))), pa.ListArray.from_arrays(stops, pa.array(counts.astype(np.int32)))],
                    names=["doc_id", "n_terms", "terms", "counts"])

    return run


class BlockIndex:
    """Posting lists of a block of documents, one after the other, under one sparse table of maxima."""

    def __init__(self, term: np.ndarray, doc: np.ndarray, impact: np.ndarray, n_docs: int):
        order = np.argsort(term * n_docs + doc, kind="stable")
        self.n_docs, self.keys = n_docs, (term * n_docs + doc)[order]
        self.doc, self.impact = doc[order], impact[order]
        # Row k holds, for every place, where the largest of the next 2**k impacts lies.
        self.best = [np.arange(len(order), dtype=np.int32)]
        longest = int(np.bincount(term).max()) if len(term) else 0
        while 2 << (len(self.best) - 1) <= longest:
            below, step = self.best[-1], 1 << (len(self.best) - 1)
            a, b = below[:-step], below[step:]
            self.best.append(np.where(self.impact[a] >= self.impact[b], a, b))
        width = len(order)
        self.table = np.zeros((len(self.best), width), dtype=np.int32)
        for k, row in enumerate(self.best):
            self.table[k, : len(row)] = row

    def places(self, terms: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """Where each document stands, or would, in each term's list: (documents, terms)."""
        return np.searchsorted(self.keys, terms * self.n_docs + docs[:, None])

    def largest(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Place of the largest impact in each non-empty range."""
        level = np.frexp((stop - start).astype(np.float64))[1] - 1
        a, b = self.table[level, start], self.table[level, stop - (1 << level)]
        return np.where(self.impact[a] >= self.impact[b], a, b)


class Best:
    """The ``k`` best (score, doc_id) seen so far: highest scores, equal ones by smallest id."""

    def __init__(self, k: int):
        self.k, self.scores, self.ids, self.least = k, np.zeros(0, np.int64), np.zeros(0, np.int64), 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.least
        if not good.any():
            return
        scores, ids = np.concatenate([self.scores, scores[good]]), np.concatenate([self.ids, ids[good]])
        order = np.lexsort((ids, -scores))[: self.k]
        self.scores, self.ids = scores[order], ids[order]
        if len(order) == self.k:
            self.least = int(self.scores[-1])


def search_block(index: BlockIndex, terms: np.ndarray, weights: np.ndarray, ids: np.ndarray, best: Best) -> None:
    """Bring ``best`` up to date with the documents of a block."""
    edges = index.places(terms, np.array([0, index.n_docs]))
    held = edges[0] < edges[1]
    terms, weights = terms[held], weights[held]
    if not len(terms):
        return

    def bounded(low, high, start, stop):
        """The intervals that may still matter, with their bounds and the document to split at."""
        some = start < stop
        top = index.largest(np.where(some, start, 0), np.where(some, stop, 1))
        worth = np.where(some, index.impact[top] * weights, 0)
        bound = worth.sum(axis=1)
        split = index.doc[top[np.arange(len(top)), worth.argmax(axis=1)]]
        keep = bound >= best.least
        return [x[keep] for x in (bound, low, high, start, stop, split)]

    waiting = bounded(np.array([0]), np.array([index.n_docs]), edges[:1, held], edges[1:, held])
    while len(waiting[0]):
        if len(waiting[0]) > FRONTIER:
            first = np.argpartition(-waiting[0], FRONTIER)
            now, waiting = [x[first[:FRONTIER]] for x in waiting], [x[first[FRONTIER:]] for x in waiting]
        else:
            now, waiting = waiting, [x[:0] for x in waiting]
        _, low, high, start, stop, split = now
        small = high - low <= LEAF_DOCS
        if small.any():
            # All postings of the short intervals, summed by document.
            a, n = start[small].ravel(), (stop - start)[small].ravel()
            place = np.arange(n.sum()) + np.repeat(a - (np.cumsum(n) - n), n)
            worth = index.impact[place] * np.repeat(np.broadcast_to(weights, start[small].shape).ravel(), n)
            docs, inverse = np.unique(index.doc[place], return_inverse=True)
            scores = np.zeros(len(docs), dtype=np.int64)
            np.add.at(scores, inverse, worth)
            best.add(scores, ids[docs])
        low, high, start, stop, split = (x[~small] for x in (low, high, start, stop, split))
        if len(low):
            at = index.places(terms, split)
            holds = (at < stop) & (index.doc[np.minimum(at, len(index.doc) - 1)] == split[:, None])
            best.add(np.where(holds, index.impact[np.minimum(at, len(index.doc) - 1)] * weights, 0).sum(axis=1), ids[split])
            parts = bounded(np.concatenate([low, split + 1]), np.concatenate([split, high]),
                            np.concatenate([start, at + holds]), np.concatenate([at, stop]))
            waiting = [np.concatenate(x) for x in zip(waiting, parts)]
        keep = waiting[0] >= best.least
        waiting = [x[keep] for x in waiting]


def _search(queries: list[tuple[np.ndarray, np.ndarray]], n_docs: int, n_terms: int, k: int):
    """(query, doc_id, score): the ``k`` best documents of a partition for each query."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [Best(k) for _ in queries]
        for batch in batches:
            for part in (batch.slice(a, BLOCK_DOCS) for a in range(0, len(batch), BLOCK_DOCS)):
                ids, length, terms = part.column(0).to_numpy(), part.column(1).to_numpy(), part.column(2)
                # Documents in order of length: neighbours have similar impacts, which keeps bounds close.
                order = np.argsort(length, kind="stable")
                rank = np.empty(len(order), dtype=np.int64)
                rank[order] = np.arange(len(order))
                doc = np.repeat(rank, np.diff(terms.offsets.to_numpy()))
                penalty = 8 * (100 - LENGTH_SHARE + LENGTH_SHARE * length[order] * n_docs // n_terms)
                count = part.column(3).flatten().to_numpy().astype(np.int64)
                index = BlockIndex(terms.flatten().to_numpy().astype(np.int64), doc, 1_000_000_000 * count // (1000 * count + penalty[doc]), len(ids))
                for (own, weights), best in zip(queries, found):
                    search_block(index, own, weights, ids[order], best)
        number = np.repeat(np.arange(len(queries)), [len(b.ids) for b in found])
        none = [np.zeros(0, np.int64)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(number, pa.int64()), pa.array(np.concatenate([b.ids for b in found] or none)), pa.array(np.concatenate([b.scores for b in found] or none))],
            names=["query", "doc_id", "score"])

    return run


def rank_documents(docs: DataFrame, queries: list[str | None], k: int = 10) -> DataFrame:
    """(query, doc_id, score): the ``k`` best documents for each text of ``queries``, numbered from 0.

    A term found in df of N documents weighs floor(1000 ln((2N + 2) / (2 df + 1))).
    The score sums, over a query's distinct terms, weight * impact, where impact =
    10**9 tf // (1000 tf + 8 m) and m is 10 plus 90 times the document's length over
    the mean.  Terms are runs of ASCII letters, digits and non-ASCII characters;
    A-Z are lower-cased.  Only scores above 0 count; equal ones go by smallest id.
    Null texts have no terms, and rows without an id count in the totals only.
    """
    spark = docs.sparkSession
    terms = query_terms(queries)
    vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *terms]))
    folder = work_dir(spark, "postings")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    texts.mapInArrow(_postings(vocabulary), _POSTINGS).where("n_terms > 0").write.parquet(folder)
    postings = spark.read.schema(_POSTINGS).parquet(folder)
    n_docs, n_terms = postings.agg(F.count(F.lit(1)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    # One row per term of the queries.
    holders = dict(postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders.get(t, 0) + 1))) for t in range(len(vocabulary))], dtype=np.int64)
    numbered = [(own, weight[own]) for own in (np.searchsorted(vocabulary, t) for t in terms)]
    best = Window.partitionBy("query").orderBy(F.col("score").desc(), "doc_id")
    return (
        postings.where("doc_id IS NOT NULL").mapInArrow(_search(numbered, n_docs, max(n_terms, 1), k), "query long, doc_id long, score long")
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    )


def search(docs: DataFrame, queries: DataFrame, k: int = 10, id_column: str = "item_id", text_column: str = "text") -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` best of ``docs`` for every row of ``queries``.

    Queries are taken in blocks of about ``QUERIES_AT_ONCE``, each with its own pass over
    ``docs``.  Rows that repeat a query id are each answered.  See ``rank_documents``.
    """
    spark = docs.sparkSession
    asked = queries.select(F.col(id_column).alias("item_id"), F.col(text_column).alias("text"))
    n_blocks = -(-asked.count() // QUERIES_AT_ONCE)
    out = spark.createDataFrame([], f"item_id {queries.schema[id_column].dataType.simpleString()}, rank int, doc_id long, score long")
    for b in range(n_blocks):
        rows = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == b).collect()
        names = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(rows)], f"query long, {out.schema['item_id'].simpleString().replace(':', ' ')}")
        found = rank_documents(docs, [r["text"] for r in rows], k)
        out = out.union(found.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))
    return out


def search_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best of ``documents`` for each ``benchmark`` item."""
    return search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
