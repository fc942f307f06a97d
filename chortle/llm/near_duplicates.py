"""Near-duplicate documents by MinHash with tensored banding and exact verification.

A document is the set of its distinct word shingles.  Two documents are linked
when the Jaccard similarity of their sets reaches the threshold; connected
documents form one component.

*Tensored banding.*  Instead of computing fresh hash values for every banding
table, two small collections of ``m`` sub-keys are computed per document (each
sub-key joins two MinHash values) and each of the ``m * m`` pairs of sub-keys is
the key of one table: 28 MinHash values serve 49 tables of four values each.

Documents with equal texts are folded into one node before any banding, so
exact copies cost one row.  A node is named by the hash of its text, which every
task can tell without a join.  Inside a bucket each node is paired with its
neighbours in an order given by further MinHash values, and with the bucket's
first node, never with all others.  Each node is then compared in full with the
partner it meets in most tables.  ``close_gaps`` finds every link between
components that this leaves out (see there).

Shingle sets are larger than the texts they come from, so they never travel:
each task makes the sets it needs from the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chortle.llm.packed_text import LOWER_CODES, WHITE_SPACE, blocks, seeds, shingle_hashes, span_hashes, word_spans
from chortle.llm.picked import picked_rows
from chortle.llm.set_pairs import similar_rows
from chortle.llm.stored import stored
from chortle.operators.graph import component_roots
from chortle.session import shared_dir
from chortle.sources.tables import read_table

# Sub-keys in each of the two collections, and MinHash values in a sub-key.  A
# pair at similarity 0.8 shares no table with probability 2 * (1 - 0.8**2)**7,
# one in 600; ``close_gaps`` finds those too.
SUB_KEYS = 7
VALUES_PER_SUB_KEY = 2
# Words of 64 bits in the sketch of a set: each shingle flips one bit.
SKETCH_WORDS = 32


def document_sets(column: pa.Array, width: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, last row, sorted distinct shingle hashes, bounds) for runs of rows."""
    for block in blocks(column):
        starts, ends, bounds = word_spans(block.data, block.offsets, WHITE_SPACE)
        words = span_hashes(block.data, starts, ends, LOWER_CODES)
        hashes, bounds = shingle_hashes(words, bounds, width)
        owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        order = np.argsort(hashes, kind="stable")
        order = order[np.argsort(owner[order], kind="stable")]
        hashes, owner = hashes[order], owner[order]
        new = np.ones(len(hashes), dtype=bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
        yield block.first, block.last, hashes[new], np.searchsorted(owner[new], np.arange(len(bounds)))


def _signatures(width: int):
    n_values = 2 * SUB_KEYS * VALUES_PER_SUB_KEY
    factors = seeds(n_values, 11) | np.uint64(1)
    shifts = seeds(n_values, 12)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for first, last, hashes, bounds in document_sets(batch.column(1), width):
                counts = np.diff(bounds)
                full = np.flatnonzero(counts)
                at = bounds[:-1][full]
                keys = np.zeros((last - first, 2 * SUB_KEYS), dtype=np.uint64)
                if len(full):
                    for k in range(n_values):
                        least = np.minimum.reduceat((hashes ^ shifts[k]) * factors[k], at)
                        keys[full, k // VALUES_PER_SUB_KEY] = keys[full, k // VALUES_PER_SUB_KEY] * factors[0] + least
                flat = pa.array(keys.view(np.int64).ravel())
                sketch = np.zeros((last - first) * SKETCH_WORDS, dtype=np.uint64)
                word = np.repeat(np.arange(last - first), counts) * SKETCH_WORDS + (hashes % np.uint64(SKETCH_WORDS)).astype(np.int64)
                np.bitwise_xor.at(sketch, word, np.uint64(1) << (hashes >> np.uint64(58)))
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(first, last - first), batch.column(2).slice(first, last - first), pa.array(counts.astype(np.int64)),
                     pa.ListArray.from_arrays(pa.array(np.arange(last - first + 1, dtype=np.int32) * (2 * SUB_KEYS)), flat),
                     pa.ListArray.from_arrays(pa.array(np.arange(last - first + 1, dtype=np.int32) * SKETCH_WORDS), pa.array(sketch.view(np.int64)))],
                    names=["doc_id", "node", "n_shingles", "sub_keys", "sketch"],
                )

    return run


def candidate_pairs(nodes: DataFrame, percent: int) -> DataFrame:
    """(a, b) with a < b: for each b the bucket neighbour met in most tables, of those whose set sizes allow the threshold."""
    half = F.lit(SUB_KEYS)
    tables = (
        nodes.select("node", "n_shingles", F.slice("sub_keys", F.lit(1), half).alias("left"),
                     F.slice("sub_keys", half + 1, half).alias("right"))
        .select("node", "n_shingles", "right", F.posexplode("left").alias("i", "x"))
        .select("node", "n_shingles", "right", "i", "x", F.posexplode("right").alias("j", "y"))
        .select("node", "n_shingles", F.xxhash64("i", "j", "x", "y").alias("bucket"),
                F.element_at("right", (F.col("j") + 1) % half + 1).alias("place"))
    )
    order = Window.partitionBy("bucket").orderBy("place", "node")
    me = F.struct("node", "n_shingles")
    near = tables.select("node", "n_shingles", F.lag(me).over(order).alias("previous"),
                         F.first(me).over(order).alias("pivot"))
    return (
        near.where(F.col("previous").isNotNull())
        .select("node", "n_shingles", F.explode(F.array("previous", "pivot")).alias("other"))
        .where((F.col("other.node") != F.col("node"))
               & (100 * F.least("n_shingles", "other.n_shingles") >= percent * F.greatest("n_shingles", "other.n_shingles")))
        .select(F.least("node", "other.node").alias("a"), F.greatest("node", "other.node").alias("b"))
        .groupBy("a", "b").agg(F.count(F.lit(1)).alias("n_tables"))
        .groupBy("b").agg(F.max(F.struct("n_tables", "a")).alias("best"))
        .select("best.a", "b")
    )


def likely_pairs(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of nodes that their sketches don't rule out, with a document of each: doc_id_a and doc_id_b."""
    # The first document of each node stands for all its copies.
    for c in ("a", "b"):
        pairs = pairs.join(nodes.select(F.col("node").alias(c), *(F.col(x).alias(f"{x}_{c}") for x in ("doc_id", "n_shingles", "sketch"))), c)
    # Each bit that differs stands for a shingle that only one set has, so no similar pair is lost here.
    differ = F.aggregate(F.zip_with("sketch_a", "sketch_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, x: n + x)
    pairs = pairs.where((100 + percent) * differ <= (100 - percent) * (F.col("n_shingles_a") + F.col("n_shingles_b")))
    return stored(pairs.select("a", "b", "doc_id_a", "doc_id_b"), "pairs")


def similar_pairs(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The likely pairs (a, b) of nodes whose full sets reach the similarity threshold."""
    ends = pairs.select(F.explode(F.array(*(F.struct(F.col(f"doc_id_{c}").alias("doc_id"), F.col(c).alias("node")) for c in ("a", "b")))).alias("end"))
    # Few documents have a partner; only these send their texts.
    found = stored(picked_rows(texts, ends.select("end.*").distinct()).select("node", "text").dropDuplicates(["node"]), "pair-texts")
    left, right = (found.select(F.col("node").alias(c), F.col("text").alias(f"text_{c}")) for c in ("a", "b"))
    both = pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b")
    return both.mapInArrow(similar_rows(partial(document_sets, width=width), percent), "a long, b long")


RARITY_SLOTS = 1 << 18
# Rare shingles that two sets must share to be paired.  Unlike texts often share one, but hardly ever so many.
RARE_SHARED = 4


def _slot_counts(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(RARITY_SLOTS, dtype=np.int64)
        for batch in batches:
            for block in blocks(batch.column(0)):
                starts, ends, bounds = word_spans(block.data, block.offsets, WHITE_SPACE)
                hashes, _ = shingle_hashes(span_hashes(block.data, starts, ends, LOWER_CODES), bounds, width)
                counts += np.bincount((hashes >> np.uint64(46)).astype(np.int64), minlength=RARITY_SLOTS)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["slot", "n"])

    return run


def _rare_shingles(commonness: np.ndarray, width: int, percent: int):
    """Each set's rarest shingles: so many that a similar set must share one of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            # Copies within a task add nothing.
            new = [node not in seen and not seen.add(node) for node in batch.column(0).to_pylist()]
            batch = batch.filter(pa.array(new, pa.bool_()))
            for first, _, hashes, bounds in document_sets(batch.column(1), width):
                sizes = np.diff(bounds)
                owner = np.repeat(np.arange(len(sizes)), sizes)
                # Hashes are in order within a set, so a stable sort breaks ties by hash.
                order = np.argsort((owner << 40) + commonness[(hashes >> np.uint64(46)).astype(np.int64)], kind="stable")
                place = np.arange(len(hashes)) - np.repeat(bounds[:-1], sizes)
                # Similar sets share at least t of either, so one of the first (1 - t) + 1, and another for each one more.
                keep = place < np.repeat((sizes * (100 - percent)) // 100 + RARE_SHARED, sizes)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(first + owner[keep])), pa.array(np.repeat(sizes, sizes)[keep].astype(np.int32)),
                     pa.array(hashes[order][keep].view(np.int64)), pa.array(place[keep].astype(np.int32))],
                    names=["node", "n_shingles", "shingle", "place"],
                )

    return run


def close_gaps(texts: DataFrame, roots: DataFrame, width: int, percent: int) -> DataFrame:
    """Pairs (a, b) of nodes in different components that may still be similar.

    Bucket neighbours show nearly all links, but a document at the edge of a
    large group may be similar to a few members only and never stand beside
    one, and a short page may stand among longer ones that hold its passage.
    So ``texts`` has every node, whether or not it has a neighbour.  Similar
    sets share ``RARE_SHARED`` of their rarest shingles under any fixed order of
    shingles, or all they share, so nodes of different components that do are paired.  The order comes from
    a table of ``RARITY_SLOTS`` counters over the shingles, which bounds what the
    driver holds; its precision affects speed only.
    """
    commonness = np.zeros(RARITY_SLOTS, dtype=np.int64)
    for slot, n in texts.select("text").mapInArrow(_slot_counts(width), "slot long, n long").groupBy("slot").agg(F.sum("n")).collect():
        commonness[slot] = n
    # One shuffle by shingle serves the count and the join: most rare shingles have one node and go no further.
    rare = texts.select("node", "text").mapInArrow(
        _rare_shingles(commonness, width, percent), "node long, n_shingles int, shingle long, place int"
    ).where("shingle IS NOT NULL").repartition("shingle")
    # It takes all columns, or Spark would shuffle the count's own apart.
    row = F.struct("node", "n_shingles", "place")
    met = rare.groupBy("shingle").agg(F.min(row).alias("low"), F.max(row).alias("high")).where("low.node < high.node").select("shingle")
    rare = (
        rare.join(met, "shingle").join(roots.withColumnRenamed("id", "node"), "node", "left")
        .select("node", "n_shingles", "shingle", "place", F.coalesce("component", "node").alias("component")).distinct()
    )
    rare = stored(rare, "rare")
    # Only shingles met in more than one component can join two.
    spread = rare.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    rare = rare.join(spread.where("low < high").select("shingle"), "shingle")
    other = rare.select("shingle", *(F.col(c).alias(f"{c}_y") for c in ("node", "n_shingles", "place", "component")))
    # Before their first shared shingle the two sets have nothing in common, so
    # what follows it bounds the overlap; before a later one they share what counts here.
    most = F.least(F.col("n_shingles") - F.col("place"), F.col("n_shingles_y") - F.col("place_y")) + (RARE_SHARED - 1)
    # Small sets may have fewer shingles in common and still be similar.
    enough = F.least(F.lit(RARE_SHARED), F.ceil(percent * F.greatest("n_shingles", "n_shingles_y") / 100))
    return (
        rare.join(other, "shingle")
        .where((F.col("component") < F.col("component_y"))
               & ((100 + percent) * most >= percent * (F.col("n_shingles") + F.col("n_shingles_y"))))
        .select(F.least("node", "node_y").alias("a"), F.greatest("node", "node_y").alias("b"), enough.cast("int").alias("enough"))
        .groupBy("a", "b", "enough").agg(F.count(F.lit(1)).alias("n")).where("n >= enough").select("a", "b")
    )


def _apart(pairs: DataFrame, roots: DataFrame) -> DataFrame:
    """The pairs (a, b) whose ends are in different components, with these: low and high."""
    for c in ("a", "b"):
        pairs = pairs.join(roots.select(F.col("id").alias(c), F.col("component").alias(f"in_{c}")), c, "left")
    ends = [F.coalesce(f"in_{c}", c) for c in ("a", "b")]
    return pairs.withColumns({"low": F.least(*ends), "high": F.greatest(*ends)}).where("low < high").drop("in_a", "in_b")


def near_duplicate_components(docs: DataFrame, width: int = 5, percent: int = 80,
                              id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs``.

    ``width`` is the number of words in a shingle and ``percent`` the least
    Jaccard similarity of linked documents, in hundredths.  ``component_id`` is
    the smallest id reachable over links, and ``kept`` marks that document.
    Letter case (A-Z) doesn't matter; words are separated by white space.
    A text with fewer words than ``width`` is one shingle.  A null, empty or
    blank text has none, is linked with nothing and is kept; so is a row
    without an id.  Rows that repeat an id are each returned and labelled.
    """
    shared_dir(docs.sparkSession)
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"), F.xxhash64(text_column).alias("node"))
    signed = stored(texts.mapInArrow(_signatures(width), "doc_id long, node long, n_shingles long, sub_keys array<long>, sketch array<long>"), "signatures")
    linked = signed.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
    nodes = stored(linked.groupBy("node").agg(F.min(F.struct("doc_id", "n_shingles", "sub_keys", "sketch")).alias("first")).select("node", "first.*"), "nodes")
    texts = texts.where("doc_id IS NOT NULL AND text IS NOT NULL")
    links = similar_pairs(likely_pairs(candidate_pairs(nodes, percent), nodes, percent), texts, width, percent)
    roots = component_roots(links.select(F.col("a").alias("src"), F.col("b").alias("dst")))
    late = likely_pairs(close_gaps(texts, roots, width, percent), nodes, percent)
    # One link joins two components. So each component is compared with one other first, and all pairs that are
    # still apart after that; a large group of similar texts then needs few comparisons.
    for one_each in (True, False):
        apart = _apart(late, roots)
        if one_each:
            apart = apart.groupBy("high").agg(F.min(F.struct("low", *late.columns)).alias("pair")).select("pair.*")
        stars = roots.select(F.col("id").alias("src"), F.col("component").alias("dst"))
        roots = component_roots(stars.union(similar_pairs(stored(apart.select(*late.columns), "pairs"), texts, width, percent)))
    placed = (
        nodes.join(roots.withColumnRenamed("id", "node"), "node", "left")
        .select("node", "doc_id", F.coalesce("component", "node").alias("component"))
    )
    least = placed.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    labels = placed.join(least, "component").select("node", "component_id")
    return (
        signed.select("doc_id", "node", "n_shingles").join(labels, "node", "left")
        .select("doc_id", "n_shingles",
                F.when((F.col("n_shingles") == 0) | F.col("doc_id").isNull(), F.col("doc_id"))
                .otherwise(F.col("component_id")).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def near_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of ``documents`` on two-word shingles at similarity 0.8."""
    return near_duplicate_components(read_table(spark, tables_dir, "documents"), width=2, percent=80)
