"""A factorisation machine that scores the quality of texts.

Inputs of a score are the hashed words of the whole text, binned figures of its
structure (length, word length, shares of symbols, digits, repeats ...) and
binned numeric metadata columns.  Beside one weight per input, the model gives
each input a short vector; the products of these vectors weigh every pair of
inputs.  The sum over all pairs is had in linear time, since it is half of the
square of the sum minus the sum of the squares.

The model is fitted on a bounded random sample of labelled rows; scoring runs
over all rows where they lie.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from chortle.llm.columns import unused
from chortle.llm.packed_text import LOWER_CODES, WHITE_SPACE, blocks, mix64, seeds, shingle_hashes, span_hashes, word_spans
from chortle.sources.tables import read_table

WORD_SLOTS = 1 << 16
BINS = 24
RANK = 8
# Labelled rows in a training sample, on average.
SAMPLE_ROWS = 20_000
# Scores from here on count as good quality.
GOOD = 0.7

_CLASSES = {  # bytes whose share of the text is an input
    "symbols": b"#*$%&|<>", "digits": b"0123456789", "capitals": bytes(range(65, 91)), "punctuation": b".,;:!?'\"()-",
    "lines": b"\n", "non_ascii": bytes(range(128, 256)), "markup": b"{}[]=/\\_@~^`+",
}
_TABLES = []
for _members in _CLASSES.values():
    _flags = np.zeros(256, dtype=np.int32)
    _flags[list(_members)] = 1
    _TABLES.append(_flags)
_N_FIGURES = len(_CLASSES) + 5


class Inputs(NamedTuple):
    """Active inputs of a run of rows: row r has ``at[bounds[r]:bounds[r + 1]]`` with ``value``."""

    at: np.ndarray
    value: np.ndarray
    bounds: np.ndarray


def n_inputs(n_metadata: int) -> int:
    return WORD_SLOTS + BINS * (_N_FIGURES + n_metadata)


def _share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    # Square roots spread small shares over more bins.
    return np.minimum(BINS - 1, np.sqrt(part / np.maximum(whole, 1)) * BINS)


def _distinct(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    keys = np.unique(hashes ^ np.repeat(seeds(len(bounds) - 1, 3), np.diff(bounds)), return_index=True)[1]
    return np.bincount(np.searchsorted(bounds, keys, side="right") - 1, minlength=len(bounds) - 1)


def text_inputs(column: pa.Array, metadata: Sequence[np.ndarray]) -> Iterator[tuple[int, int, Inputs]]:
    """(first row, last row, inputs) for runs of rows; null texts are empty, null metadata is NaN."""
    for block in blocks(column):
        n = block.last - block.first
        starts, ends, bounds = word_spans(block.data, block.offsets, WHITE_SPACE)
        words = span_hashes(block.data, starts, ends, LOWER_CODES)
        n_words, n_bytes = np.diff(bounds), np.diff(block.offsets)
        letters = np.concatenate([[0], np.cumsum(ends - starts)])
        letters = letters[bounds[1:]] - letters[bounds[:-1]]
        triples, triple_bounds = shingle_hashes(words, bounds, 3)
        figures = [
            np.log2(n_words + 1) * 1.5, 1.5 * letters / np.maximum(n_words, 1), np.log2(n_bytes + 1),
            _share(n_words - _distinct(words, bounds), n_words),
            _share(np.diff(triple_bounds) - _distinct(triples, triple_bounds), n_words),
        ]
        for flags in _TABLES:
            sums = np.concatenate([[0], np.cumsum(flags[block.data])])
            figures.append(_share(sums[block.offsets[1:]] - sums[block.offsets[:-1]], n_bytes))
        for values in metadata:
            own = values[block.first: block.last]
            figures.append(np.where(np.isfinite(own), 1 + np.log2(np.maximum(np.nan_to_num(own), 0) + 1), 0))
        binned = np.clip(np.stack(figures, axis=1), 0, BINS - 1).astype(np.int64)
        binned += WORD_SLOTS + BINS * np.arange(binned.shape[1])
        owner = np.repeat(np.arange(n), n_words)
        seen = np.unique(owner * WORD_SLOTS + (words % np.uint64(WORD_SLOTS)).astype(np.int64))
        owner = seen // WORD_SLOTS
        counts = np.bincount(owner, minlength=n)
        width = binned.shape[1]
        out = np.concatenate([[0], np.cumsum(counts + width)])
        at, value = np.zeros(out[-1], np.int64), np.ones(out[-1], np.float32)
        place = np.arange(len(seen)) + width * (owner + 1)
        at[place] = seen % WORD_SLOTS
        value[place] = (1 / np.sqrt(np.maximum(counts, 1)))[owner]
        at[(out[:-1, None] + np.arange(width)).ravel()] = binned.ravel()
        yield block.first, block.last, Inputs(at, value, out)


class Model(NamedTuple):
    bias: float
    weights: np.ndarray
    factors: np.ndarray


def _margins(model: Model, x: Inputs) -> tuple[np.ndarray, np.ndarray]:
    """The machine's output of each row and the sums of its factor vectors."""
    at = x.bounds[:-1]
    scaled = model.factors[x.at] * x.value[:, None]
    sums = np.add.reduceat(scaled, at, axis=0)
    pairs = 0.5 * (sums**2 - np.add.reduceat(scaled**2, at, axis=0)).sum(axis=1)
    return model.bias + np.add.reduceat(model.weights[x.at] * x.value, at) + pairs, sums


def score_rows(model: Model, x: Inputs) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(_margins(model, x)[0], -30, 30).astype(np.float64)))


def fit(rows: list[tuple[np.ndarray, np.ndarray, int]], size: int, epochs: int = 8, batch: int = 128,
        rate: float = 0.05, decay: float = 1e-4) -> Model:
    """Logistic loss with per-input (AdaGrad) steps over ``rows`` of (inputs, values, label)."""
    rng = np.random.default_rng(7)
    labels = np.array([r[2] for r in rows], dtype=np.float32)
    share = float(np.clip(labels.mean() if len(rows) else 0.5, 0.01, 0.99))
    bias, weights = float(np.log(share / (1 - share))), np.zeros(size, np.float32)
    factors = rng.normal(0, 0.02, (size, RANK)).astype(np.float32)
    seen_w, seen_f = np.full(size, 1e-3, np.float32), np.full((size, RANK), 1e-3, np.float32)
    for _ in range(epochs):
        order = rng.permutation(len(rows))
        for i in range(0, len(order), batch):
            own = order[i: i + batch]
            counts = np.array([len(rows[r][0]) for r in own])
            x = Inputs(np.concatenate([rows[r][0] for r in own]), np.concatenate([rows[r][1] for r in own]),
                       np.concatenate([[0], np.cumsum(counts)]))
            margin, sums = _margins(Model(bias, weights, factors), x)
            error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[own]).astype(np.float32)
            each = np.repeat(error, counts) * x.value
            slots, inverse = np.unique(x.at, return_inverse=True)
            order_in = np.argsort(inverse, kind="stable")
            edges = np.searchsorted(inverse[order_in], np.arange(len(slots)))
            push = each[:, None] * (np.repeat(sums, counts, axis=0) - factors[x.at] * x.value[:, None])
            step_w = np.add.reduceat(each[order_in], edges) / len(own) + decay * weights[slots]
            step_f = np.add.reduceat(push[order_in], edges, axis=0) / len(own) + decay * factors[slots]
            seen_w[slots] += step_w**2
            seen_f[slots] += step_f**2
            weights[slots] -= rate * step_w / np.sqrt(seen_w[slots])
            factors[slots] -= rate * step_f / np.sqrt(seen_f[slots])
            bias -= rate * 0.1 * float(error.mean())
    return Model(bias, weights, factors)


def _metadata(batch: pa.RecordBatch, names: Sequence[str]) -> list[np.ndarray]:
    return [batch.column(name).cast(pa.float64()).to_numpy(zero_copy_only=False) for name in names]


def train(docs: DataFrame, labels: DataFrame, metadata: Sequence[str] = ("n_chars",), sample_rows: int = SAMPLE_ROWS) -> Model:
    """A model of ``labels`` (doc_id, label 0 or 1), fitted on about ``sample_rows`` of them.

    The sample is drawn by a hash of the id, so it is the same in every run.
    Rows without a label, id or document are passed over.  Without any usable
    label the model answers 0.5 everywhere.
    """
    labels = labels.where("doc_id IS NOT NULL AND label IN (0, 1)").select(F.col("doc_id").alias("of"), F.col("label").cast("int").alias("label"))
    share = min(1.0, sample_rows / max(labels.count(), 1))
    drawn = labels.where(F.pmod(F.xxhash64("of"), F.lit(1_000_003)) < F.lit(share * 1_000_003)).dropDuplicates(["of"])
    # At most about sample_rows pairs of numbers, so the texts need not move.
    of, label = unused(docs, "of"), unused(docs, "label")
    drawn = drawn.select(F.col("of").alias(of), F.col("label").alias(label))
    rows = docs.join(F.broadcast(drawn), docs["doc_id"] == drawn[of]).select(F.col(label).alias("label"), "text", *metadata)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, x in text_inputs(batch.column(1), _metadata(batch, metadata)):
                offsets = pa.array(x.bounds.astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), pa.ListArray.from_arrays(offsets, pa.array(x.at.astype(np.int32))),
                     pa.ListArray.from_arrays(offsets, pa.array(x.value))], names=["label", "at", "value"])

    sample = rows.mapInArrow(run, "label int, at array<int>, value array<float>").toArrow()
    sample = [(a.values.to_numpy(), v.values.to_numpy(), y.as_py())
              for a, v, y in zip(sample["at"], sample["value"], sample["label"])]
    sample.sort(key=lambda r: (int(r[0].sum()), len(r[0]), r[2]))  # the order of tasks must not matter
    model = fit(sample, n_inputs(len(metadata)))
    return model if sample else model._replace(bias=0.0, factors=model.factors * 0)


def score(docs: DataFrame, model: Model, metadata: Sequence[str] = ("n_chars",)) -> DataFrame:
    """``docs`` with quality_score, 0 to 1 and higher for better texts.

    Null and empty texts are scored too, by their structure and metadata; null
    metadata is an input of its own.  A column named quality_score is replaced.
    """
    docs = docs.drop("quality_score")
    names = docs.columns
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [score_rows(shared.value, x) for _, _, x in text_inputs(batch.column("text"), _metadata(batch, metadata))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(scores) if scores else np.zeros(0))],
                                             names=[*names, "quality_score"])

    schema = StructType([*docs.schema.fields, StructField("quality_score", DoubleType())])
    return docs.mapInArrow(run, schema)


def held_out(doc_id: Column) -> Column:
    """A quarter of all ids, kept away from training to measure the model."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def train_on_labels(spark: SparkSession, docs: DataFrame, tables_dir: str) -> Model:
    """The quality model of ``labels`` over ``docs``, held-out ids aside."""
    labels = read_table(spark, tables_dir, "labels").where(~held_out(F.col("doc_id")))
    return train(docs, labels.select("doc_id", F.col("quality").alias("label")))


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of each of ``documents``, and whether its label was held out of training."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "n_chars")
    scored = score(docs, train_on_labels(spark, docs, tables_dir))
    return scored.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
                         F.col("quality_score").alias("score"), (F.col("quality_score") >= GOOD).cast("int").alias("predicted"))
