"""Similarity of sets of hashes that are made from texts where they are needed.

``sets`` is a function that cuts a string column into sets: it yields (first row,
last row, sorted distinct hashes, bounds) for runs of rows, where the set of a
run's row k is ``hashes[bounds[k]:bounds[k + 1]]``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chortle.llm.packed_text import BLOCK_BYTES

Sets = Callable[[pa.Array], Iterator[tuple[int, int, np.ndarray, np.ndarray]]]


def sketch_bits(hashes: np.ndarray, bounds: np.ndarray, words: int) -> np.ndarray:
    """A row of ``words`` 64-bit words for each set: every hash flips one bit."""
    n = len(bounds) - 1
    at = np.repeat(np.arange(n) * (64 * words), np.diff(bounds)) + ((hashes >> np.uint64(32)) % np.uint64(64 * words)).astype(np.int64)
    odd = (np.bincount(at, minlength=n * 64 * words) & 1).astype(np.uint8)
    return np.packbits(odd, bitorder="little").view(np.int64).reshape(n, words)


def parity_sketches(sets: Sets, words: int):
    """For ``mapInArrow`` over (id, text): the id, the size of its set and the words of its sketch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, hashes, bounds in sets(batch.column(1)):
                for k in range(0, last - first, 4096):
                    part = bounds[k: k + 4097]
                    bits = sketch_bits(hashes[part[0]: part[-1]], part - part[0], words)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(first + k, len(bits)), pa.array(np.diff(part).astype(np.int64)), *(pa.array(np.ascontiguousarray(w)) for w in bits.T)],
                        names=[batch.schema.names[0], "n", *(f"bits{w}" for w in range(words))])

    return run


def _rows_of(column: pa.Array, sets: Sets) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, row of each hash) of the sets of all rows."""
    hashes, rows = [np.zeros(0, dtype=np.uint64)], [np.zeros(0, dtype=np.int64)]
    for first, last, found, bounds in sets(column):
        hashes.append(found)
        rows.append(np.repeat(np.arange(first, last), np.diff(bounds)))
    return np.concatenate(hashes), np.concatenate(rows)


def similar_rows(sets: Sets, percent: int):
    """For ``mapInArrow`` over (a, b, text of a, text of b): the pairs (a, b) whose sets reach the similarity."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = pc.add(pc.binary_length(batch.column(2)), pc.binary_length(batch.column(3))).to_numpy(zero_copy_only=False)
            part = np.cumsum(size.astype(np.int64)) // BLOCK_BYTES
            edges = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1], [True]])) if len(part) else []
            for first, last in zip(edges[:-1], edges[1:]):
                pairs = batch.slice(first, last - first)
                (left, row), (right, other) = (_rows_of(pairs.column(c), sets) for c in (2, 3))
                hashes, row = np.concatenate([left, right]), np.concatenate([row, other])
                # The row's number takes the place of a hash's lowest bits, so that plain numbers are sorted.
                low = np.uint64(max(len(pairs).bit_length(), 1))
                found = (row.astype(np.uint64) << (np.uint64(64) - low)) | (hashes >> low)
                found.sort()
                twice = found[1:][found[1:] == found[:-1]] >> (np.uint64(64) - low)
                shared = np.bincount(twice.astype(np.int64), minlength=len(pairs))
                union = np.bincount(row, minlength=len(pairs)) - shared
                yield pairs.select(["a", "b"]).filter(pa.array(100 * shared >= percent * union))

    return run
