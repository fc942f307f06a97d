"""Vectorised word and window hashing over Arrow string columns, block by block.

Texts of a batch lie end to end in one byte buffer.  Work proceeds in blocks of
whole documents of about ``BLOCK_BYTES``, so temporary arrays stay small however
large a batch is; one document is never split.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 5  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values (splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def seeds(n: int, stream: int = 0) -> np.ndarray:
    """``n`` fixed pseudo-random unsigned 64-bit numbers."""
    return mix64(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(_BASE) + np.uint64(stream))


LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
BYTE_CODES = seeds(256)
LOWER_CODES = BYTE_CODES[LOWER]

# Bytes that separate words: ASCII white space.
WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True
# Bytes that are neither ASCII letters or digits nor part of a non-ASCII character.
# Upper-case letters count as letters: texts are lower-cased first.
NOT_ALPHANUMERIC = np.ones(256, dtype=bool)
NOT_ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False

_powers = np.ones(1, dtype=np.uint64)
_inverses = np.ones(1, dtype=np.uint64)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse, modulo 2**64."""
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, BLOCK_BYTES * 2)
        _powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(size - 1, _BASE, dtype=np.uint64)]), dtype=np.uint64)
        _inverses = np.cumprod(np.concatenate([[np.uint64(1)], np.full(size - 1, _INVERSE, dtype=np.uint64)]), dtype=np.uint64)
    return _powers[:n], _inverses[:n]


class Block(NamedTuple):
    """Whole documents ``first`` to ``last`` of a batch; ``offsets`` has one more entry than documents."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


def string_buffer(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a string column; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset: column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]: offsets[-1]], offsets - offsets[0]


def blocks(column: pa.Array | pa.ChunkedArray, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Runs of whole documents with about ``block_bytes`` of text each (one document at least)."""
    data, offsets = string_buffer(column)
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1
        last = min(max(last, first + 1), n)
        yield Block(first, last, data[offsets[first]: offsets[last]], offsets[first: last + 1] - offsets[first])
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, bounds): byte spans of all words; words of document d are ``bounds[d]:bounds[d + 1]``."""
    inside = np.zeros(len(data) + 1, dtype=bool)
    np.logical_not(separators[data], out=inside[:-1])
    starts, ends = inside.copy(), np.zeros(len(data) + 1, dtype=bool)
    starts[1:] &= ~inside[:-1]
    ends[1:] = inside[:-1] & ~inside[1:]
    # A document border inside a run of word bytes ends one word and starts another.
    borders = offsets[1:-1]
    borders = borders[(borders > 0) & (borders < len(data))]
    borders = borders[inside[borders] & inside[borders - 1]]
    starts[borders] = True
    ends[borders] = True
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
    return starts, ends, np.searchsorted(starts, offsets)


def span_hasher(data: np.ndarray, codes: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function of (starts, ends) that gives a 64-bit hash of each byte span; equal spans have equal hashes wherever they lie."""
    power, inverse = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(codes[data] * power[:-1], out=sums[1:])
    return lambda starts, ends: mix64((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """The hashes of byte spans by ``span_hasher``."""
    return span_hasher(data, codes)(starts, ends) if len(starts) else np.zeros(0, dtype=np.uint64)


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, bounds) of each document's runs of ``width`` words, in order.

    A document with some words but fewer than ``width`` has one shingle, its
    whole word sequence; one without words has none.
    """
    n_words = np.diff(bounds)
    counts = np.where(n_words >= width, n_words - width + 1, (n_words > 0).astype(n_words.dtype))
    out = np.concatenate([[0], np.cumsum(counts)])
    at = np.arange(out[-1]) - np.repeat(out[:-1] - bounds[:-1], counts)
    end = np.repeat(bounds[1:], counts)
    hashes = np.full(len(at), width, dtype=np.uint64)
    factor = seeds(width, 77)
    padded = np.concatenate([words, np.zeros(width, dtype=np.uint64)])
    for k in range(width):
        here = padded[at + k]
        hashes += np.where(at + k < end, here * (factor[k] | np.uint64(1)), np.uint64(k))
    return mix64(hashes), out
