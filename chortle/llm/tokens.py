"""Token ids of whole texts, encoding each distinct word once per worker.

For tokenizers whose pre-tokenizer drops white space and splits letters from
punctuation, the ids of a text are those of its words in order.  Words are cut
at white space and between ASCII letters and ASCII punctuation other than the
apostrophe, borders that such a pre-tokenizer always keeps.  Texts that hold a
special token's string are encoded as they are.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from chortle.llm.packed_text import LOWER_CODES, WHITE_SPACE, blocks, span_hashes, word_spans

_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
_MARK = np.zeros(256, dtype=bool)
_MARK[[*range(0x21, 0x27), *range(0x28, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x7F)]] = True

# Distinct words whose ids a worker remembers before it starts afresh.
CACHED_WORDS = 500_000


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """The definition file ``name`` of a tokenizer in ``folder`` (default: $TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


class WordEncoder:
    """Encodes batches of texts with one tokenizer, remembering the ids of words."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        spec = json.loads(definition)
        suffix = spec["model"]["end_of_word_suffix"]
        vocabulary = spec["model"]["vocab"]
        self.special = [t["content"].encode() for t in spec["added_tokens"]]
        self.ends_word = np.zeros(max([*vocabulary.values(), *(t["id"] for t in spec["added_tokens"])]) + 1, dtype=bool)
        self.ends_word[[i for t, i in vocabulary.items() if t.endswith(suffix)]] = True
        self._forget()

    def _forget(self) -> None:
        self.slots: dict[int, int] = {}
        self.ids = np.zeros(1 << 16, dtype=np.uint32)
        self.starts = np.zeros(1 << 14, dtype=np.int64)
        self.n_ids = 0

    def _learn(self, hashes: list[int], words: list[str]) -> None:
        plain, odd = [], []
        for h, w in zip(hashes, words):
            # A word of letters only is one pre-token and ends in an end-of-word id.
            letters = w.isalpha() and (w.isascii() or unicodedata.normalize("NFC", w).lower().isalpha())
            (plain if letters else odd).append((h, w))
        joined = self.tokenizer.encode_batch_fast([" ".join(w for _, w in plain)], add_special_tokens=False)
        ids = np.array(joined[0].ids, dtype=np.uint32)
        stops = np.flatnonzero(self.ends_word[ids]) + 1
        if len(stops) != len(plain):
            raise ValueError("the tokenizer doesn't end every word with an end-of-word id")
        rest = [np.array(e.ids, dtype=np.uint32)
                for e in self.tokenizer.encode_batch_fast([w for _, w in odd], add_special_tokens=False)]
        ids = np.concatenate([ids, *rest])
        stops = np.concatenate([stops, (stops[-1] if len(stops) else 0) + np.cumsum([len(x) for x in rest], dtype=np.int64)])
        first = len(self.slots)
        if self.n_ids + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(max(len(self.ids), len(ids)), dtype=np.uint32)])
        if first + len(stops) + 1 > len(self.starts):
            self.starts = np.concatenate([self.starts, np.zeros(max(len(self.starts), len(stops) + 1), dtype=np.int64)])
        self.ids[self.n_ids: self.n_ids + len(ids)] = ids
        self.starts[first + 1: first + 1 + len(stops)] = self.n_ids + stops
        self.n_ids += len(ids)
        self.slots.update(zip([h for h, _ in plain + odd], range(first, first + len(stops))))

    def encode(self, column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """(first row, last row, ids, bounds) for runs of rows; null is empty."""
        for block in blocks(column):
            data = block.data
            starts, ends, _ = word_spans(data, block.offsets, WHITE_SPACE)
            turn = np.flatnonzero((_LETTER[data[:-1]] & _MARK[data[1:]]) | (_MARK[data[:-1]] & _LETTER[data[1:]])) + 1
            turn = np.setdiff1d(turn, block.offsets, assume_unique=False)
            starts, ends = np.sort(np.concatenate([starts, turn])), np.sort(np.concatenate([ends, turn]))
            bounds = np.searchsorted(starts, block.offsets)
            hashes, where, inverse = np.unique(span_hashes(data, starts, ends, LOWER_CODES), return_index=True, return_inverse=True)
            if len(self.slots) > CACHED_WORDS:
                self._forget()
            keys = hashes.tolist()
            known = np.fromiter(map(self.slots.get, keys, repeat(-1)), dtype=np.int64, count=len(keys))
            new = np.flatnonzero(known < 0)
            if len(new):
                raw = data.tobytes()
                at = where[new]
                fresh = hashes[new].tolist()
                self._learn(fresh, [raw[a:b].decode() for a, b in zip(starts[at].tolist(), ends[at].tolist())])
                known[new] = [self.slots[h] for h in fresh]
            slots = known[inverse]
            counts = self.starts[slots + 1] - self.starts[slots]
            sums = np.concatenate([[0], np.cumsum(counts)])
            ids = self.ids[np.arange(sums[-1]) + np.repeat(self.starts[slots] - sums[:-1], counts)]
            bounds = sums[bounds]
            if any(data.tobytes().find(s) >= 0 for s in self.special):
                ids, bounds = self._with_special(column, block, ids, bounds)
            yield block.first, block.last, ids, bounds

    def _with_special(self, column, block, ids, bounds):
        parts = []
        for k in range(block.last - block.first):
            raw = block.data[block.offsets[k]: block.offsets[k + 1]].tobytes()
            if any(s in raw for s in self.special):
                parts.append(np.array(self.tokenizer.encode(raw.decode(), add_special_tokens=False).ids, dtype=np.uint32))
            else:
                parts.append(ids[bounds[k]: bounds[k + 1]])
        return np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])])


_encoders: dict[int, WordEncoder] = {}


def word_encoder(definition: str) -> WordEncoder:
    """This worker's encoder for a tokenizer definition; tasks of one worker share it."""
    key = hash(definition)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = WordEncoder(definition)
    return _encoders[key]
