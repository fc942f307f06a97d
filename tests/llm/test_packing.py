"""Token ids equal the tokenizer's own, and packings are gapless, complete and tight."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from chortle.llm import packing
from chortle.llm.tokens import WordEncoder, tokenizer_json
from chortle.sources.tables import read_table

ODD_TEXTS = [  # made up to hit borders of the pre-tokenizer
    None, "", "  \n", "Don't stop. I'd've 'seen' (it's) rock'n'roll!!'s", "a.'s b,'t c 'll'd 3rd 12,5% x2y", "Éa… “quoted”. naïve—so",
    "éá.  x y\u0085z", "İstanbul ŉ ǅ ß ﬁ", "stop<|endoftext|>go <|ENDOFTEXT|> <|startoftext|>", "ⅷ ² x² ½a",
    "日本語。テスト 한국어 हिन्दी‍", "\x00 \x1c a\x1fb", "\U0001f600\U0001f600! ok", "word " * 5000, "x" * 9000, "a_b-c/d\\e @me #tag",
]


def test_ids_equal_the_tokenizers(spark, data_root):
    definition = tokenizer_json("word_bpe_49k.json")
    texts = ODD_TEXTS + [r["text"] for r in read_table(spark, str(data_root / "sf0.001"), "documents").collect()]
    encoder, tokenizer = WordEncoder(definition), Tokenizer.from_str(definition)
    n = 0
    for first, last, ids, bounds in encoder.encode(pa.array(texts)):
        for k in range(last - first):
            assert ids[bounds[k]: bounds[k + 1]].tolist() == tokenizer.encode(texts[first + k] or "", add_special_tokens=False).ids
            n += 1
    assert n == len(texts)


def test_best_fit_and_bound():
    rng = np.random.default_rng(1)
    for _ in range(50):
        lengths = rng.integers(1, 101, rng.integers(1, 200))
        sequence, offset, room = packing.best_fit(lengths, 100)
        assert room.min() >= 0 and np.array_equal(np.bincount(sequence, lengths), 100 - room)
        assert -(-lengths.sum() // 100) <= packing.least_sequences(lengths, 100) <= len(room)
    # Seven pieces over half a sequence can't share one, though their total fits in five.
    assert packing.least_sequences(np.full(7, 60), 100) == 7


@pytest.mark.parametrize("group_pieces", [packing.GROUP_PIECES, 100])
def test_packing_is_whole_and_tight(spark, monkeypatch, group_pieces):
    monkeypatch.setattr(packing, "GROUP_PIECES", group_pieces)
    definition = tokenizer_json("word_bpe_49k.json")
    rng = random.Random(2)
    rows = [(k, "word " * rng.randrange(120), "x") for k in range(400)] + [(1000, None, "x"), (1001, "a b", "x"), (1001, "a b", "x"), (None, "a", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length string")
    got = packing.pack_documents(docs, definition, capacity=64).collect()
    tokenizer = Tokenizer.from_str(definition)
    want = []
    for d, text, _ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        want += [(d, n, at, len(ids[at: at + 64]), zlib.crc32(np.array(ids[at: at + 64], "<u4").tobytes()))
                 for n, at in enumerate(range(0, len(ids), 64))]
    assert sorted(map(str, want)) == sorted(str(tuple(r)[:5]) for r in got)
    sequences = defaultdict(list)
    for r in got:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [0, *np.cumsum([n for _, n in parts])[:-1].tolist()] and sum(n for _, n in parts) <= 64
    assert len(sequences) <= 1.02 * packing.least_sequences(np.array([r["length"] for r in got]), 64) + 1


def test_sequences_hold_the_ids(spark):
    docs = spark.createDataFrame([(1, "a b c"), (2, "d")], "doc_id long, text string")
    rows = packing.packed_sequences(docs, tokenizer_json("word_bpe_49k.json"), capacity=16).collect()
    assert len(rows) == 1 and rows[0]["ids"].count(1) == 2 and len(rows[0]["ids"]) == 6
    assert packing.pack_documents(docs.limit(0), tokenizer_json("word_bpe_49k.json")).count() == 0


def test_repacks_until_nothing_is_saved(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_PIECES", 12)
    saved, pack_round = [], packing._pack_round

    def watched(pieces, capacity, step):
        packed = pack_round(pieces, capacity, step)
        if step:
            before, after = (x.select("step", "group", "number").distinct().count() for x in (pieces, packed))
            saved.append(before - after)
        return packed

    monkeypatch.setattr(packing, "_pack_round", watched)
    rng = random.Random(3)
    rows = [(k, 0, 0, rng.randrange(20, 60)) for k in range(9000)]
    got = packing.pack(spark.createDataFrame(rows, "doc_id long, copy long, piece int, length long"), 100)
    assert len(saved) > 4 and min(saved[:-1]) > 0
    full = got.groupBy("sequence_id").sum("length").collect()
    assert sum(r[1] for r in full) == sum(r[3] for r in rows) and max(r[1] for r in full) <= 100
