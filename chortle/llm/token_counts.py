"""Token counts that follow edits without encoding whole texts again.

A text is cut into leaves at borders where the pre-tokenizer always splits, so
the count of a text is the sum of its leaves' counts.  Each document keeps a
segment tree over its leaves, with the characters and tokens below every node.
An edit finds its leaves by descending the tree, takes in neighbours until both
ends are safe borders again, encodes only that stretch, and updates the sums on
the way up.
"""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How the byte-level tokenizer splits text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_CHARS = 512


def token_ranks(name: str = "byte_bpe_50k.tiktoken", folder: str | None = None) -> bytes:
    """The rank file ``name`` of a byte-level tokenizer in ``folder`` (default: $TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


@functools.lru_cache(maxsize=1)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("text", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens={})


def is_border(text: str, at: int) -> bool:
    """Whether the pre-tokenizer splits before ``at`` whatever stands around: a single space between words."""
    if at <= 0 or at >= len(text):
        return True
    return text[at] == " " and not text[at - 1].isspace() and at + 1 < len(text) and not text[at + 1].isspace()


def cut(text: str, leaf_chars: int = LEAF_CHARS) -> list[str]:
    """``text`` in leaves of ``leaf_chars`` characters or somewhat more, cut at borders only."""
    leaves, start = [], 0
    while start < len(text):
        at = start + leaf_chars
        while at < len(text) and not is_border(text, at):
            at = text.find(" ", at + 1)
            at = len(text) if at < 0 else at
        leaves.append(text[start:at])
        start = min(at, len(text))
    return leaves or [""]


class TokenTree:
    """A text's leaves under a binary tree of (characters, tokens) sums."""

    def __init__(self, text: str, encoder: tiktoken.Encoding, leaf_chars: int = LEAF_CHARS):
        self.encoder, self.leaf_chars, self.encoded_chars = encoder, leaf_chars, 0
        self._build(cut(text, leaf_chars))

    def _count(self, text: str) -> int:
        self.encoded_chars += len(text)
        return len(self.encoder.encode_ordinary(text))

    def _build(self, leaves: list[str], known: list[int] | None = None) -> None:
        self.leaves = leaves
        self.size = 1 << max(len(leaves) - 1, 0).bit_length()
        pad = [0] * (self.size - len(leaves))
        self.chars = [0] * self.size + [len(x) for x in leaves] + pad
        self.tokens = [0] * self.size + (known or [self._count(x) for x in leaves]) + pad
        for node in range(self.size - 1, 0, -1):
            self._sum(node)

    def _sum(self, node: int) -> None:
        self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
        self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]

    @property
    def n_tokens(self) -> int:
        return self.tokens[1]

    @property
    def text(self) -> str:
        return "".join(self.leaves)

    def _find(self, at: int) -> tuple[int, int]:
        """(leaf, its first character) that holds character ``at``, the last leaf for the end."""
        node, start = 1, 0
        while node < self.size:
            node *= 2
            if at >= start + self.chars[node] and self.chars[node + 1]:
                start += self.chars[node]
                node += 1
        return node - self.size, start

    def edit(self, start: int, length: int, replacement: str) -> None:
        """Replace ``length`` characters from ``start``; both are clipped to the text."""
        start = min(max(start, 0), self.chars[1])
        stop = min(start + max(length, 0), self.chars[1])
        low, at = self._find(start)
        high, end = self._find(stop)
        stretch = "".join(self.leaves[low: high + 1])
        stretch = stretch[: start - at] + replacement + stretch[stop - at:]
        # A border depends on the characters beside it: take in neighbours until both ends are borders.
        while low > 0 and not (self.leaves[low - 1] and len(stretch) > 1 and is_border(self.leaves[low - 1][-1] + stretch[:2], 1)):
            low -= 1
            stretch = self.leaves[low] + stretch
        last = len(self.leaves) - 1
        while high < last and not (stretch and len(self.leaves[high + 1]) > 1 and is_border(stretch[-1] + self.leaves[high + 1][:2], 1)):
            high += 1
            stretch += self.leaves[high]
        leaves = cut(stretch, self.leaf_chars)
        if len(leaves) > high - low + 1:
            # More leaves than places: the tree grows, every other leaf keeps its count.
            counts = self.tokens[self.size: self.size + len(self.leaves)]
            counts[low: high + 1] = [self._count(x) for x in leaves]
            self._build(self.leaves[:low] + leaves + self.leaves[high + 1:], counts)
            return
        leaves += [""] * (high - low + 1 - len(leaves))
        for leaf, text in enumerate(leaves, low):
            self.leaves[leaf] = text
            self.chars[self.size + leaf], self.tokens[self.size + leaf] = len(text), self._count(text)
        a, b = (self.size + low) // 2, (self.size + high) // 2
        while a:
            for node in range(a, b + 1):
                self._sum(node)
            a, b = a // 2, b // 2


def edited_token_counts(docs: DataFrame, edits: DataFrame, ranks: bytes) -> DataFrame:
    """(doc_id, n_tokens_before, n_tokens, n_chars, n_chars_encoded, n_edits) for every row of ``docs``.

    ``edits`` has doc_id, step, start, length and replacement; a document's edits
    apply one after the other by step (ties by start, length, replacement), each
    to the text the one before left.  Places are in characters and clipped to the
    text; null numbers count as 0 and a null replacement as empty.  A null text is
    empty.  Edits of unknown or null ids change nothing, and rows that repeat an
    id are each edited.  ``n_chars_encoded`` is what the edits made necessary to
    encode again.
    """
    fields = [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("step", "start", "length")]
    change = F.struct(*fields, F.coalesce("replacement", F.lit("")).alias("replacement"))
    changes = edits.groupBy(F.col("doc_id").cast("long").alias("of")).agg(F.array_sort(F.collect_list(change)).alias("changes"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding(shared.value)
        for batch in batches:
            rows = []
            for text, steps in zip(batch.column(1), batch.column(2)):
                tree = TokenTree(text.as_py() or "", encoder)
                before, first = tree.n_tokens, tree.encoded_chars
                steps = steps.as_py() or []
                for step in steps:
                    tree.edit(step["start"], step["length"], step["replacement"])
                rows.append((before, tree.n_tokens, tree.chars[1], tree.encoded_chars - first, len(steps)))
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(list(c), pa.int64()) for c in columns)],
                names=["doc_id", "n_tokens_before", "n_tokens", "n_chars", "n_chars_encoded", "n_edits"])

    return (
        texts.join(changes, texts["doc_id"] == changes["of"], "left").select("doc_id", "text", "changes")
        .mapInArrow(run, "doc_id long, n_tokens_before long, n_tokens long, n_chars long, n_chars_encoded long, n_edits long")
    )
