"""Text column expressions: ASCII stripping, tokenising, stop-word removal."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character outside U+0000..U+007F; deleted, not replaced.
NON_ASCII = r"[^\x00-\x7F]"
# A token is a maximal run of lowercase ASCII letters, digits and underscore.
TOKEN = r"[a-z0-9_]+"


def strip_non_ascii(text: Column | str) -> Column:
    """Delete non-ASCII characters: 'Naïve' becomes 'Nave', emoji vanish."""
    return F.regexp_replace(F.col(text) if isinstance(text, str) else text, NON_ASCII, "")


def tokens(text: Column | str) -> Column:
    """Lowercase word tokens of ``text`` in order, repeats kept.

    Non-ASCII characters are deleted first, so letter case and accents never
    change the result; apostrophes and other punctuation split words.
    """
    return F.regexp_extract_all(F.lower(strip_non_ascii(text)), F.lit(TOKEN), 0)


def without_words(token_array: Column | str, words: Sequence[str]) -> Column:
    """``token_array`` with every element equal to one of ``words`` removed, order kept."""
    arr = F.col(token_array) if isinstance(token_array, str) else token_array
    if not words:
        return arr
    return F.filter(arr, lambda t: ~t.isin(list(words)))


def vocabulary_hits(token_array: Column | str, vocabulary: Sequence[str]) -> Column:
    """The distinct tokens that are vocabulary words (a hash-based intersection, O(tokens)).

    Presence tests then scan this short array instead of the whole review;
    it is built outside any lambda so Spark computes it once per row.
    """
    arr = F.col(token_array) if isinstance(token_array, str) else token_array
    return F.array_intersect(arr, F.array(*[F.lit(w) for w in vocabulary]))


def presence(token_array: Column | str, vocabulary: Sequence[str]) -> Column:
    """0/1 array, one entry per vocabulary word in order: 1 when it is among the tokens."""
    arr = F.col(token_array) if isinstance(token_array, str) else token_array
    if not vocabulary:
        return F.array().cast("array<int>")
    hits = vocabulary_hits(arr, vocabulary)
    return F.array(*[F.array_contains(hits, F.lit(w)).cast("int") for w in vocabulary])
