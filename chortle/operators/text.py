"""Tokens, stop words, token counts and the vocabulary of the classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chortle.functions import text as T

VOCABULARY_SIZE = 50


def stop_word_list(stop_words: DataFrame, column: str = "word") -> list[str]:
    """The stop list as Python strings; it is a reference table of a language, not a table of data."""
    rows = stop_words.select(column).distinct().collect()
    return sorted(r[0] for r in rows if r[0] is not None)


def strip_non_ascii(reviews: DataFrame) -> DataFrame:
    """(review_id, text) with every non-ASCII character deleted."""
    return reviews.select("review_id", T.strip_non_ascii("text").alias("text"))


def tokenize_reviews(reviews: DataFrame) -> DataFrame:
    """(review_id, tokens): lowercase ASCII word tokens in text order."""
    return reviews.select("review_id", T.tokens("text").alias("tokens"))


def remove_stopwords(tokenized: DataFrame, stop_words: list[str]) -> DataFrame:
    """``tokens`` without stop words, order and repeats of the rest kept."""
    return tokenized.withColumn("tokens", T.without_words("tokens", stop_words))


def token_frequencies(texts: DataFrame, stop_words: list[str]) -> DataFrame:
    """(token, freq): occurrences of every non-stop token over the rows' texts.

    Counts occurrences, not documents.  Tokens are exploded and counted with a
    partial aggregate, so frequent tokens combine before the shuffle.
    """
    tok = texts.select(F.explode(T.tokens("text")).alias("token"))
    if stop_words:
        tok = tok.where(~F.col("token").isin(stop_words))
    return tok.groupBy("token").agg(F.count(F.lit(1)).alias("freq"))


def word_signals(reviews: DataFrame, stop_words: list[str], vote: str = "funny") -> DataFrame:
    """(token, n_reviews, mean_funny, r): how each word's presence goes with the votes.

    r is the Pearson correlation between a word being in a review (1 or 0) and
    the review's votes, over all reviews whose vote isn't null.  Reviews without
    the word are never written out: with a share p of reviews holding the word,
    r = (mean with the word - mean of all) / deviation of all * sqrt(p / (1 - p)).
    It is 0 when every review has the word or all votes are equal.
    """
    votes = F.col("votes").getField(vote)
    known = reviews.where(votes.isNotNull())
    of_all = known.agg(F.struct(
        F.count(F.lit(1)).alias("n"), F.avg(votes).alias("mean"), F.stddev_pop(votes).alias("deviation"),
        (F.min(votes) == F.max(votes)).alias("constant"),
    ).alias("of_all")).scalar()
    words = known.select(votes.alias("vote"), F.explode(F.array_distinct(T.tokens("text"))).alias("token"))
    if stop_words:
        words = words.where(~F.col("token").isin(stop_words))
    per_word = words.groupBy("token").agg(F.count(F.lit(1)).alias("n_reviews"), F.avg("vote").alias("mean_funny"))
    n, share = F.col("of_all.n"), F.col("n_reviews") / (F.col("of_all.n") - F.col("n_reviews"))
    r = (F.col("mean_funny") - F.col("of_all.mean")) / F.col("of_all.deviation") * F.sqrt(share)
    flat = F.col("of_all.constant") | (F.col("n_reviews") == n)
    return per_word.withColumn("of_all", of_all).select(
        "token", "n_reviews", "mean_funny", F.when(flat, F.lit(0.0)).otherwise(F.round(r, 6) + F.lit(0.0)).alias("r"))


def yearly_vocabularies(labelled: DataFrame, stop_words: list[str], k: int = VOCABULARY_SIZE) -> DataFrame:
    """(year, words): the ``k`` most frequent tokens of each year's positive rows, ties by token.

    ``labelled`` has year, text and label.  Years without a token are left out.
    """
    tok = labelled.where(F.col("label") == 1).select("year", F.explode(T.tokens("text")).alias("token"))
    if stop_words:
        tok = tok.where(~F.col("token").isin(stop_words))
    counts = tok.groupBy("year", "token").agg(F.count(F.lit(1)).alias("freq"))
    place = F.row_number().over(Window.partitionBy("year").orderBy(F.col("freq").desc(), "token"))
    top = counts.select("year", "token", place.alias("place")).where(F.col("place") <= k)
    return top.groupBy("year").agg(F.collect_list("token").alias("words"))


def vocabulary_drift(vocabularies: DataFrame) -> DataFrame:
    """Overlap of each year's vocabulary with the one before: shared words over distinct words of both.

    Gives (year, prev_year, n_tokens, prev_n_tokens, n_shared, overlap).  The
    window sees one short row per year.
    """
    before = Window.orderBy("year")
    beside = vocabularies.select(
        "year", "words", F.lag("year").over(before).alias("prev_year"), F.lag("words").over(before).alias("prev_words")
    ).where(F.col("prev_year").isNotNull())
    shared = F.size(F.array_intersect("words", "prev_words"))
    return beside.select(
        "year", "prev_year", F.size("words").alias("n_tokens"), F.size("prev_words").alias("prev_n_tokens"),
        shared.alias("n_shared"), (shared / F.size(F.array_union("words", "prev_words"))).alias("overlap"))


def build_vocabulary(frequencies: DataFrame, k: int = VOCABULARY_SIZE) -> DataFrame:
    """(idx, token, freq): the ``k`` most frequent tokens, ties by token, idx from 0.

    Without any token it is empty; ``save_vocabulary`` refuses to store that.
    """
    order = [F.col("freq").desc(), F.col("token").asc()]
    top = frequencies.orderBy(*order).limit(k)
    return top.select(
        (F.row_number().over(Window.orderBy(*order)) - 1).cast("int").alias("idx"), "token", "freq"
    )
