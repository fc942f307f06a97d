"""Review tables: voted rows, the training cap, the vote threshold, labels and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chortle.operators.merging import upsert
from chortle.operators.ordering import first_rows

TRAINING_CAP = 100_000
THRESHOLD_FRACTION = 0.75
# Order of the training cap: load order of the review file, made explicit.
CAP_ORDER = ("date", "review_id", "text", "score")


def voted_reviews(reviews: DataFrame, vote: str = "funny", skip_null_votes: bool = False) -> DataFrame:
    """(review_id, date, text, score) of rows whose ``votes.<vote>`` is not 0.

    Zero-vote rows are dropped, so they are never negative examples.  A null
    text fails the job; a null vote fails it too unless ``skip_null_votes``.
    The check and the filter form one expression so that no row can be
    skipped unread.
    """
    score = F.col("votes").getField(vote)
    bad = F.col("text").isNull() if skip_null_votes else (F.col("text").isNull() | score.isNull())
    keep = F.when(bad, F.raise_error(F.lit(f"review with a null text or votes.{vote}"))).otherwise(
        F.coalesce(score != 0, F.lit(False))
    )
    return reviews.where(keep).select("review_id", "date", "text", score.alias("score"))


def first_reviews(voted: DataFrame, n: int | None = TRAINING_CAP) -> DataFrame:
    """The first ``n`` voted rows by date, review_id, text, score (the training cap)."""
    capped = first_rows(voted.select(*CAP_ORDER), n, CAP_ORDER)
    return capped.select("review_id", "date", "text", "score")


def vote_threshold(voted: DataFrame, fraction: float = THRESHOLD_FRACTION) -> DataFrame:
    """One row (n, min_score, max_score, threshold); threshold = min + fraction * (max - min).

    A point in the range of scores, not a percentile.  Evaluating it with no
    voted rows fails.
    """
    stats = voted.agg(
        F.count(F.lit(1)).alias("n"), F.min("score").alias("min_score"), F.max("score").alias("max_score")
    )
    threshold = F.col("min_score").cast("double") + F.lit(float(fraction)) * (
        F.col("max_score") - F.col("min_score")
    ).cast("double")
    guarded = F.when(F.col("n") == 0, F.raise_error(F.lit("no voted reviews"))).otherwise(threshold)
    return stats.select("n", "min_score", "max_score", guarded.cast("double").alias("threshold"))


def label_reviews(voted: DataFrame, threshold: DataFrame) -> DataFrame:
    """``voted`` plus ``label`` = 1 when score >= threshold (a one-row scalar subquery)."""
    t = threshold.select("threshold").scalar()
    return voted.withColumn("label", (F.col("score") >= t).cast("int"))


def label_by_year(voted: DataFrame, fraction: float = THRESHOLD_FRACTION) -> DataFrame:
    """(year, text, label): rows labelled by the threshold of their own calendar year; undated rows are dropped.

    The thresholds are one row per year, which bounds the broadcast.
    """
    dated = voted.where(F.col("date").isNotNull()).select(F.year("date").alias("year"), "text", "score")
    low, high = F.min("score"), F.max("score")
    limits = dated.groupBy("year").agg((low.cast("double") + F.lit(float(fraction)) * (high - low).cast("double")).alias("threshold"))
    return dated.join(F.broadcast(limits), "year").select("year", "text", (F.col("score") >= F.col("threshold")).cast("int").alias("label"))


def positive_reviews(labelled: DataFrame) -> DataFrame:
    """The label-1 rows, unchanged."""
    return labelled.where(F.col("label") == 1)


def vote_histogram(reviews: DataFrame, vote: str = "funny") -> DataFrame:
    """(vote value, n_reviews) over all rows, zero and null included."""
    return reviews.groupBy(F.col("votes").getField(vote).alias(vote)).agg(F.count(F.lit(1)).alias("n_reviews"))


def dedupe_reviews(reviews: DataFrame) -> DataFrame:
    """One row per distinct row (nested votes included, nulls equal); copies collapse map-side first."""
    return reviews.dropDuplicates()


def review_id_conflicts(reviews: DataFrame) -> DataFrame:
    """(review_id, n_rows, n_distinct) for ids with at least two distinct rows.

    Rows are compared through a SHA-256 digest of their JSON form, so only the
    id and a 64-character digest are shuffled, not whole texts.
    """
    digest = F.sha2(F.to_json(F.struct(*[F.col(c) for c in reviews.columns])), 256)
    per_row = reviews.select("review_id", digest.alias("digest")).groupBy("review_id", "digest").count()
    return (
        per_row.groupBy("review_id")
        .agg(F.sum("count").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
        .where(F.col("n_distinct") >= 2)
    )


def merge_reviews(reviews: DataFrame, dumped: DataFrame, columns: list[str]) -> DataFrame:
    """Upsert of valid dump records (with their raw ``line``) into ``reviews`` by review_id.

    A dumped id ends up with one row holding the dump's values, nulls included,
    however many rows it had; among several records of one id the greatest raw
    line wins.  All rows of other ids stay as they are, repeated ones and rows
    without an id included.  ``source`` tells 'dump' from 'reviews'.  Merging
    the same dump again changes nothing.
    """
    return upsert(reviews, dumped, "review_id", columns, "reviews")


def user_review_summary(reviews: DataFrame, users: DataFrame, kind: str = "funny") -> DataFrame:
    """Per review author: n_reviews, funny_votes, and the profile's fans and funny compliments.

    Reviews are aggregated per author first (prolific authors collapse
    map-side), so the join sees one row per author on each side.
    """
    per_author = reviews.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.sum(F.coalesce(F.col("votes.funny"), F.lit(0))).alias("funny_votes"),
    )
    profile = users.select(
        "user_id", "fans", F.coalesce(F.try_element_at("compliments", F.lit(kind)), F.lit(0)).alias("funny")
    )
    return per_author.join(profile, "user_id", "left").select("user_id", "n_reviews", "funny_votes", "fans", "funny")
