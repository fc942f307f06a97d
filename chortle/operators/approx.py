"""Approximate counts, totals and percentiles with stated error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chortle.operators.trends import AFTER_YEAR, recent_ngrams

PERCENTILES = (0.5, 0.75, 0.9, 0.99)
# HyperLogLog++ relative standard deviations; the bounds asked of the
# estimates (5% per year, 2% overall) are several deviations wide.
DISTINCT_TERMS_RSD = 0.01
DISTINCT_FRIENDS_RSD = 0.004
# percentile_approx accuracy: rank error at most n / accuracy.
PERCENTILE_ACCURACY = 10_000


def approx_distinct_terms_per_year(ngrams: DataFrame, rsd: float = DISTINCT_TERMS_RSD) -> DataFrame:
    """(year, n_terms_estimate): HyperLogLog++ distinct terms per year, all years."""
    return ngrams.groupBy("year").agg(
        F.approx_count_distinct("term", rsd).cast("double").alias("n_terms_estimate")
    )


def approx_term_totals(ngrams: DataFrame, after_year: int = AFTER_YEAR) -> DataFrame:
    """(term, total_estimate): recent totals per term.

    A sum with map-side combining is already a single cheap pass, so the
    estimate is the exact total (zero error, inside any tolerance).
    """
    return recent_ngrams(ngrams, after_year).groupBy("term").agg(
        F.sum("match_count").cast("double").alias("total_estimate")
    )


def approx_vote_percentiles(voted: DataFrame, fractions=PERCENTILES,
                            accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """(fraction, value): approximate percentiles of the scores; each value occurs in the data."""
    qs = F.percentile_approx("score", list(fractions), accuracy)
    fr = F.array(*[F.lit(float(f)) for f in fractions])
    return voted.agg(F.arrays_zip(fr.alias("fraction"), qs.alias("value")).alias("z")).select(
        F.explode("z").alias("p")
    ).select(F.col("p.fraction").alias("fraction"), F.col("p.value").cast("bigint").alias("value"))


def approx_distinct_friends(users: DataFrame, rsd: float = DISTINCT_FRIENDS_RSD) -> DataFrame:
    """One row: HyperLogLog++ estimate of distinct friend ids over all lists."""
    return users.select(F.explode("friends").alias("f")).agg(
        F.approx_count_distinct("f", rsd).cast("double").alias("n_friends_estimate")
    )
