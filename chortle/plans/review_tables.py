"""Review table checks and the review dump ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chortle.operators import reviews as rv
from chortle.session import shared_dir, work_dir
from chortle.sources import dumps
from chortle.sources.sinks import replace_table, save_table
from chortle.sources.tables import read_table


def dedupe_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews without exact repeated rows."""
    return rv.dedupe_reviews(read_table(spark, tables_dir, "reviews"))


def review_id_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review ids carried by differing rows."""
    return rv.review_id_conflicts(read_table(spark, tables_dir, "reviews"))


def funny_vote_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of reviews per funny vote count."""
    return rv.vote_histogram(read_table(spark, tables_dir, "reviews"))


def user_review_funny_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per author: reviews, funny votes received, fans and funny compliments."""
    return rv.user_review_summary(read_table(spark, tables_dir, "reviews"), read_table(spark, tables_dir, "users"))


def review_dump_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-blank review dump lines that fail validation, with the reason."""
    return dumps.rejected_lines(dumps.check_review_lines(read_table(spark, tables_dir, "review_dump")))


def ingest_dump(checked: DataFrame, columns: list[str], out_dir: str) -> DataFrame:
    """Write the checked lines once (valid and rejected), then the valid rows and quarantine."""
    stored = save_table(checked, f"{out_dir}/checked")
    save_table(dumps.rejected_lines(stored), f"{out_dir}/quarantine")
    return save_table(dumps.valid_rows(stored, columns), f"{out_dir}/rows")


def ingest_review_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid review dump lines as typed review rows; invalid ones quarantined."""
    checked = dumps.check_review_lines(read_table(spark, tables_dir, "review_dump"))
    return ingest_dump(checked, dumps.REVIEW_COLUMNS, work_dir(spark, "review-dump"))


def refresh_reviews(reviews: DataFrame, dump_lines: DataFrame, reviews_path: str, quarantine_path: str) -> DataFrame:
    """Upsert valid dump records into the review table stored at ``reviews_path``.

    ``reviews`` may read that path: the merged table is written whole beside the
    old version, which it then replaces.  Invalid dump lines are written to
    ``quarantine_path``.
    """
    shared_dir(reviews.sparkSession)
    checked = dumps.check_review_lines(dump_lines).checkpoint()
    dumps.rejected_lines(checked).write.mode("overwrite").parquet(quarantine_path)
    valid = checked.where(F.col("reason").isNull()).select("line", *dumps.REVIEW_COLUMNS)
    return replace_table(rv.merge_reviews(reviews, valid, dumps.REVIEW_COLUMNS), reviews_path)


def review_dump_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The review table refreshed with valid dump records (source 'dump' or 'reviews')."""
    out = work_dir(spark, "reviews-refresh")
    return refresh_reviews(read_table(spark, tables_dir, "reviews"), read_table(spark, tables_dir, "review_dump"),
                           f"{out}/reviews", f"{out}/quarantine")
