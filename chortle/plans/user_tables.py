"""User profile jobs: friend lists, engagement, the friend graph and dump upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chortle.operators import approx
from chortle.operators import users as us
from chortle.plans.review_tables import ingest_dump
from chortle.session import work_dir
from chortle.sources import dumps
from chortle.sources.sinks import replace_table, write_lines
from chortle.sources.tables import read_table


def _users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "users")


def friend_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of friends of each user."""
    return us.friend_counts(_users(spark, tables_dir))


def quote_friends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's friend ids quoted and joined by commas."""
    return us.quote_friends(_users(spark, tables_dir))


def export_friends(users: DataFrame, out_dir: str) -> DataFrame:
    """Write one ragged CSV line per user as a text folder; return the lines."""
    lines = us.friend_list_lines(users)
    write_lines(lines, out_dir)
    return lines


def export_friend_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Friend-list export lines, also written as text without header."""
    return export_friends(_users(spark, tables_dir), work_dir(spark, "friend-lists"))


def user_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fans and funny compliments of every user."""
    return us.user_engagement(_users(spark, tables_dir))


def friend_degree_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users per friend count."""
    return us.friend_degree_histogram(_users(spark, tables_dir))


def engagement_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of fans and funny compliments."""
    return us.engagement_correlation(_users(spark, tables_dir))


def friend_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct friendship listings, known or dangling."""
    return us.friend_edges(_users(spark, tables_dir))


def dangling_friends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings of ids that are no user's id."""
    return us.dangling_friends(_users(spark, tables_dir))


def reciprocal_friend_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of users listing each other."""
    return us.reciprocal_friend_pairs(_users(spark, tables_dir))


def friend_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected groups of the known friend graph."""
    return us.friend_components(_users(spark, tables_dir))


def friend_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to ten new friends for each user: those whom most of their friends list."""
    return us.friend_suggestions(_users(spark, tables_dir))


def approx_distinct_friends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog++ count of distinct friend ids."""
    return approx.approx_distinct_friends(_users(spark, tables_dir))


def user_dump_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-blank user dump lines that fail validation, with the reason."""
    return dumps.rejected_lines(dumps.check_user_lines(read_table(spark, tables_dir, "user_dump")))


def ingest_user_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid user dump lines as typed user rows; invalid ones quarantined."""
    checked = dumps.check_user_lines(read_table(spark, tables_dir, "user_dump"))
    return ingest_dump(checked, dumps.USER_COLUMNS, work_dir(spark, "user-dump"))


def refresh_users(users: DataFrame, dump_lines: DataFrame, users_path: str, quarantine_path: str) -> DataFrame:
    """Upsert valid dump records into the user table stored at ``users_path``.

    ``users`` may read that path: the merged table is written once, beside the
    old version, which it then replaces.  Invalid dump lines are written to
    ``quarantine_path``.
    """
    checked = dumps.check_user_lines(dump_lines).checkpoint()
    dumps.rejected_lines(checked).write.mode("overwrite").parquet(quarantine_path)
    valid = checked.where(F.col("reason").isNull()).select("line", *dumps.USER_COLUMNS)
    return replace_table(us.merge_users(users, valid, dumps.USER_COLUMNS), users_path)


def merge_user_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The user table refreshed with valid dump records (source 'dump' or 'users')."""
    out = work_dir(spark, "users-refresh")
    return refresh_users(_users(spark, tables_dir), read_table(spark, tables_dir, "user_dump"),
                         f"{out}/users", f"{out}/quarantine")


def refresh_and_export_friends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh users from the dump, then export friend lines and engagement from the result."""
    out = work_dir(spark, "users-refresh-export")
    merged = refresh_users(_users(spark, tables_dir), read_table(spark, tables_dir, "user_dump"),
                           f"{out}/users", f"{out}/quarantine")
    export_friends(merged, f"{out}/friend-lists")
    return us.export_with_engagement(merged)


def export_from_files(spark: SparkSession, dump_path: str, out_dir: str) -> DataFrame:
    """Friend lists and engagement points of the user profiles in JSON Lines files.

    Writes the typed ``rows``, the ``quarantine`` of invalid lines with a reason
    and the text folder ``friend-lists`` below ``out_dir``.  Every valid line
    counts, so a user with several records comes out several times.
    """
    users = ingest_dump(dumps.check_user_lines(dumps.read_dump_files(spark, dump_path)), dumps.USER_COLUMNS, out_dir)
    export_friends(users, f"{out_dir}/friend-lists")
    return us.export_with_engagement(users)
