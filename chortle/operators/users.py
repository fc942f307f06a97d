"""User profiles: friend lists, export lines, engagement, the friend graph and upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chortle.functions.keys import csv_quote, quoted_list
from chortle.functions.stats import guarded_pearson
from chortle.operators.graph import connected_components
from chortle.operators.merging import upsert
from chortle.operators.skew import hot_key_join
from chortle.session import shared_dir

COMPLIMENT = "funny"
SUGGESTIONS = 10
# Listings of one user are dealt into cells of this many, on both sides of the
# path join, so one task never pairs more than the square of it at a time.
CELL = 1024


def friend_counts(users: DataFrame) -> DataFrame:
    """(user_id, friend_count): list length; repeats, dangling ids and self-listings all count."""
    return users.select("user_id", F.size("friends").cast("int").alias("friend_count"))


def quote_friends(users: DataFrame) -> DataFrame:
    """(user_id, friends_csv): every friend id CSV-quoted, in order, joined by commas."""
    return users.select("user_id", quoted_list("friends").alias("friends_csv"))


def friend_list_lines(users: DataFrame) -> DataFrame:
    """(user_id, friend_count, line): quoted id, count, then every quoted friend id."""
    count = F.size("friends").cast("int")
    line = F.concat_ws(",", csv_quote("user_id"), count.cast("string"), quoted_list("friends"))
    return users.select("user_id", count.alias("friend_count"), line.alias("line"))


def export_with_engagement(users: DataFrame, kind: str = COMPLIMENT) -> DataFrame:
    """(user_id, friend_count, line, fans, funny) in one projection of the user table."""
    count = F.size("friends").cast("int")
    line = F.concat_ws(",", csv_quote("user_id"), count.cast("string"), quoted_list("friends"))
    return users.select("user_id", count.alias("friend_count"), line.alias("line"), "fans",
                        compliment_count(kind).alias(kind))


def compliment_count(kind: str = COMPLIMENT):
    """The compliment count under ``kind``; 0 when the map, the key or the value is missing."""
    return F.coalesce(F.try_element_at("compliments", F.lit(kind)), F.lit(0)).cast("bigint")


def user_engagement(users: DataFrame, kind: str = COMPLIMENT) -> DataFrame:
    """(user_id, fans, funny): one point per user for a fans versus compliments scatter."""
    return users.select("user_id", "fans", compliment_count(kind).alias(kind))


def friend_degree_histogram(users: DataFrame) -> DataFrame:
    """(friend_count, n_users)."""
    return friend_counts(users).groupBy("friend_count").agg(F.count(F.lit(1)).alias("n_users"))


def engagement_correlation(users: DataFrame, kind: str = COMPLIMENT) -> DataFrame:
    """One row (n_users, r): Pearson r of fans and compliments; 0 when constant or under 2 users."""
    pts = user_engagement(users, kind).select(F.col("fans").cast("double").alias("x"),
                                              F.col(kind).cast("double").alias("y"))
    stats = pts.agg(
        F.count(F.lit(1)).alias("n_users"),
        F.covar_pop("x", "y").alias("cxy"), F.var_pop("x").alias("vx"), F.var_pop("y").alias("vy"),
        (F.min("x") == F.max("x")).alias("x_constant"), (F.min("y") == F.max("y")).alias("y_constant"),
    )
    r = guarded_pearson(F.col("n_users"), F.col("cxy"), F.col("vx"), F.col("vy"),
                        F.coalesce("x_constant", F.lit(True)), F.coalesce("y_constant", F.lit(True)), min_points=2)
    return stats.select("n_users", r.alias("r"))


def _listed(users: DataFrame) -> DataFrame:
    return users.select("user_id", F.explode("friends").alias("friend_id"))


def _user_ids(users: DataFrame, name: str) -> DataFrame:
    return users.select(F.col("user_id").alias(name))


def friend_edges(users: DataFrame) -> DataFrame:
    """(user_id, friend_id, known): distinct listings other than oneself; known = friend is a user.

    Widely befriended users are hot join keys; their rows are joined through
    a broadcast of the few hot ids.
    """
    edges = _listed(users).where(F.col("friend_id") != F.col("user_id")).distinct()
    ids = _user_ids(users, "friend_id").withColumn("known", F.lit(True))
    joined = hot_key_join(edges, ids, "friend_id", "left")
    return joined.select("user_id", "friend_id", F.coalesce("known", F.lit(False)).alias("known"))


def dangling_friends(users: DataFrame) -> DataFrame:
    """(user_id, friend_id): distinct listings of ids that are no user's id."""
    edges = _listed(users).distinct()
    return hot_key_join(edges, _user_ids(users, "friend_id"), "friend_id", "left_anti").select(
        "user_id", "friend_id"
    )


def reciprocal_friend_pairs(users: DataFrame) -> DataFrame:
    """(user_a, user_b), user_a < user_b, for users listing each other.

    Each listing is keyed by its unordered pair and marked with its
    direction; a pair listed in both directions is reciprocal.  One aggregate,
    no self-join.
    """
    listed = _listed(users).where(F.col("friend_id") != F.col("user_id"))
    keyed = listed.select(
        F.least("user_id", "friend_id").alias("user_a"),
        F.greatest("user_id", "friend_id").alias("user_b"),
        (F.col("user_id") < F.col("friend_id")).alias("forward"),
    )
    both = keyed.groupBy("user_a", "user_b").agg(F.min("forward").alias("lo"), F.max("forward").alias("hi"))
    return both.where(F.col("lo") != F.col("hi")).select("user_a", "user_b")


def friend_components(users: DataFrame) -> DataFrame:
    """(user_id, component_id, component_size) of the undirected graph of known friendships."""
    listed = _listed(users).where(F.col("friend_id") != F.col("user_id"))
    known = hot_key_join(listed, _user_ids(users, "friend_id"), "friend_id", "left_semi")
    comps = connected_components(
        users.select(F.col("user_id").alias("id")),
        known.select(F.col("user_id").alias("src"), F.col("friend_id").alias("dst")),
    )
    return comps.select(
        F.col("id").alias("user_id"), F.col("component").alias("component_id"), "component_size"
    )


def numbered_friendships(users: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(ids, links): users numbered in binary order of their ids, and the known friendships between numbers.

    ``ids`` has n and user_id; ``links`` has u and v for each user u who lists
    another user v, once however often it is listed.
    """
    shared_dir(users.sparkSession)
    # A sort puts ascending ranges into ascending partitions, so the numbers ascend too.
    ids = (
        users.where(F.col("user_id").isNotNull()).select("user_id").distinct().orderBy("user_id")
        .select(F.monotonically_increasing_id().alias("n"), "user_id").checkpoint()
    )
    listed = (
        users.join(ids, "user_id").select(F.col("n").alias("u"), F.explode("friends").alias("friend_id"))
        .where(F.col("friend_id").isNotNull())
    )
    known = hot_key_join(listed, ids.select(F.col("user_id").alias("friend_id"), F.col("n").alias("v")), "friend_id")
    return ids, known.where(F.col("u") != F.col("v")).select("u", "v").distinct().checkpoint()


def _path_ends(links: DataFrame, cell: int) -> DataFrame:
    """(u, w): one row per path u -> v -> w.

    The users who list v and the users v lists are each dealt into cells of
    about ``cell``; every cell of one side meets every cell of the other under
    a key of its own, so a widely befriended v is spread over many tasks.
    """
    n_in = links.groupBy(F.col("v").alias("via")).agg(F.count(F.lit(1)).alias("n_in"))
    n_out = links.groupBy(F.col("u").alias("via")).agg(F.count(F.lit(1)).alias("n_out"))
    cells = lambda n: F.ceil(F.col(n) / cell).cast("int")
    middle = n_in.join(n_out, "via").select("via", cells("n_in").alias("rows"), cells("n_out").alias("columns"))
    deal = lambda end, n: F.pmod(F.xxhash64(end), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    into = hot_key_join(links.select("u", F.col("v").alias("via")), middle, "via").select(
        "via", "u", deal("u", "rows").alias("row"), every("columns").alias("column"))
    out = links.select(F.col("u").alias("via"), F.col("v").alias("w")).join(middle, "via").select(
        "via", "w", deal("w", "columns").alias("column"), every("rows").alias("row"))
    return into.join(out, ["via", "row", "column"]).select("u", "w")


def friend_suggestions(users: DataFrame, n: int = SUGGESTIONS, cell: int = CELL) -> DataFrame:
    """(user_id, suggested_id, n_mutual, rank): up to ``n`` users whom most of a user's friends list.

    A suggestion is another user whom the user doesn't list yet.  Ties go to the
    smaller id in binary order.  Paths are counted on numbers instead of ids and
    add up before the shuffle; existing friendships take part in the same
    aggregate as marks, which saves a join.
    """
    ids, links = numbered_friendships(users)
    paths = _path_ends(links, cell).where(F.col("u") != F.col("w")).select("u", "w", F.lit(1).alias("path"))
    marks = links.select("u", F.col("v").alias("w"), F.lit(None).cast("int").alias("path"))
    counted = (
        paths.unionByName(marks).groupBy("u", "w")
        .agg(F.count("path").alias("n_mutual"), F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_mutual") == F.col("n_rows"))
    )
    # The rank filter lets every task drop all but its own first n of a user before the shuffle.
    order = Window.partitionBy("u").orderBy(F.col("n_mutual").desc(), "w")
    best = counted.select("u", "w", "n_mutual", F.row_number().over(order).alias("rank")).where(F.col("rank") <= n)
    name = lambda number, column: ids.select(F.col("n").alias(number), F.col("user_id").alias(column))
    return best.join(name("u", "user_id"), "u").join(name("w", "suggested_id"), "w").select(
        "user_id", "suggested_id", "n_mutual", "rank")


def merge_users(users: DataFrame, dumped: DataFrame, columns: list[str]) -> DataFrame:
    """Upsert of valid dump records (with their raw ``line``) into ``users`` by user_id.

    A dumped id takes every dump value, nulls included; among several valid
    records of one id the greatest raw line wins (a partial ``max_by``
    aggregate).  ``source`` tells 'dump' from 'users'.
    """
    return upsert(users, dumped, "user_id", columns, "users")
