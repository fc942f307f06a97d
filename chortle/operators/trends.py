"""Word trends over yearly counts: totals, ranked terms, pairs and their correlation.

Rows are (term, year, match_count).  Only years after a cutoff count.  The
chosen terms are limited to the top (or bottom) K by total before any pair is
formed, so the pair stage handles at most K(K-1)/2 pairs however large the
corpus is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chortle.functions.keys import pair_key
from chortle.functions.stats import guarded_pearson

AFTER_YEAR = 1980
TOP_K = 500
RARE_K = 100
REPORT_ROWS = 1000
PREVIEW_PAIRS = 3


def recent_ngrams(ngrams: DataFrame, after_year: int = AFTER_YEAR) -> DataFrame:
    """Rows with year strictly after ``after_year``; everything else unchanged."""
    return ngrams.where(F.col("year") > after_year)


def term_totals(ngrams: DataFrame, after_year: int = AFTER_YEAR) -> DataFrame:
    """(term, total): sum of match_count per term over the recent years (partial + final aggregate)."""
    return recent_ngrams(ngrams, after_year).groupBy("term").agg(F.sum("match_count").alias("total"))


def _ranked_terms(totals: DataFrame, k: int, ascending: bool) -> DataFrame:
    by_total = F.col("total").asc() if ascending else F.col("total").desc()
    order = [by_total, F.col("term").asc()]
    chosen = totals.orderBy(*order).limit(k)
    return chosen.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def top_terms(totals: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` largest totals, ties by term ascending, numbered by ``rank`` from 1."""
    return _ranked_terms(totals, k, ascending=False)


def rarest_terms(totals: DataFrame, k: int = RARE_K) -> DataFrame:
    """The ``k`` smallest totals, ties by term ascending, numbered by ``rank`` from 1."""
    return _ranked_terms(totals, k, ascending=True)


def term_series(ngrams: DataFrame, after_year: int = AFTER_YEAR) -> DataFrame:
    """(term, series): each term's recent (year, match_count) points, sorted, repeats kept."""
    points = F.sort_array(F.collect_list(F.struct("year", "match_count")))
    return recent_ngrams(ngrams, after_year).groupBy("term").agg(points.alias("series"))


def restrict_to_terms(ngrams: DataFrame, terms: DataFrame) -> DataFrame:
    """Rows whose term is in ``terms`` (a top-K table, so its size is bounded by K).

    A broadcast left-semi join: the term list is shipped to every task and the
    large side is never shuffled.
    """
    return ngrams.join(F.broadcast(terms.select("term").distinct()), "term", "left_semi")


def term_pairs(terms: DataFrame, both_directions: bool = False) -> DataFrame:
    """Pairs of distinct terms of a bounded term table, with their direction-free key.

    One row per unordered pair (term_a > term_b) or, with ``both_directions``,
    one per ordered pair.  The term table is broadcast; the other side is
    spread over the shuffle partitions so pair generation runs in parallel.
    """
    a = terms.select(F.col("term").alias("term_a")).repartition("term_a")
    b = F.broadcast(terms.select(F.col("term").alias("term_b")))
    cond = (a.term_a != b.term_b) if both_directions else (a.term_a > b.term_b)
    return a.join(b, cond).select("term_a", "term_b", pair_key("term_a", "term_b").alias("pair_key"))


def align_series(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """(term_a, term_b, year, x, y): every row of term_a against every row of term_b in the same year.

    Repeated (term, year) rows multiply; years present for one term only give
    nothing.  ``rows`` must already be restricted to the pairs' terms.
    """
    side = rows.select("term", "year", "match_count")
    a = side.select(F.col("term").alias("term_a"), "year", F.col("match_count").alias("x"))
    b = side.select(F.col("term").alias("term_b"), "year", F.col("match_count").alias("y"))
    return pairs.select("term_a", "term_b").join(a, "term_a").join(b, ["term_b", "year"]).select(
        "term_a", "term_b", "year", "x", "y"
    )


def trend_slopes(rows: DataFrame) -> DataFrame:
    """(term, n_points, slope, trend_rank): the least-squares change of match_count per year.

    Every row is a point.  The sums are whole numbers, so they are exact and the
    same however the rows are spread; years count from the cutoff to keep them
    small.  slope is null when all points lie in one year.  trend_rank goes from
    the fastest rise to the fastest fall, ties by term, null slopes last; the
    ranking window sees one row per chosen term.
    """
    exact = lambda c: F.sum(c.cast("decimal(20,0)"))
    x, y = F.col("year").cast("long") - AFTER_YEAR, F.col("match_count")
    sums = rows.groupBy("term").agg(
        F.count(F.lit(1)).alias("n_points"), F.sum(x).alias("x"), F.sum(x * x).alias("xx"),
        exact(y).alias("y"), F.sum(y.cast("decimal(20,0)") * x.cast("decimal(4,0)")).alias("xy"),
    )
    rise = F.col("n_points") * F.col("xy") - F.col("x") * F.col("y")
    run = F.col("n_points") * F.col("xx") - F.col("x") * F.col("x")
    slope = F.when(run != 0, F.round(rise.cast("double") / run, 6) + F.lit(0.0))
    order = Window.orderBy(F.col("slope").desc_nulls_last(), "term")
    return sums.select("term", "n_points", slope.alias("slope")).withColumn("trend_rank", F.row_number().over(order))


def term_year_moments(rows: DataFrame) -> DataFrame:
    """Per (term, year): row count, mean, sum of squared deviations, min and max of match_count.

    Repeated rows collapse here (map-side), so a term-year with millions of
    copies still becomes one row; the pair stage never multiplies them out.
    """
    x = F.col("match_count")
    return rows.groupBy("term", "year").agg(
        F.count(F.lit(1)).alias("m"),
        F.avg(x).alias("mean"),
        (F.var_pop(x) * F.count(F.lit(1))).alias("m2"),
        F.min(x).alias("lo"),
        F.max(x).alias("hi"),
    )


def correlate_pairs(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """Pearson r and overlap size of the yearly counts of every pair in ``pairs``.

    The aligned points of a pair are all combinations of a row of term_a and a
    row of term_b in the same year.  They are never materialised: with per
    (term, year) moments (m, mean, M2) the combinations of one year contribute
    m_a*m_b points, means mean_a and mean_b, squared deviations m_b*M2_a and
    m_a*M2_b and no cross term, and the years are merged around the pair means
    (two passes over one window partition).  r is 0 with fewer than 3 points,
    no shared year, or a constant side; every input pair gets a row.
    """
    moments = term_year_moments(rows).checkpoint()
    ta = moments.select(
        F.col("term").alias("term_a"), "year",
        F.col("m").alias("m_a"), F.col("mean").alias("mean_a"), F.col("m2").alias("m2_a"),
        F.col("lo").alias("lo_a"), F.col("hi").alias("hi_a"),
    )
    tb = moments.select(
        F.col("term").alias("term_b"), "year",
        F.col("m").alias("m_b"), F.col("mean").alias("mean_b"), F.col("m2").alias("m2_b"),
        F.col("lo").alias("lo_b"), F.col("hi").alias("hi_b"),
    )
    # Shared years of each pair, plus one empty row per pair so that pairs
    # without a shared year still come out (with r = 0, n_overlap = 0).
    shared = pairs.select("term_a", "term_b").join(ta, "term_a").join(tb, ["term_b", "year"])
    per_year = shared.unionByName(pairs.select("term_a", "term_b"), allowMissingColumns=True)

    w = Window.partitionBy("term_a", "term_b")
    n_y = F.col("m_a") * F.col("m_b")
    total = F.sum(n_y).over(w)
    with_means = per_year.select(
        "term_a", "term_b", "m_a", "m_b", "mean_a", "mean_b", "m2_a", "m2_b", "lo_a", "hi_a", "lo_b", "hi_b",
        n_y.alias("n_y"),
        (F.sum(n_y * F.col("mean_a")).over(w) / total).alias("mu_x"),
        (F.sum(n_y * F.col("mean_b")).over(w) / total).alias("mu_y"),
    )
    dx = F.col("mean_a") - F.col("mu_x")
    dy = F.col("mean_b") - F.col("mu_y")
    stats = with_means.groupBy("term_a", "term_b").agg(
        F.coalesce(F.sum("n_y"), F.lit(0)).cast("bigint").alias("n_overlap"),
        F.sum(F.col("m_b") * F.col("m2_a") + F.col("n_y") * dx * dx).alias("sxx"),
        F.sum(F.col("m_a") * F.col("m2_b") + F.col("n_y") * dy * dy).alias("syy"),
        F.sum(F.col("n_y") * dx * dy).alias("sxy"),
        (F.min("lo_a") == F.max("hi_a")).alias("x_constant"),
        (F.min("lo_b") == F.max("hi_b")).alias("y_constant"),
    )
    r = guarded_pearson(
        F.col("n_overlap"), F.col("sxy"), F.col("sxx"), F.col("syy"),
        F.coalesce(F.col("x_constant"), F.lit(True)), F.coalesce(F.col("y_constant"), F.lit(True)),
    )
    return stats.select(
        "term_a", "term_b", pair_key("term_a", "term_b").alias("pair_key"), r.alias("r"), "n_overlap"
    )


def pair_correlations(ngrams: DataFrame, terms: DataFrame, after_year: int = AFTER_YEAR) -> DataFrame:
    """One row per unordered pair of ``terms`` (term_a > term_b) with pair_key, r and n_overlap.

    The chosen terms (at most K rows) are checkpointed once, so the corpus-wide
    totals behind a top-K choice are computed once although the term list
    feeds the restriction and both sides of the pair join.
    """
    terms = terms.select("term").checkpoint()
    rows = restrict_to_terms(recent_ngrams(ngrams, after_year), terms).select("term", "year", "match_count")
    return correlate_pairs(rows, term_pairs(terms))


def both_directions(correlations: DataFrame) -> DataFrame:
    """Each unordered pair twice, once per order, sharing pair_key, r and n_overlap."""
    # One pass that emits both orders, rather than a union of the table with
    # its own mirror (which would evaluate the correlations twice).
    orders = F.array(
        F.struct(F.col("term_a").alias("a"), F.col("term_b").alias("b")),
        F.struct(F.col("term_b").alias("a"), F.col("term_a").alias("b")),
    )
    return correlations.select(F.explode(orders).alias("o"), "pair_key", "r", "n_overlap").select(
        F.col("o.a").alias("term_a"), F.col("o.b").alias("term_b"), "pair_key", "r", "n_overlap"
    )


def distinct_pairs(correlations: DataFrame) -> DataFrame:
    """Collapse mirror rows to one per unordered pair (term_a the greater), grouping on the terms."""
    canonical = correlations.select(
        F.greatest("term_a", "term_b").alias("term_a"), F.least("term_a", "term_b").alias("term_b"),
        "pair_key", "r", "n_overlap",
    )
    return canonical.dropDuplicates(["term_a", "term_b"])


def _ranked_pairs(correlations: DataFrame, n: int, ascending: bool) -> DataFrame:
    order = [F.col("r").asc() if ascending else F.col("r").desc(), F.col("term_a").asc(), F.col("term_b").asc()]
    chosen = correlations.orderBy(*order).limit(n)
    return chosen.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def lowest_correlations(correlations: DataFrame, n: int = REPORT_ROWS) -> DataFrame:
    """The ``n`` smallest signed r (most negative first), ties by term_a, term_b; numbered by rank."""
    return _ranked_pairs(correlations, n, ascending=True)


def highest_correlations(correlations: DataFrame, n: int = REPORT_ROWS) -> DataFrame:
    """The ``n`` largest r, ties by term_a, term_b; numbered by rank."""
    return _ranked_pairs(correlations, n, ascending=False)


def first_pairs(pairs: DataFrame, n: int = PREVIEW_PAIRS) -> DataFrame:
    """The first ``n`` pairs by term_a then term_b, for a quick preview run."""
    return pairs.orderBy("term_a", "term_b").limit(n)


def preview_correlations(ngrams: DataFrame, terms: DataFrame, n: int = PREVIEW_PAIRS,
                         after_year: int = AFTER_YEAR) -> DataFrame:
    """Correlate only the first ``n`` pairs of ``terms``; only their terms' rows are read."""
    chosen = first_pairs(term_pairs(terms.select("term").checkpoint()), n).checkpoint()
    involved = chosen.select(F.explode(F.array("term_a", "term_b")).alias("term"))
    rows = restrict_to_terms(recent_ngrams(ngrams, after_year), involved).select("term", "year", "match_count")
    return correlate_pairs(rows, chosen)


def ordered_rank(df: DataFrame, group_col: str, order_col: str) -> DataFrame:
    """``df`` with ``rank`` = position in (group_col, order_col) order, computed without one global task.

    Rows are numbered inside each group in parallel; the groups' sizes (one row
    per group) give each group's offset.
    """
    within = F.row_number().over(Window.partitionBy(group_col).orderBy(order_col))
    sizes = df.groupBy(group_col).count()
    before = Window.orderBy(group_col).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(group_col, F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    return (
        df.withColumn("_within", within)
        .join(F.broadcast(offsets), group_col)
        .withColumn("rank", (F.col("offset") + F.col("_within")).cast("int"))
        .drop("_within", "offset")
    )
