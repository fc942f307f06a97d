"""Text renderings of the correlation reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chortle.functions.keys import short_decimal, single_quoted
from chortle.operators.trends import REPORT_ROWS, highest_correlations, lowest_correlations, ordered_rank


def full_line(key: str = "pair_key", r: str = "r", n: str = "n_overlap"):
    """(KEY, R, N), for example ('up|dbl', 1.0, 4)."""
    return F.concat(F.lit("("), single_quoted(key), F.lit(", "), short_decimal(r), F.lit(", "),
                    F.col(n).cast("string"), F.lit(")"))


def ranked_line(key: str = "pair_key", r: str = "r", n: str = "n_overlap"):
    """(R, (KEY, N)), the layout of the ascending and descending reports."""
    return F.concat(F.lit("("), short_decimal(r), F.lit(", ("), single_quoted(key), F.lit(", "),
                    F.col(n).cast("string"), F.lit("))"))


def correlation_report_lines(correlations: DataFrame, n: int = REPORT_ROWS) -> DataFrame:
    """(report, rank, line) for the 'full', 'ascending' and 'descending' reports.

    'full' has every row ranked by term_a then term_b; the other two hold the
    ``n`` smallest and largest r, ties by term_a then term_b.
    """
    full = ordered_rank(correlations, "term_a", "term_b").select(
        F.lit("full").alias("report"), "rank", full_line().alias("line")
    )
    asc = lowest_correlations(correlations, n).select(
        F.lit("ascending").alias("report"), "rank", ranked_line().alias("line")
    )
    desc = highest_correlations(correlations, n).select(
        F.lit("descending").alias("report"), "rank", ranked_line().alias("line")
    )
    return full.unionByName(asc).unionByName(desc)
