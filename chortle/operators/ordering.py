"""Exact first-N selection by an ordering, without funnelling rows through one task."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def first_rows(df: DataFrame, n: int | None, order_cols: Sequence[str]) -> DataFrame:
    """The first ``n`` rows of ``df`` in ascending ``order_cols`` order (all rows when fewer).

    Instead of a global sort-and-take, which would pull up to ``n`` wide rows
    (whole review texts) into one task, the boundary is found one column at a
    time: a histogram of the column (one row per value, aggregated map-side)
    locates the value where the running count reaches what is still needed;
    rows below it are kept by a filter, and only rows equal to it go on to the
    next column.  Rows equal in every ordering column are interchangeable, so
    any of them may fill the last places.  ``n=None`` keeps every row.
    Order columns must be non-null.
    """
    if n is None:
        return df
    if n <= 0:
        return df.limit(0)
    parts: list[DataFrame] = []
    rest = df
    remaining = n
    for c in order_cols:
        head = rest.groupBy(c).count().orderBy(c).limit(remaining)
        running = F.sum("count").over(Window.orderBy(c).rowsBetween(Window.unboundedPreceding, 0))
        hit = head.withColumn("cum", running).where(F.col("cum") >= remaining).orderBy(c).limit(1).collect()
        if not hit:
            parts.append(rest)
            return reduce(DataFrame.unionByName, parts)
        value, count, cum = hit[0][c], hit[0]["count"], hit[0]["cum"]
        parts.append(rest.where(F.col(c) < F.lit(value)))
        remaining -= cum - count
        rest = rest.where(F.col(c) == F.lit(value))
    parts.append(rest.limit(remaining))
    return reduce(DataFrame.unionByName, parts)
