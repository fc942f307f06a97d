"""Correlation expressions that stay defined on constant or short series."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def guarded_pearson(
    n: Column, sxy: Column, sxx: Column, syy: Column, x_constant: Column, y_constant: Column,
    min_points: int = 3,
) -> Column:
    """Pearson r from centred sums, rounded to 6 places, 0 where undefined.

    ``sxy``, ``sxx`` and ``syy`` are sums of products of deviations from the
    means.  r is 0 with fewer than ``min_points`` points, no points, or a
    constant side; constancy is decided exactly by the caller (min == max), not
    from a floating-point variance.
    """
    undefined = n.isNull() | (n < min_points) | x_constant | y_constant
    r = F.try_divide(sxy, F.sqrt(sxx * syy))
    return F.when(undefined, F.lit(0.0)).otherwise(F.coalesce(F.round(r, 6), F.lit(0.0)) + F.lit(0.0))
