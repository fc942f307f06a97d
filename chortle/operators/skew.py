"""Joins that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chortle.session import shared_dir

# A key is hot when it holds at least this share of the large side's rows, so
# there are never more than 1 / HOT_SHARE hot keys and their list can be
# broadcast safely.
HOT_SHARE = 1.0 / 2000


def hot_key_join(big: DataFrame, small: DataFrame, key: str, how: str = "inner",
                 hot_share: float = HOT_SHARE) -> DataFrame:
    """``big.join(small, key, how)`` with hot keys of ``big`` split off and broadcast.

    ``small`` must hold at most one row per key (a dimension: users by id,
    component sizes by component).  Keys holding at least ``hot_share`` of
    ``big``'s rows are found by an aggregate; at most ``1 / hot_share`` keys
    qualify, so they and their ``small`` rows are broadcast and the hot rows of
    ``big`` are joined where they sit, never shuffled onto one task.  All other
    rows take an ordinary shuffled join.  ``how`` is inner, left, left_semi or
    left_anti; every row of ``big`` goes down exactly one of the two paths.
    """
    shared_dir(big.sparkSession)
    big = big.checkpoint()  # read several times below, computed once
    total = big.select(F.count(F.lit(1))).scalar()
    hot = big.groupBy(key).count().where(F.col("count") >= F.lit(hot_share) * total).select(key)
    hot_keys = F.broadcast(hot)
    big_hot = big.join(hot_keys, key, "left_semi")
    big_cold = big.join(hot_keys, key, "left_anti")
    small_hot = F.broadcast(small.join(hot_keys, key, "left_semi"))
    return big_hot.join(small_hot, key, how).unionByName(big_cold.join(small, key, how))
