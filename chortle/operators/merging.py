"""Upserts of freshly dumped records into a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert(table: DataFrame, dumped: DataFrame, key: str, columns: list[str], table_name: str) -> DataFrame:
    """``table`` with the rows of every dumped ``key`` replaced by one record, plus ``source``.

    ``dumped`` has ``columns`` and the raw ``line`` of each record; among several
    records of one key the greatest line wins (a partial ``max_by`` aggregate).
    ``source`` is 'dump' or ``table_name``.
    """
    winners = dumped.groupBy(key).agg(
        F.max_by(F.struct(*[F.col(c) for c in columns]), F.col("line")).alias("rec")
    ).select("rec.*")
    kept = table.select(*columns).join(winners.select(key), key, "left_anti").select(*columns)
    return winners.withColumn("source", F.lit("dump")).unionByName(kept.withColumn("source", F.lit(table_name)))
