"""Intermediate results as Parquet tables in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from chortle.session import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df``, written once and read back.

    Like a checkpoint this cuts lineage and survives lost executors.  Parquet also
    packs columns, and tells Spark the table's size, so that it picks joins well.
    """
    folder = f"{work_dir(df.sparkSession, name)}/table"
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
