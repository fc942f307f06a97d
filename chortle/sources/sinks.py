"""Writers: ranked text reports, friend-list exports, stored models and vocabularies."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chortle import schemas


def write_ranked_text(lines: DataFrame, path: str, single_file: bool = False) -> None:
    """Overwrite ``path`` with the ``line`` column in ``rank`` order.

    A range-partitioned sort keeps part files in rank order; small ranked
    reports can go to a single sorted part file.
    """
    ordered = lines.select("rank", "line")
    if single_file:
        ordered = ordered.repartition(1).sortWithinPartitions("rank")
    else:
        ordered = ordered.orderBy("rank")
    ordered.select("line").write.mode("overwrite").text(path)


def write_lines(lines: DataFrame, path: str) -> None:
    """Overwrite ``path`` with the ``line`` column as text, no header, order free."""
    lines.select("line").write.mode("overwrite").text(path)


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet table and return a DataFrame reading it back (lineage cut)."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Store ``df`` as the Parquet table at ``path``, which it may itself read.

    The new version is written whole beside the old one and then takes its
    place, so a failed write leaves the old table as it was.  The old version
    stays beside it as ``<path>-before-<mark>`` for its owner to remove.
    """
    spark, mark, path = df.sparkSession, uuid.uuid4().hex[:12], path.rstrip("/")
    df.write.parquet(f"{path}-new-{mark}")
    place = spark._jvm.org.apache.hadoop.fs.Path
    target, new, before = place(path), place(f"{path}-new-{mark}"), place(f"{path}-before-{mark}")
    files = target.getFileSystem(spark._jsc.hadoopConfiguration())
    replaced = files.exists(target)
    if replaced and not files.rename(target, before):
        raise OSError(f"can't set the old version of {path} aside")
    if not files.rename(new, target):
        if replaced:
            files.rename(before, target)
        raise OSError(f"can't put the new version in place at {path}")
    return spark.read.schema(df.schema).parquet(path)


def save_vocabulary(vocabulary: DataFrame, path: str) -> DataFrame:
    """Store (idx, token, freq); idx carries the feature order.  Fails when there is no token."""
    stored = save_table(vocabulary.select("idx", "token", "freq"), path)
    if stored.isEmpty():
        raise ValueError("empty vocabulary")
    return stored


def load_vocabulary(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.VOCABULARY).parquet(path)


def save_model(model: DataFrame, path: str) -> DataFrame:
    """Store the model table for a later scoring job."""
    return save_table(model.select(*schemas.MODEL.fieldNames()), path)


def load_model(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.MODEL).parquet(path)
