"""Locating and reading named Parquet tables in a folder, in batch or as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` (a Parquet file or folder) inside ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of one table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def _as_glob(path: str) -> str:
    # The file stream source needs a folder or a glob; a one-character class
    # turns a single file path into a glob that matches exactly that path.
    return f"{path[:-1]}[{path[-1]}]"


def stream_table(
    spark: SparkSession, tables_dir: str, name: str, schema: StructType, max_bytes_per_trigger: int | None = None
) -> DataFrame:
    """Streaming read of one Parquet table; new files in it arrive as new micro-batches."""
    reader = spark.readStream.schema(schema)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.parquet(_as_glob(table_path(tables_dir, name)))
