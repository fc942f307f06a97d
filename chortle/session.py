"""Session-level helpers: the shared work folder and bounded driver reads."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_dir(spark: SparkSession) -> str:
    """Folder every executor can reach, taken from the session's checkpoint setting.

    On a cluster ``spark.checkpoint.dir`` names a shared folder (HDFS, object
    store); jobs put their checkpoints and intermediate tables below it.  A
    session without the setting uses a folder in its warehouse.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current is None:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
            current = sc.getCheckpointDir()
    if current is None:
        # The warehouse is shared by definition: managed tables live there.
        sc.setCheckpointDir(f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/chortle-work")
        current = sc.getCheckpointDir()
    return current.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def collect_bounded(df: DataFrame, limit: int, what: str) -> list:
    """Collect a small table to the driver, failing when it exceeds ``limit`` rows.

    Used only for tables whose size is bounded by a parameter (a vocabulary,
    a model, a stop list), never for data that grows with the input.
    """
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"{what} has more than {limit} rows; refusing to collect it")
    return rows


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast hint for ``df`` only when a count proves it has at most ``max_rows`` rows.

    Beyond the bound the plain DataFrame is returned and Spark shuffles it.
    Call this on tables that are cached or cheap to count.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
