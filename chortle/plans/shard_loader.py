"""Restartable load of raw 1-gram lines, shard by shard, into the typed table.

All shards not yet loaded are written in one pass, each to its own partition,
and then recorded in a ledger.  A restart skips recorded shards; shards offered
again after a stop between write and record replace their own partitions, so no
line is ever loaded twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chortle.session import work_dir
from chortle.sources import ngram_lines as lines_src
from chortle.sources.sinks import save_table
from chortle.sources.tables import read_table

_LEDGER = T.StructType([T.StructField("shard", T.StringType())])
_LINES = "term string, year int, match_count bigint, line string, reason string, parsed string, shard string"


def loaded_shards(spark: SparkSession, out_dir: str) -> DataFrame:
    """(shard) for every shard recorded as loaded in ``out_dir``'s ledger."""
    spark.createDataFrame([], _LEDGER).write.mode("append").parquet(f"{out_dir}/ledger")
    return spark.read.schema(_LEDGER).parquet(f"{out_dir}/ledger").distinct()


def load_shards(lines: DataFrame, out_dir: str, max_shards: int | None = None) -> list[str]:
    """Load every shard of ``lines`` not yet in the ledger; returns the names of those loaded, in order.

    ``max_shards`` stops after that many shards (a planned stop); running
    again resumes with the rest.
    """
    todo = lines.select("shard").distinct().join(loaded_shards(lines.sparkSession, out_dir), "shard", "left_anti")
    if max_shards is not None:
        todo = todo.orderBy("shard").limit(max_shards)
    todo = save_table(todo, f"{out_dir}/last-offer")
    classified = lines_src.classify_lines(lines.join(todo, "shard", "left_semi"))
    good = F.col("reason").isNull()
    (
        classified.select("term", "year", "match_count", F.when(~good, F.col("line")).alias("line"), "reason",
                          F.when(good, "yes").otherwise("no").alias("parsed"), "shard")
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("parsed", "shard").parquet(f"{out_dir}/lines")
    )
    todo.write.mode("append").parquet(f"{out_dir}/ledger")
    return sorted(r["shard"] for r in todo.collect())


def _stored(spark: SparkSession, out_dir: str, parsed: str) -> DataFrame:
    return spark.read.schema(_LINES).parquet(f"{out_dir}/lines").where(F.col("parsed") == parsed)


def loaded_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """The loaded table: (shard, term, year, match_count)."""
    return _stored(spark, out_dir, "yes").select("shard", "term", "year", "match_count")


def quarantined_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """(shard, line, reason) of the lines that didn't parse."""
    return _stored(spark, out_dir, "no").select("shard", "line", "reason")


def load_ngram_shards_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load ngram_lines shard by shard into a typed table, resumable after any shard."""
    out = work_dir(spark, "ngram-shards")
    load_shards(read_table(spark, tables_dir, "ngram_lines"), out)
    return loaded_rows(spark, out)
