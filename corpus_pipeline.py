"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame.  ``run`` writes
every stage's result as Parquet below the session's checkpoint folder and hands
it, read back, to the next.  All stages but the last keep the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chortle.llm import decontamination, line_dedup, near_duplicates, packing, quality_model
from chortle.llm.tokens import tokenizer_json
from chortle.session import work_dir
from chortle.sources.tables import read_table

# Documents scored below this are rejected; doubtful ones stay.
REJECTED_BELOW = 0.5


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rows that the quality model, trained on the labels of ``docs``, doesn't reject."""
    scored = quality_model.score(docs, quality_model.train_on_labels(spark, docs, sf_dir))
    return scored.where(F.col("quality_score") >= REJECTED_BELOW).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rows without lines that occur before, exactly or nearly; rows left empty by that go."""
    return line_dedup.dedupe_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that is similar in its five-word shingles: the smallest id."""
    found = near_duplicates.near_duplicate_components(docs, width=5, percent=80)
    copies = found.where(~F.col("kept")).select(F.col("doc_id").alias("of")).distinct()
    return docs.join(copies, docs["doc_id"] == copies["of"], "left_anti")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rows that don't repeat benchmark passages."""
    return decontamination.without_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.pack_documents(docs, tokenizer_json("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; returns the packed pieces."""
    folder, docs = work_dir(spark, "corpus"), read_table(spark, sf_dir, "documents")
    for k, (_, stage) in enumerate(STAGES):
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{folder}/{k}")
        docs = spark.read.schema(result.schema).parquet(f"{folder}/{k}")
    return docs
