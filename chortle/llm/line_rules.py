"""Quality rules for documents, among them how often their lines occur on the same host.

Menus, notices and other page furniture repeat from document to document of a
host.  Lines are normalised and hashed, the documents holding each are counted
per host, and lines above the limit count as furniture.  A document that has too
little left without them is rejected, as is one that fails the basic rules on
length and repetition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chortle.llm.columns import unused
from chortle.session import shared_dir
from chortle.sources.tables import read_table

# A line in more documents of a host than this is page furniture.
MOST_DOCUMENTS = 20
# Share of its words that a document must keep without such lines.
LEAST_LEFT = 0.5
LEAST_WORDS = 50
MOST_REPEATED = 0.5
SYMBOLS = "[^#*$%&|<>]+"
_BREAKS = r"[\x20\x09-\x0D]+"


def bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def split_words(text: Column) -> Column:
    return F.filter(F.split(text, _BREAKS), lambda w: w != "")


def repeated_words(words: Column) -> Column:
    """How many of ``words`` lie in a run of three words that occurs twice or more."""
    each = F.transform(words, lambda w: F.xxhash64(w))
    hashes = bind(each, lambda e: F.transform(
        F.slice(e, F.lit(1), F.greatest(F.size(e) - 2, F.lit(0))), lambda h, i: F.xxhash64(h, F.get(e, i + 1), F.get(e, i + 2))))

    def covered(runs: Column) -> Column:
        placed = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = bind(placed, lambda s: F.filter(
            s, lambda x, i: (x["h"] == F.get(s, i - 1)["h"]) | (x["h"] == F.get(s, i + 1)["h"])))
        starts = F.sort_array(F.transform(twice, lambda x: x["i"]))
        zero = F.struct(F.lit(0).alias("stop"), F.lit(0).alias("n"))
        return F.aggregate(starts, zero, lambda a, i: F.struct(
            (i + 3).alias("stop"), (a["n"] + i + 3 - F.greatest(a["stop"], i)).alias("n")), lambda a: a["n"])

    return bind(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))


def line_marks(text: Column) -> Column:
    """(mark, words) of each line with a word: a hash of its words in lower case, and their number."""
    lines = F.transform(F.split(text, "\n"), lambda line: split_words(F.lower(line)))
    return F.transform(F.filter(lines, lambda w: F.size(w) > 0),
                       lambda w: F.struct(F.xxhash64(w).alias("mark"), F.size(w).alias("words")))


def judge_documents(docs: DataFrame, host_column: str = "source", most_documents: int = MOST_DOCUMENTS,
                    least_left: float = LEAST_LEFT) -> DataFrame:
    """The rule figures of every row of ``docs`` and the verdict ``kept``.

    Columns: doc_id, n_words, word_chars, n_symbols, n_dup_lines (lines with a
    word that equal an earlier one), n_repeat_words, base_failed, kept,
    n_common_words (words on lines that are common on the host) and common_lines
    (the marks of those lines).  A null text has no words and fails.  A null host
    is a host of its own, and every row counts as a document, repeated ones too.
    """
    shared_dir(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    filled = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    figures = (
        docs.select("doc_id", F.col(host_column).alias("host"), text.alias("text"))
        .select("doc_id", F.coalesce(F.xxhash64("host"), F.lit(0)).alias("host"), F.monotonically_increasing_id().alias("row"),
                bind(split_words(F.col("text")), lambda w: F.struct(
                    F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
                    repeated_words(w).cast("long").alias("n_repeat_words"))).alias("of_words"),
                F.length(F.regexp_replace("text", SYMBOLS, "")).cast("long").alias("n_symbols"),
                bind(filled, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
                line_marks(F.col("text")).alias("lines"))
        .select("doc_id", "host", "row", "of_words.*", "n_symbols", "n_dup_lines", "lines")
        .checkpoint()
    )
    common = (
        figures.select("host", F.explode(F.array_distinct("lines.mark")).alias("mark"))
        .groupBy("host", "mark").count().where(F.col("count") > most_documents).select("host", "mark")
    )
    found = (
        figures.select("host", "row", F.explode(F.array_distinct("lines.mark")).alias("mark"))
        .join(common, ["host", "mark"]).groupBy("row").agg(F.collect_set("mark").alias("common_lines"))
    )
    common_words = F.aggregate(
        F.filter("lines", lambda x: F.array_contains("common_lines", x["mark"])), F.lit(0).cast("long"), lambda n, x: n + x["words"])
    return (
        figures.join(found, "row", "left")
        .withColumn("common_lines", F.coalesce("common_lines", F.array().cast("array<bigint>")))
        .withColumn("n_common_words", common_words)
        .withColumn("base_failed", (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words")))
        .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                (~F.col("base_failed") & (F.col("n_words") - F.col("n_common_words") >= least_left * F.col("n_words"))).alias("kept"),
                "n_common_words", "common_lines")
    )


def clean_documents(docs: DataFrame, host_column: str = "source", most_documents: int = MOST_DOCUMENTS) -> DataFrame:
    """The kept rows of ``docs`` without their common lines; other columns as they are.

    Rows are matched by doc_id; a row without one is left out.
    """
    judged = judge_documents(docs, host_column, most_documents).where("kept")
    of, common = unused(docs, "of"), unused(docs, "common_lines")
    judged = judged.select(F.col("doc_id").alias(of), F.col("common_lines").alias(common)).dropDuplicates([of])
    mark = lambda line: F.xxhash64(split_words(F.lower(line)))
    left = F.array_join(F.filter(F.split("text", "\n"), lambda line: ~F.array_contains(common, mark(line))), "\n")
    return docs.join(judged, docs["doc_id"] == judged[of]).withColumn("text", left).select(*docs.columns)


def quality_rules_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule figures and verdict of each of ``documents``, with its source as the host."""
    return judge_documents(read_table(spark, tables_dir, "documents")).drop("common_lines")
