"""Raw 1-gram shard lines: reading shards and parsing lines into typed rows.

A line holds term, year, match count and further counts separated by runs of
spaces or tabs.  Lines that do not parse are kept apart with a reason instead
of failing the job.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Shards read by the main word-trend job and by its single-shard variant.
MAIN_SHARDS = ("q", "r", "s", "t")
VARIANT_SHARDS = ("a",)

_FIELD = r"[^ \t]+"
# A base-10 integer with an optional sign and nothing else.
_INTEGER = r"\A[+-]?[0-9]+\z"


def _with_shard(files: DataFrame) -> DataFrame:
    shard = F.regexp_extract(F.input_file_name(), r"([^-./]+)(\.[^-/]*)?$", 1)
    return files.select(F.lower(shard).alias("shard"), F.col("value").alias("line"))


def read_shard_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Union (with repeats) of raw text shards, any Hadoop URI, as (shard, line).

    Reading a list of paths in one scan equals the union of one scan per path;
    a path given twice is read twice.  ``shard`` is the last part of the file
    name after a dash, without extensions: ``1gram-q.gz`` and ``q.txt`` are ``q``.
    """
    return _with_shard(spark.read.text(list(paths)))


def read_shard_folder(spark: SparkSession, folder: str, shards: Iterable[str]) -> DataFrame:
    """As ``read_shard_files`` for the files of ``folder`` that belong to ``shards``.

    File names are matched before anything is read, so other shards cost nothing.
    A shard may be split into several files.  Lines end at LF, CR or CR LF.
    """
    names = ",".join(sorted({name for s in shards for name in (s, s.upper())}))
    files = spark.read.option("pathGlobFilter", f"*-{{{names}}}{{,.*}}").text(folder)
    return shard_lines(_with_shard(files), shards)


def shard_lines(lines: DataFrame, shards: Iterable[str]) -> DataFrame:
    """The lines of the given shards, untouched, repeats kept (a filter pushed to the scan)."""
    return lines.where(F.col("shard").isin(list(shards))).select("shard", "line")


def _integer(field: Column, type_name: str) -> Column:
    return F.when(field.rlike(_INTEGER), field.try_cast(type_name))


def parsed_line_columns(line: Column) -> tuple[Column, Column, Column, Column]:
    """(term, year, match_count, reason) for a raw line; reason is null when it parses."""
    fields = F.regexp_extract_all(line, F.lit(_FIELD), 0)
    term = F.try_element_at(fields, F.lit(1))
    year_text = F.try_element_at(fields, F.lit(2))
    count_text = F.try_element_at(fields, F.lit(3))
    year = _integer(year_text, "int")
    count = _integer(count_text, "bigint")
    reason = (
        F.when(F.size(fields) < 3, F.lit("too_few_fields"))
        .when(year.isNull(), F.lit("bad_year"))
        .when(count.isNull(), F.lit("bad_count"))
    )
    return term, year, count, reason


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every line with its parsed fields and a reject reason (null for good lines)."""
    term, year, count, reason = parsed_line_columns(F.col("line"))
    return lines.select(
        "shard", "line", term.alias("term"), year.alias("year"), count.alias("match_count"), reason.alias("reason")
    )


def parse_ngram_lines(lines: DataFrame) -> DataFrame:
    """Well-formed lines as (shard, term, year, match_count); repeated lines kept."""
    return classify_lines(lines).where(F.col("reason").isNull()).select("shard", "term", "year", "match_count")


def ngram_line_rejects(lines: DataFrame) -> DataFrame:
    """Malformed lines as (shard, line, reason): too_few_fields, bad_year or bad_count."""
    return classify_lines(lines).where(F.col("reason").isNotNull()).select("shard", "line", "reason")
