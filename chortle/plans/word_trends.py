"""Word-trend jobs: yearly 1-gram counts, ranked terms and correlated pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chortle.operators import approx, reports
from chortle.operators import trends as ops
from chortle.operators.graph import connected_components
from chortle.session import work_dir
from chortle.sources import ngram_lines as lines_src
from chortle.sources.sinks import save_table, write_ranked_text
from chortle.sources.tables import read_table

GROUP_MIN_R = 0.9


def _counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ngram_counts")


def _rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _counts(spark, tables_dir).select("term", "year", "match_count")


def _top(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.top_terms(ops.term_totals(_rows(spark, tables_dir)))


def _rarest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.rarest_terms(ops.term_totals(_rows(spark, tables_dir)))


def recent_ngrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ngram_counts rows after 1980, all columns."""
    return ops.recent_ngrams(_counts(spark, tables_dir))


def term_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(term, total) over the years after 1980."""
    return ops.term_totals(_rows(spark, tables_dir))


def top_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 500 most frequent terms since 1981 with their rank."""
    return _top(spark, tables_dir)


def rarest_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 least frequent terms since 1981 with their rank."""
    return _rarest(spark, tables_dir)


def term_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each term's sorted (year, match_count) points since 1981."""
    return ops.term_series(_rows(spark, tables_dir))


def restrict_to_top_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows since 1981 of the top terms only."""
    rows = _rows(spark, tables_dir)
    return ops.restrict_to_terms(ops.recent_ngrams(rows), _top(spark, tables_dir))


def term_trend_slopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top terms since 1981 from the fastest rising to the fastest falling."""
    return ops.trend_slopes(restrict_to_top_terms(spark, tables_dir))


def term_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unordered pairs of top terms with their key."""
    return ops.term_pairs(_top(spark, tables_dir))


def pair_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered pairs of top terms; mirror rows share the key."""
    return ops.term_pairs(_top(spark, tables_dir), both_directions=True)


def align_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-aligned (x, y) points of every pair of top terms."""
    rows = restrict_to_top_terms(spark, tables_dir)
    return ops.align_series(rows, ops.term_pairs(_top(spark, tables_dir)))


def pair_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of every unordered pair of top terms."""
    return ops.pair_correlations(_rows(spark, tables_dir), _top(spark, tables_dir))


def pair_correlations_both_directions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlations with one row per order of each pair."""
    return ops.both_directions(pair_correlations(spark, tables_dir))


def distinct_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-direction correlations collapsed back to one row per pair."""
    return ops.distinct_pairs(pair_correlations_both_directions(spark, tables_dir))


def lowest_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 1,000 most negative correlations among top terms."""
    return ops.lowest_correlations(pair_correlations(spark, tables_dir))


def highest_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 1,000 strongest positive correlations among top terms."""
    return ops.highest_correlations(pair_correlations(spark, tables_dir))


def preview_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlations of the first three pairs of top terms only."""
    return ops.preview_correlations(_rows(spark, tables_dir), _top(spark, tables_dir))


def rare_term_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlations among the 100 rarest terms."""
    return ops.pair_correlations(_rows(spark, tables_dir), _rarest(spark, tables_dir))


def correlated_term_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected groups of top terms linked by r >= 0.9."""
    top = _top(spark, tables_dir).checkpoint()
    corr = ops.pair_correlations(_rows(spark, tables_dir), top)
    links = corr.where(F.col("r") >= GROUP_MIN_R).select(F.col("term_a").alias("src"), F.col("term_b").alias("dst"))
    comps = connected_components(top.select(F.col("term").alias("id")), links)
    return comps.select(F.col("id").alias("term"), F.col("component").alias("group_id"),
                        F.col("component_size").alias("group_size"))


def approx_distinct_terms_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog++ distinct terms per year."""
    return approx.approx_distinct_terms_per_year(_rows(spark, tables_dir))


def approx_term_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals since 1981 as estimates (computed exactly)."""
    return approx.approx_term_totals(_rows(spark, tables_dir))


def correlation_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full, ascending and descending report lines of the top-term correlations, also written as text."""
    corr = save_table(pair_correlations(spark, tables_dir), f"{work_dir(spark, 'correlation-reports')}/pairs")
    lines = reports.correlation_report_lines(corr)
    out = work_dir(spark, "correlation-report-lines")
    for name in ("full", "ascending", "descending"):
        write_ranked_text(lines.where(F.col("report") == name), f"{out}/{name}", single_file=name != "full")
    return lines


# Raw shard lines ------------------------------------------------------------

def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ngram_lines")


def union_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the main job's shards q, r, s and t, repeats kept."""
    return lines_src.shard_lines(_lines(spark, tables_dir), lines_src.MAIN_SHARDS)


def ngram_line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Malformed lines of every shard with their reason."""
    return lines_src.ngram_line_rejects(_lines(spark, tables_dir))


def ingest_lines(lines: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Parse raw lines once, writing typed rows and the quarantine in a single pass.

    Output is one Parquet table partitioned by ``status`` ('ok' or
    'rejected'); the two partitions are read back as (rows, quarantine).
    """
    spark = lines.sparkSession
    classified = lines_src.classify_lines(lines).select(
        "shard", "term", "year", "match_count",
        F.when(F.col("reason").isNotNull(), F.col("line")).alias("line"), "reason",
        F.when(F.col("reason").isNull(), F.lit("ok")).otherwise(F.lit("rejected")).alias("status"),
    )
    classified.write.mode("overwrite").partitionBy("status").parquet(out_dir)
    # Read back with the written schema: an input without lines leaves no files to infer it from.
    table = spark.read.schema(classified.schema).parquet(out_dir)
    rows = table.where(F.col("status") == "ok").select("shard", "term", "year", "match_count")
    quarantine = table.where(F.col("status") == "rejected").select("shard", "line", "reason")
    return rows, quarantine


def ingest_ngram_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse every shard line into (shard, term, year, match_count); bad lines go to quarantine."""
    rows, _ = ingest_lines(_lines(spark, tables_dir), work_dir(spark, "ngram-ingest"))
    return rows


def word_trend_job(lines: DataFrame, out_dir: str, shards=lines_src.MAIN_SHARDS, k: int = ops.TOP_K,
                   report_rows: int = ops.REPORT_ROWS, rarest: bool = False,
                   both_directions: bool = True) -> DataFrame:
    """Correlate the top (or rarest) ``k`` terms of some shards and write the reports.

    Writes ``parsed`` (typed rows and quarantine), ``correlations``, and the
    text reports ``ascending`` and ``descending`` (``report_rows`` rows each)
    plus ``full`` when both directions are kept.  Returns the stored
    correlations.
    """
    rows, _ = ingest_lines(lines_src.shard_lines(lines, shards), f"{out_dir}/parsed")
    rows = rows.select("term", "year", "match_count")
    totals = ops.term_totals(rows)
    chosen = ops.rarest_terms(totals, k) if rarest else ops.top_terms(totals, k)
    corr = ops.pair_correlations(rows, chosen)
    if both_directions:
        corr = ops.both_directions(corr)
    spark = lines.sparkSession
    corr.write.mode("overwrite").parquet(f"{out_dir}/correlations")
    stored = spark.read.schema(corr.schema).parquet(f"{out_dir}/correlations")
    asc = ops.lowest_correlations(stored, report_rows).select("rank", reports.ranked_line().alias("line"))
    desc = ops.highest_correlations(stored, report_rows).select("rank", reports.ranked_line().alias("line"))
    write_ranked_text(asc, f"{out_dir}/ascending", single_file=True)
    write_ranked_text(desc, f"{out_dir}/descending", single_file=True)
    if both_directions:
        full = ops.ordered_rank(stored, "term_a", "term_b").select("rank", reports.full_line().alias("line"))
        write_ranked_text(full, f"{out_dir}/full")
    return stored


def trend_reports_from_files(spark: SparkSession, folder: str, out_dir: str, shards=lines_src.MAIN_SHARDS) -> DataFrame:
    """Main job from files to files: read the shards' text files in ``folder``, write three text reports.

    Only files of the named shards are opened.  Below ``out_dir`` it writes the
    parsed rows and the quarantine, the correlations, and the reports ``full``,
    ``ascending`` and ``descending``.  Returns the lines of the reports as
    (report, rank, line).
    """
    stored = word_trend_job(lines_src.read_shard_folder(spark, folder, shards), out_dir, shards)
    return reports.correlation_report_lines(stored)


def word_trend_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main job: shards q-t, top 500 terms, both orders of every pair, three reports."""
    return word_trend_job(_lines(spark, tables_dir), work_dir(spark, "word-trend-report"))


def rare_word_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Variant job: shard a, 100 rarest terms, one row per pair, two 100-row reports."""
    return word_trend_job(
        _lines(spark, tables_dir), work_dir(spark, "rare-word-report"), shards=lines_src.VARIANT_SHARDS,
        k=ops.RARE_K, report_rows=100, rarest=True, both_directions=False,
    )
