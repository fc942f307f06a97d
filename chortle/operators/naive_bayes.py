"""Bernoulli naive Bayes over word presence: fitting, scoring and evaluation.

With N rows, N_c of class c and N_cj of those containing word j:

    p_cj         = (N_cj + alpha) / (N_c + 2 alpha)
    log_prior_c  = ln(N_c / N)           (priors are not smoothed)
    margin       = (log_prior_1 - log_prior_0)
                   + sum_j [x_j (ln p_1j - ln p_0j) + (1 - x_j)(ln(1-p_1j) - ln(1-p_0j))]

and the prediction is 1 when margin > 0 (a tie goes to 0).  Absent words count
through the (1 - x_j) terms.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chortle.functions import text as T

ALPHA = 1.0
VERDICTS = ("not funny", "funny")


def vocabulary_words(vocabulary: DataFrame) -> list[str]:
    """Vocabulary tokens in idx order; the table is bounded by its size parameter."""
    rows = vocabulary.where(F.col("token").isNotNull()).select("idx", "token").collect()
    return [r["token"] for r in sorted(rows, key=lambda r: r["idx"])]


def presence_vectors(labelled: DataFrame, words: list[str]) -> DataFrame:
    """(review_id, label, features): one 0/1 per vocabulary word, in idx order."""
    return labelled.select("review_id", "label", T.presence(T.tokens("text"), words).alias("features"))


def fit(labelled: DataFrame, vocabulary: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Model table: one row per label in {0, 1} and vocabulary idx.

    Columns label, idx, token, class_count, feature_count, log_prior,
    log_prob, log_neg_prob.  Word presence is counted by exploding each row's
    distinct vocabulary hits and aggregating per (label, token); nothing is
    gathered per row.  Reading the model fails on no rows or an empty
    vocabulary.
    """
    return fit_hits(vocabulary_hits(labelled, vocabulary), vocabulary, alpha)


def vocabulary_hits(labelled: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """(label, hits): the vocabulary words in each text, all that fitting and scoring need of it."""
    words = vocabulary_words(vocabulary)
    if not words:
        raise ValueError("empty vocabulary")
    return labelled.select("label", T.vocabulary_hits(T.tokens("text"), words).alias("hits"))


def fit_hits(labelled: DataFrame, vocabulary: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """The model table of ``fit``, from rows of ``vocabulary_hits``."""
    hits = labelled.select("label", F.explode("hits").alias("token"))
    feature_counts = hits.groupBy("label", "token").agg(F.count(F.lit(1)).alias("feature_count"))
    class_counts = labelled.groupBy("label").agg(F.count(F.lit(1)).alias("class_count"))
    grid = vocabulary.where(F.col("token").isNotNull()).select(
        F.explode(F.array(F.lit(0), F.lit(1))).alias("label"), "idx", "token"
    )
    counted = (
        grid.join(F.broadcast(class_counts), "label", "left")
        .join(F.broadcast(feature_counts), ["label", "token"], "left")
        .select(
            "label", "idx", "token",
            F.coalesce("class_count", F.lit(0)).cast("bigint").alias("class_count"),
            F.coalesce("feature_count", F.lit(0)).cast("bigint").alias("feature_count"),
        )
    )
    n_total = class_counts.select(F.coalesce(F.sum("class_count"), F.lit(0))).scalar()
    guard = F.when(n_total == 0, F.raise_error(F.lit("no training rows")))
    p = (F.col("feature_count") + F.lit(alpha)) / (F.col("class_count") + F.lit(2.0 * alpha))
    prior = F.when(F.col("class_count") > 0, F.log(F.col("class_count") / n_total))
    return counted.select(
        F.col("label").cast("int").alias("label"), F.col("idx").cast("int").alias("idx"), "token",
        "class_count", "feature_count",
        F.coalesce(guard, prior).alias("log_prior"),
        F.log(p).alias("log_prob"),
        F.log(F.lit(1.0) - p).alias("log_neg_prob"),
    )


class ScoringWeights:
    """The per-word terms of the margin, read once from a stored model table."""

    def __init__(self, model: DataFrame):
        rows = model.collect()
        by_label = {0: {}, 1: {}}
        counts = {0: 0, 1: 0}
        priors = {0: None, 1: None}
        for r in rows:
            by_label[r["label"]][r["idx"]] = r
            counts[r["label"]] = r["class_count"]
            priors[r["label"]] = r["log_prior"]
        idxs = sorted(by_label[0])
        if not idxs or idxs != sorted(by_label[1]):
            raise ValueError("model table must hold both labels for the same vocabulary")
        self.words = [by_label[0][i]["token"] for i in idxs]
        self.present = [by_label[1][i]["log_prob"] - by_label[0][i]["log_prob"] for i in idxs]
        self.absent = [by_label[1][i]["log_neg_prob"] - by_label[0][i]["log_neg_prob"] for i in idxs]
        self.only_class = None
        if counts[0] == 0 or counts[1] == 0:
            self.only_class = 1 if counts[1] > 0 else 0
            self.prior_diff = None
        else:
            self.prior_diff = priors[1] - priors[0]


def predict(texts: DataFrame, weights: ScoringWeights, keep: tuple[str, ...] = ("review_id",)) -> DataFrame:
    """``keep`` columns plus margin (rounded to 6 places) and prediction for every row.

    A map-only projection: the weights travel inside the plan as literals.
    When the model saw one class only, margin is null and that class is
    predicted.
    """
    cols = [F.col(c) for c in keep]
    if weights.only_class is not None:
        return texts.select(*cols, *_scores("_hits", weights))
    # Hits are projected once; the 50 per-word terms are then added in
    # vocabulary order as plain arithmetic, which stays in whole-stage codegen.
    with_hits = texts.select(*cols, T.vocabulary_hits(T.tokens("text"), weights.words).alias("_hits"))
    return with_hits.select(*keep, *_scores("_hits", weights))


def predict_hits(labelled: DataFrame, weights: ScoringWeights) -> DataFrame:
    """label, margin and prediction for every row of ``vocabulary_hits``."""
    return labelled.select("label", *_scores("hits", weights))


def _scores(hits: str, weights: ScoringWeights, prefix: str = "") -> tuple[Column, Column]:
    """The margin and the prediction as columns, from the vocabulary words found in a text."""
    if weights.only_class is not None:
        return (F.lit(None).cast("double").alias(f"{prefix}margin"),
                F.lit(weights.only_class).cast("int").alias(f"{prefix}prediction"))
    raw = F.lit(float(weights.prior_diff))
    for w, h, m in zip(weights.words, weights.present, weights.absent):
        raw = raw + F.when(F.array_contains(hits, F.lit(w)), F.lit(float(h))).otherwise(F.lit(float(m)))
    margin = F.round(raw, 6) + F.lit(0.0)
    return margin.alias(f"{prefix}margin"), (margin > 0).cast("int").alias(f"{prefix}prediction")


def compare_models(texts: DataFrame, old: ScoringWeights, new: ScoringWeights, keep: tuple[str, ...] = ("review_id",)) -> DataFrame:
    """``keep`` columns, both models' margins and predictions, and ``changed`` where the predictions differ.

    Each text is read and cut into tokens once for both models.
    """
    tokens = texts.select(*keep, T.tokens("text").alias("_tokens"))
    hits = tokens.select(*keep, T.vocabulary_hits("_tokens", old.words).alias("_old"),
                         T.vocabulary_hits("_tokens", new.words).alias("_new"))
    scored = hits.select(*keep, *_scores("_old", old, "old_"), *_scores("_new", new, "new_"))
    return scored.withColumn("changed", F.col("old_prediction") != F.col("new_prediction"))


def verdicts(predictions: DataFrame, names: tuple[str, str] = VERDICTS) -> DataFrame:
    """``predictions`` plus ``verdict``: names[0] for class 0, names[1] otherwise."""
    return predictions.withColumn(
        "verdict", F.when(F.col("prediction") == 0, F.lit(names[0])).otherwise(F.lit(names[1]))
    )


def confusion_matrix(scored: DataFrame) -> DataFrame:
    """(label, prediction, n_rows) for all four combinations, zeros included."""
    counts = scored.groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("n_rows"))
    cells = scored.sparkSession.range(4).select(
        (F.col("id") / 2).cast("int").alias("label"), (F.col("id") % 2).cast("int").alias("prediction")
    )
    return cells.join(F.broadcast(counts), ["label", "prediction"], "left").select(
        "label", "prediction", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows")
    )
