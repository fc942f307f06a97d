"""Funny-review classifier jobs: labels, vocabulary, model, scoring and evaluation."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chortle.operators import approx
from chortle.operators import naive_bayes as nb
from chortle.operators import reviews as rv
from chortle.operators import text as tx
from chortle.plans.review_tables import refresh_reviews
from chortle.session import work_dir
from chortle.sources import dumps
from chortle.sources.sinks import load_model, load_vocabulary, save_model, save_table, save_vocabulary
from chortle.sources.tables import read_table

HOLDOUT_START = datetime.date(2015, 1, 1)


def _reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "reviews")


def _stops(spark: SparkSession, tables_dir: str) -> list[str]:
    return tx.stop_word_list(read_table(spark, tables_dir, "stop_words"))


def _voted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rv.voted_reviews(_reviews(spark, tables_dir))


def _labelled(voted: DataFrame) -> DataFrame:
    rows = voted.select("review_id", "text", "score")
    return rv.label_reviews(rows, rv.vote_threshold(rows))


def _vocabulary(labelled: DataFrame, stops: list[str]) -> DataFrame:
    return tx.build_vocabulary(tx.token_frequencies(rv.positive_reviews(labelled), stops))


def voted_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(review_id, text, score) of reviews with a non-zero funny vote."""
    return _voted(spark, tables_dir).select("review_id", "text", "score")


def first_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 100,000 voted reviews by date, id, text and score."""
    return rv.first_reviews(_voted(spark, tables_dir))


def vote_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(n, min_score, max_score, threshold) over all voted reviews."""
    return rv.vote_threshold(_voted(spark, tables_dir))


def label_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Voted reviews with their 0/1 funny label."""
    return _labelled(_voted(spark, tables_dir))


def positive_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Voted reviews labelled funny."""
    return rv.positive_reviews(label_reviews(spark, tables_dir))


def strip_non_ascii(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(review_id, text) with non-ASCII characters deleted."""
    return tx.strip_non_ascii(_reviews(spark, tables_dir))


def tokenize_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(review_id, tokens) of every review."""
    return tx.tokenize_reviews(_reviews(spark, tables_dir))


def remove_stopwords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(review_id, tokens) without stop words."""
    return tx.remove_stopwords(tokenize_reviews(spark, tables_dir), _stops(spark, tables_dir))


def token_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(token, freq) of non-stop tokens over funny reviews."""
    return tx.token_frequencies(positive_reviews(spark, tables_dir), _stops(spark, tables_dir))


def build_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50-word feature list of funny reviews, stored as a table."""
    vocab = _vocabulary(label_reviews(spark, tables_dir), _stops(spark, tables_dir))
    return save_vocabulary(vocab, f"{work_dir(spark, 'vocabulary')}/vocabulary")


def approx_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50-word vocabulary with its counts as estimates (computed exactly)."""
    return build_vocabulary(spark, tables_dir).select(
        "idx", "token", F.col("freq").cast("double").alias("freq_estimate")
    )


def presence_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(review_id, label, features) of every labelled review."""
    labelled = label_reviews(spark, tables_dir)
    words = nb.vocabulary_words(_vocabulary(labelled, _stops(spark, tables_dir)))
    return nb.presence_vectors(labelled, words)


def fit_on_all(reviews: DataFrame, stop_words: list[str], out_dir: str) -> DataFrame:
    """Fit on all voted reviews (no cap); stores ``vocabulary`` and ``model`` below ``out_dir``."""
    labelled = _labelled(rv.voted_reviews(reviews))
    vocab = save_vocabulary(_vocabulary(labelled, stop_words), f"{out_dir}/vocabulary")
    return save_model(nb.fit(labelled, vocab), f"{out_dir}/model")


def fit_naive_bayes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model table fitted on all labelled reviews (no cap), also stored."""
    return fit_on_all(_reviews(spark, tables_dir), _stops(spark, tables_dir), work_dir(spark, "naive-bayes"))


def retrain_from_files(reviews: DataFrame, dump_path: str, stop_words: list[str], out_dir: str) -> DataFrame:
    """Merge newly delivered review files into ``reviews``, retrain, and show which verdicts change.

    Writes the merged ``reviews`` table, the ``quarantine`` of invalid lines, and
    the vocabulary and model before (``old``) and after (``new``) below
    ``out_dir``.  Returns one row per merged review: review_id, source, both
    models' margins and predictions, and whether the predictions differ.
    """
    lines = dumps.read_dump_files(reviews.sparkSession, dump_path)
    merged = refresh_reviews(reviews, lines, f"{out_dir}/reviews", f"{out_dir}/quarantine")
    old, new = (nb.ScoringWeights(fit_on_all(rows, stop_words, f"{out_dir}/{name}")) for name, rows in (("old", reviews), ("new", merged)))
    return nb.compare_models(merged, old, new, keep=("review_id", "source"))


def funny_word_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every review word's correlation with the funny votes."""
    return tx.word_signals(_reviews(spark, tables_dir), _stops(spark, tables_dir))


def classifier_vocabulary_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of the funny vocabulary each review year shares with the year before."""
    labelled = rv.label_by_year(_voted(spark, tables_dir))
    return tx.vocabulary_drift(tx.yearly_vocabularies(labelled, _stops(spark, tables_dir)))


def _all_reviews_scored(spark: SparkSession, tables_dir: str, model: DataFrame) -> DataFrame:
    return nb.predict(_reviews(spark, tables_dir), nb.ScoringWeights(model))


def predict_funny(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(review_id, margin, prediction) for every review."""
    return _all_reviews_scored(spark, tables_dir, fit_naive_bayes(spark, tables_dir))


def funny_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(review_id, prediction, verdict) for every review."""
    return nb.verdicts(predict_funny(spark, tables_dir)).select("review_id", "prediction", "verdict")


def training_confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label versus prediction counts over the training rows (a regression figure)."""
    labelled, out = label_reviews(spark, tables_dir), work_dir(spark, "training-matrix")
    vocab = save_vocabulary(_vocabulary(labelled, _stops(spark, tables_dir)), f"{out}/vocabulary")
    # Texts are cut into words once; the model is fitted on and applied to the few that count.
    hits = save_table(nb.vocabulary_hits(labelled, vocab), f"{out}/hits")
    weights = nb.ScoringWeights(save_model(nb.fit_hits(hits, vocab), f"{out}/model"))
    return nb.confusion_matrix(nb.predict_hits(hits, weights))


def holdout_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on reviews before 2015, count label versus prediction on later voted reviews."""
    reviews = _reviews(spark, tables_dir)
    cut = F.lit(HOLDOUT_START)
    train = rv.voted_reviews(reviews.where(F.col("date") < cut)).select("review_id", "text", "score")
    test = rv.voted_reviews(reviews.where(F.col("date") >= cut)).select("review_id", "text", "score")
    threshold = rv.vote_threshold(train)
    labelled = rv.label_reviews(train, threshold)
    out = work_dir(spark, "holdout")
    vocab = save_vocabulary(_vocabulary(labelled, _stops(spark, tables_dir)), f"{out}/vocabulary")
    model = save_model(nb.fit(labelled, vocab), f"{out}/model")
    scored = nb.predict(rv.label_reviews(test, threshold), nb.ScoringWeights(model), keep=("label",))
    return nb.confusion_matrix(scored)


def train_classifier(reviews: DataFrame, stop_words: list[str], out_dir: str, vote: str = "funny",
                     cap: int | None = rv.TRAINING_CAP, skip_null_votes: bool = False) -> DataFrame:
    """Training job: cap, threshold, labels, vocabulary, model; stores both tables.

    Writes ``training`` (the capped rows, which cuts the lineage of the cap),
    ``vocabulary`` and ``model`` below ``out_dir`` and returns the stored model.
    Fails when there are no training rows or the vocabulary is empty.
    """
    voted = rv.voted_reviews(reviews, vote, skip_null_votes=skip_null_votes)
    training = save_table(rv.first_reviews(voted, cap), f"{out_dir}/training")
    if training.isEmpty():
        raise ValueError("no training rows")
    labelled = _labelled(training)
    vocab = save_vocabulary(_vocabulary(labelled, stop_words), f"{out_dir}/vocabulary")
    return save_model(nb.fit(labelled, vocab), f"{out_dir}/model")


def score_job(reviews: DataFrame, model_dir: str) -> DataFrame:
    """Scoring job: load the stored model and vocabulary, score every review, no retraining."""
    spark = reviews.sparkSession
    model = load_model(spark, f"{model_dir}/model")
    vocab = load_vocabulary(spark, f"{model_dir}/vocabulary")
    weights = nb.ScoringWeights(model)
    if nb.vocabulary_words(vocab) != weights.words:
        raise ValueError("stored model and vocabulary disagree")
    return nb.verdicts(nb.predict(reviews, weights))


def train_funny_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on funny votes and store the vocabulary and model."""
    out = work_dir(spark, "funny-classifier")
    return train_classifier(_reviews(spark, tables_dir), _stops(spark, tables_dir), out)


def train_useful_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on useful votes (null votes skipped) and store the vocabulary and model."""
    out = work_dir(spark, "useful-classifier")
    return train_classifier(_reviews(spark, tables_dir), _stops(spark, tables_dir), out, vote="useful",
                            skip_null_votes=True)


def score_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and store a model, then score every review from the stored tables."""
    out = work_dir(spark, "funny-classifier")
    reviews = _reviews(spark, tables_dir)
    train_classifier(reviews, _stops(spark, tables_dir), out)
    return score_job(reviews, out)


def approx_vote_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 50th, 75th, 90th and 99th percentiles of non-zero funny votes."""
    return approx.approx_vote_percentiles(_voted(spark, tables_dir))
