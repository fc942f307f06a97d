"""Review labelling, vocabulary, naive Bayes fit and scoring on hand-made reviews."""

from __future__ import annotations

import datetime
import random

import pytest

from chortle.operators import naive_bayes as nb
from chortle.operators import reviews as rv
from chortle.operators import text as tx
from chortle.operators.ordering import first_rows
from chortle.plans.classifier import score_job, train_classifier

# A small stop list made up for these tests.
STOPS = ["a", "don", "in", "t", "the", "was"]
SCHEMA = ("review_id string, date date, text string, "
          "votes struct<cool:bigint,funny:bigint,useful:bigint>")


def reviews_df(spark, rows):
    d = datetime.date(2010, 1, 1)
    return spark.createDataFrame([(rid, d, text, (0, funny, 0)) for rid, funny, text in rows], SCHEMA)


HAND_MADE = [
    ("r1", 0, "goat goat"),
    ("r2", 1, "The soup was cold."),
    ("r3", 2, "Goats, slow staff"),
    ("r4", 6, "A goat? Fine soup."),
    ("r5", 7, "Goat GOAT goat in the café!"),
    ("r6", 9, "Don't tip the goat $20.00"),
]


@pytest.fixture
def labelled(spark):
    voted = rv.voted_reviews(reviews_df(spark, HAND_MADE)).select("review_id", "text", "score")
    return rv.label_reviews(voted, rv.vote_threshold(voted))


def test_threshold_and_labels(spark, labelled):
    voted = rv.voted_reviews(reviews_df(spark, HAND_MADE))
    t = rv.vote_threshold(voted).first()
    assert (t.n, t.min_score, t.max_score, t.threshold) == (5, 1, 9, 7.0)
    assert {r.review_id: r.label for r in labelled.collect()} == {"r2": 0, "r3": 0, "r4": 0, "r5": 1, "r6": 1}


def test_cap_moves_threshold(spark):
    voted = rv.voted_reviews(reviews_df(spark, HAND_MADE))
    capped = rv.first_reviews(voted, 3)
    assert sorted(r.review_id for r in capped.collect()) == ["r2", "r3", "r4"]
    assert rv.vote_threshold(capped).first().threshold == 4.75


def test_vocabulary_and_vectors(spark, labelled):
    freqs = {r.token: r.freq for r in tx.token_frequencies(rv.positive_reviews(labelled), STOPS).collect()}
    assert freqs == {"goat": 4, "00": 1, "20": 1, "caf": 1, "tip": 1}
    vocab = tx.build_vocabulary(tx.token_frequencies(rv.positive_reviews(labelled), STOPS), 3)
    assert [(r.idx, r.token) for r in vocab.where("token is not null").orderBy("idx").collect()] == [
        (0, "goat"), (1, "00"), (2, "20")]
    feats = {r.review_id: r.features for r in nb.presence_vectors(labelled, ["goat", "00", "20"]).collect()}
    assert feats == {"r2": [0, 0, 0], "r3": [0, 0, 0], "r4": [1, 0, 0], "r5": [1, 0, 0], "r6": [1, 1, 1]}


def test_fit_and_margins(spark, labelled):
    vocab = tx.build_vocabulary(tx.token_frequencies(rv.positive_reviews(labelled), STOPS), 3)
    model = nb.fit(labelled, vocab)
    counts = {(r.label, r.idx): (r.class_count, r.feature_count) for r in model.collect()}
    assert counts == {(0, 0): (3, 1), (0, 1): (3, 0), (0, 2): (3, 0), (1, 0): (2, 2), (1, 1): (2, 1), (1, 2): (2, 1)}
    texts = spark.createDataFrame(
        [("a", "nothing here"), ("b", "goat"), ("c", "GOAT 20"), ("d", "goat $20.00"), ("e", "gôat")],
        "review_id string, text string",
    )
    scored = {r.review_id: (r.margin, r.prediction) for r in nb.predict(texts, nb.ScoringWeights(model)).collect()}
    assert scored["a"] == (-2.220941, 0)
    assert scored["b"] == (-0.716864, 0)
    assert scored["c"] == (0.669431, 1)
    assert scored["d"] == (2.055725, 1)
    assert scored["e"][1] == 0


def test_equal_votes_predict_the_only_class(spark):
    rows = [("x1", 3, "ha ha"), ("x2", 3, "ho ho")]
    voted = rv.voted_reviews(reviews_df(spark, rows)).select("review_id", "text", "score")
    lab = rv.label_reviews(voted, rv.vote_threshold(voted))
    assert {r.label for r in lab.collect()} == {1}
    vocab = tx.build_vocabulary(tx.token_frequencies(rv.positive_reviews(lab), STOPS), 5)
    out = nb.predict(voted, nb.ScoringWeights(nb.fit(lab, vocab))).collect()
    assert {(r.margin, r.prediction) for r in out} == {(None, 1)}


def test_failures(spark, scratch):
    with pytest.raises(Exception, match="no voted reviews"):
        voted = rv.voted_reviews(reviews_df(spark, [("z", 0, "zero votes")]))
        rv.vote_threshold(voted).collect()
    with pytest.raises(Exception, match="null text"):
        rv.voted_reviews(reviews_df(spark, [("z", 1, None)])).collect()
    with pytest.raises(ValueError, match="empty vocabulary"):
        train_classifier(reviews_df(spark, [("s", 2, "the a in")]), STOPS, scratch)


def test_stored_model_scores_like_fitted(spark, scratch):
    reviews = reviews_df(spark, HAND_MADE)
    model = train_classifier(reviews, STOPS, scratch)
    direct = {r.review_id: r.margin for r in nb.predict(reviews, nb.ScoringWeights(model)).collect()}
    stored = {r.review_id: (r.margin, r.verdict) for r in score_job(reviews, scratch).collect()}
    assert {k: v[0] for k, v in stored.items()} == direct
    assert {v[1] for v in stored.values()} <= {"funny", "not funny"}


def test_first_rows_matches_sorting(spark):
    rng = random.Random(3)
    rows = [(rng.randint(1, 4), rng.choice("abc"), rng.choice(["x", "y"]), rng.randint(0, 2)) for _ in range(300)]
    df = spark.createDataFrame(rows, "d int, id string, t string, s int").repartition(4)
    for n in (0, 1, 17, 150, 299, 300, 1000):
        got = sorted(tuple(r) for r in first_rows(df, n, ["d", "id", "t", "s"]).collect())
        assert got == sorted(rows)[:n], n


def test_vocabulary_hits_are_all_that_a_model_needs(spark):
    labelled = spark.createDataFrame([(1, "Fun fun pie"), (1, "pie, naïve"), (0, "dull"), (0, ""), (0, "fun dull")], "label int, text string")
    vocab = spark.createDataFrame([(0, "fun", 3), (1, "pie", 2)], "idx int, token string, freq long")
    hits = nb.vocabulary_hits(labelled, vocab)
    model = nb.fit_hits(hits, vocab)
    assert sorted(model.collect()) == sorted(nb.fit(labelled, vocab).collect())
    weights = nb.ScoringWeights(model)
    assert sorted(nb.predict_hits(hits, weights).collect()) == sorted(nb.predict(labelled, weights, keep=("label",)).collect())
