"""Held-out quality of the models, and the k-means fixed point."""

from itertools import product

import numpy as np
from pyspark.sql import functions as F

from venuelens import jobs
from venuelens.plans import curation, models
from venuelens.plans.ingest import clean_reviews
from venuelens.sources.feeds import FeedSet


def test_best_monotone_classes_picks_ordered_cuts():
    hist = [[5, 0, 0], [1, 4, 0], [0, 3, 2], [0, 0, 6]]
    assert models._best_monotone_classes(hist) == [0, 1, 1, 2]


def test_star_classifier_beats_baselines_on_held_out_reviews(spark, data_root):
    folder = str(data_root / "sf0.1")
    got = jobs.review_star_classifier(spark, folder).toPandas()
    reviews = curation.dedup_reviews(clean_reviews(FeedSet(spark, folder).reviews)).where(
        F.col("stars").isNotNull() & F.col("text").isNotNull())
    train = reviews.where(~models.held_out("review_id", 5)).select("stars").toPandas().stars
    test_ids = reviews.where(models.held_out("review_id", 5)).count()
    assert len(got) == test_ids
    assert got.predicted_stars.between(1, 5).all()
    majority = train.round().mode()[0]
    accuracy = (got.predicted_stars == got.stars.round()).mean()
    assert accuracy >= (got.stars.round() == majority).mean() + 0.05
    assert (got.predicted_stars - got.stars).abs().mean() < (got.stars - train.mean()).abs().mean()


def test_closure_classifier_ranks_closed_businesses_higher(spark, data_root):
    got = jobs.closure_classifier(spark, str(data_root / "sf0.1")).withColumn(
        "is_test", models.held_out("business_id", 4)).toPandas()
    assert got.p_closed.between(0, 1).all()
    test = got[got.is_test]
    pos, neg = test[test.is_open == 0].p_closed, test[test.is_open == 1].p_closed
    auc = np.mean([1.0 if p > n else 0.5 if p == n else 0.0 for p, n in product(pos, neg)])
    assert auc >= 0.6


def test_member_clusters_are_a_fixed_point(spark, data_root):
    folder = str(data_root / "sf0.01")
    got = jobs.member_clusters(spark, folder).toPandas().set_index("user_id")
    profiles = models.member_profiles(FeedSet(spark, folder).members).toPandas()
    x = np.array(profiles.x.tolist())
    labels = got.loc[profiles.user_id.values].cluster.values
    assert sorted(set(labels)) == list(range(8))
    centres = np.array([x[labels == c].mean(axis=0) for c in range(8)])
    d2 = ((x[:, None, :] - centres[None]) ** 2).sum(-1)
    own = d2[np.arange(len(x)), labels]
    assert np.all(own <= d2.min(axis=1) + 1e-9)
    assert np.allclose(got.loc[profiles.user_id.values].distance2.values, own)


def test_review_topics_give_a_mixture_per_review(spark, data_root):
    folder = str(data_root / "sf0.01")
    got = jobs.review_topics(spark, folder).toPandas()
    reviews = curation.dedup_reviews(clean_reviews(FeedSet(spark, folder).reviews))
    assert len(got) == reviews.where(F.col("text").isNotNull()).count()
    sums = got.topic_mixture.map(sum)
    assert np.allclose(sums, 1.0, atol=1e-6)
    assert got.apply(lambda r: int(np.argmax(r.topic_mixture)) == r.top_topic, axis=1).all()
    assert got.top_topic_words.map(len).eq(10).all()


def test_word_vectors_cover_frequent_words(spark, data_root):
    got = jobs.review_word_vectors(spark, str(data_root / "sf0.01")).toPandas()
    assert got.word.is_unique and len(got) > 100
    assert got.vector.map(len).eq(50).all()


def test_clusters_may_settle_up_to_rounding(spark, data_root, monkeypatch):
    asked, k_means = [], models.KMeans
    monkeypatch.setattr(models, "KMeans", lambda **options: asked.append(options["tol"]) or k_means(**options))
    jobs.member_clusters(spark, str(data_root / "sf0.001"))
    assert asked and all(0 < tol <= 1e-9 for tol in asked)
