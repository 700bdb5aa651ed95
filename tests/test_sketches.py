"""Sketch-based statistics stay within their stated error of the exact answers."""

import math
from collections import defaultdict

import pytest

from venuelens import jobs
from venuelens.plans import approx, curation
from venuelens.plans.ingest import clean_reviews
from venuelens.sources.feeds import FeedSet


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_distinct_reviewers_within_tolerance(spark, data_root, folder):
    path = str(data_root / folder)
    got = {r.business_id: r.reviewers for r in jobs.approx_distinct_reviewers(spark, path).collect()}
    exact = defaultdict(set)
    for r in clean_reviews(FeedSet(spark, path).reviews).select("business_id", "user_id").collect():
        if r.business_id is not None and r.user_id is not None:
            exact[r.business_id].add(r.user_id)
    assert set(got) == set(exact)
    for business, users in exact.items():
        n = len(users)
        if n <= 100:
            assert abs(got[business] - n) <= 1
        else:
            assert abs(got[business] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_length_quantiles_within_rank_tolerance(spark, data_root, folder):
    path = str(data_root / folder)
    got = {r.business_id: r for r in jobs.approx_review_length_quantiles(spark, path).collect()}
    lengths = defaultdict(list)
    reviews = curation.dedup_reviews(clean_reviews(FeedSet(spark, path).reviews))
    for r in reviews.select("business_id", "text").collect():
        if r.business_id is not None and r.text is not None:
            lengths[r.business_id].append(len(r.text))
    assert set(got) == set(lengths)
    for business, values in lengths.items():
        values.sort()
        n = len(values)
        row = got[business]
        assert row.reviews == n
        slack = max(1, 0.01 * n)
        for p, value in ((0.5, row.p50_chars), (0.9, row.p90_chars)):
            target = max(1, math.ceil(p * n))
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks and min(abs(r - target) for r in ranks) <= slack, (business, p)


def test_small_reviewer_counts_are_exact_within_one(spark):
    """Thousands of businesses with 50 to 100 reviewers each, made up for the test."""
    rows = spark.range(2000).selectExpr("id AS b", "explode(sequence(1, 50 + id % 51)) AS u").selectExpr(
        "concat('b', b) AS business_id", "concat(b, 'u', u) AS user_id")
    got = approx.approx_distinct_reviewers(rows).collect()
    assert len(got) == 2000
    assert all(abs(r.reviewers - (50 + int(r.business_id[1:]) % 51)) <= 1 for r in got)
