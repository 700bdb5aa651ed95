"""Approximate per-business statistics with mergeable sketches.

``hll_sketch_agg`` (HyperLogLog, small for few values) and ``percentile_approx`` (a
Greenwald-Khanna summary) keep a bounded buffer per group and merge partial
buffers map-side, so a business holding a large share of all reviews costs no
more memory than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuelens.functions.text import trim_spaces


def approx_distinct_reviewers(reviews: DataFrame, log2_buckets: int = 14) -> DataFrame:
    """Estimated distinct trimmed reviewers per trimmed business id.

    With 2**14 buckets the standard error is under 1%, and small counts are exact.
    """
    pairs = reviews.select(trim_spaces("business_id").alias("business_id"),
                           trim_spaces("user_id").alias("user_id")).where(
        F.col("business_id").isNotNull() & F.col("user_id").isNotNull())
    return pairs.groupBy("business_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", log2_buckets)).alias("reviewers"))


def approx_review_length_quantiles(reviews: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Review count and approximate median and 90th percentile of text length
    (characters) per business.

    ``accuracy`` 1000 bounds the rank error at 0.1% of a business's reviews, well
    inside a 1% tolerance, with a tenth of the summary size of the default.
    """
    lengths = reviews.where(F.col("text").isNotNull() & F.col("business_id").isNotNull()).select(
        "business_id", F.length("text").cast("long").alias("n_chars"))
    q = F.percentile_approx("n_chars", [0.5, 0.9], accuracy)
    return lengths.groupBy("business_id").agg(F.count("*").alias("reviews"), q.alias("q")).select(
        "business_id", "reviews", F.col("q")[0].alias("p50_chars"), F.col("q")[1].alias("p90_chars"))
