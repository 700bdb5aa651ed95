"""Full-text search over reviews: an inverted index scored with BM25."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuelens.functions.text import word_tokens
from venuelens.operators.ranking import top_k_per_group
from venuelens.session import checkpoint_frame

SATURATION, LENGTH_WEIGHT = 1.2, 0.75        # k1 and b of BM25
SMALL_VOCABULARY = 200_000                   # query words that every executor may hold


def matching_reviews(reviews: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """(query, rank, review_id, score) of the ``k`` reviews that match each query best.

    ``reviews`` has one row per review_id with its text, ``queries`` a text ``query``.  Both
    are cut into words in the same way.  A review's score is the BM25 weight of the query's
    distinct words that it holds; equal scores rank by review_id.  Reviews without words
    do not count; a query without a match gives no row.

    Only the queries' words are indexed, once each, whatever the number of queries.
    """
    asked = queries.select("query").distinct().select(
        "query", F.explode(F.array_distinct(word_tokens("query"))).alias("word"))
    vocabulary = asked.select("word").distinct()
    if vocabulary.count() <= SMALL_VOCABULARY:
        vocabulary = F.broadcast(vocabulary)
    worded = reviews.select("review_id", word_tokens("text").alias("words")).where(F.size("words") > 0)
    total, mean_length = worded.agg(F.count("*"), F.avg(F.size("words"))).first()
    index = checkpoint_frame(worded.select("review_id", F.size("words").alias("length"), F.explode("words").alias("word"))
                             .join(vocabulary, "word").groupBy("word", "review_id", "length").agg(F.count("*").alias("f")))
    rarity = index.groupBy("word").agg(F.count("*").alias("n")).select(
        "word", F.log(1 + (F.lit(total) - F.col("n") + 0.5) / (F.col("n") + 0.5)).alias("rarity"))
    long = 1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / F.lit(mean_length)
    weight = F.col("rarity") * (SATURATION + 1) * F.col("f") / (F.col("f") + SATURATION * long)
    scored = index.join(asked.join(rarity, "word"), "word").groupBy("query", "review_id").agg(
        F.round(F.sum(weight), 6).alias("score"))
    ranked = top_k_per_group(scored, ["query"], [F.col("score").desc(), F.col("review_id")], k, spread_col="review_id")
    return ranked.select("query", F.col("rank").cast("int").alias("rank"), "review_id", "score")
