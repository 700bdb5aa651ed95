"""Word statistics over review texts.

Token counts are reduced per (side, word) with map-side combining; the corpus
totals the scores need are read from a checkpointed copy of those counts (one row
per distinct word), so the review texts are tokenized only once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuelens.functions.text import lower_nonempty_tokens, word_tokens
from venuelens.operators.ranking import top_k_per_group
from venuelens.session import checkpoint_frame

REVIEWS_PER_TASK = 10_000


def _checkpointed(df: DataFrame) -> DataFrame:
    return checkpoint_frame(df)


def tasks_for(reviews: DataFrame) -> int:
    """So many partitions that one holds the same amount however many reviews there are."""
    return max(1, -(-reviews.count() // REVIEWS_PER_TASK))


def side_counts(business_rows: DataFrame, reviews: DataFrame) -> DataFrame:
    """How often each word occurs in reviews of closed and of open businesses.

    Reviews learn their side before their words are counted, so a task holds one counter
    for each word, not for each word of each business.
    """
    side = business_rows.where(F.col("is_open").isin(0, 1)).select(
        "business_id", (F.col("is_open") == 0).alias("first_side"))
    tokens = reviews.where(F.col("text").isNotNull()).select("business_id", "text").join(side, "business_id").select(
        "first_side", F.explode(lower_nonempty_tokens("text")).alias("word"))
    return tokens.groupBy("word").agg(F.count(F.when(F.col("first_side"), 1)).alias("closed_count"),
                                      F.count(F.when(~F.col("first_side"), 1)).alias("open_count"))


def closed_vs_open_words(business_rows: DataFrame, reviews: DataFrame) -> DataFrame:
    """Words typical of reviews of closed (positive score) versus open businesses."""
    return smoothed_log_odds(side_counts(business_rows, reviews), "closed_count", "open_count")


def closure_warnings(business_rows: DataFrame, reviews: DataFrame, k: int = 10) -> DataFrame:
    """For each open business, the ``k`` words of its reviews most typical of closed ones.

    ``business_rows`` has business_id and is_open, one row per business.  Copies of a review
    count once.  A word's score is its count in the business's reviews times its log-odds.
    More reviews are counted in more tasks, not in larger ones.
    """
    tasks = tasks_for(reviews)
    side = business_rows.where(F.col("is_open").isin(0, 1)).select("business_id", "is_open")
    texts = (reviews.select("review_id", "business_id", "text").dropna()
             .join(side.hint("shuffle_hash"), "business_id").repartition(tasks, "review_id").distinct())
    counts = _checkpointed(
        texts.select("business_id", "is_open", F.explode(word_tokens("text")).alias("word"))
        .repartition(tasks, "business_id", "word")
        .groupBy("business_id", "is_open", "word").agg(F.count("*").alias("word_count")))
    sides = counts.groupBy("word").agg(
        F.sum(F.when(F.col("is_open") == 0, F.col("word_count")).otherwise(0)).alias("closed_count"),
        F.sum(F.when(F.col("is_open") == 1, F.col("word_count")).otherwise(0)).alias("open_count"))
    typical = smoothed_log_odds(sides, "closed_count", "open_count").where(
        F.col("log_odds") > 0).select("word", "log_odds")
    scored = counts.where(F.col("is_open") == 1).join(typical, "word").withColumn(
        "score", F.round(F.col("word_count") * F.col("log_odds"), 6))
    top = top_k_per_group(scored, ["business_id"], [F.col("score").desc(), F.col("word").asc()], k,
                          spread_col="word")
    return top.select("business_id", F.col("rank").cast("int").alias("rank"), "word", "word_count",
                      "log_odds", "score")


def star_word_log_odds(reviews: DataFrame) -> DataFrame:
    """Words typical of five-star (positive score) versus one-star reviews."""
    rated = reviews.where(F.col("text").isNotNull() & F.col("stars").isin(5.0, 1.0))
    tokens = rated.select((F.col("stars") == 5.0).alias("first_side"),
                          F.explode(lower_nonempty_tokens("text")).alias("word"))
    counts = tokens.groupBy("word").agg(
        F.count(F.when(F.col("first_side"), 1)).alias("five_count"),
        F.count(F.when(~F.col("first_side"), 1)).alias("one_count"))
    return smoothed_log_odds(counts, "five_count", "one_count")


def smoothed_log_odds(counts: DataFrame, first: str, second: str,
                      min_total: int = 5) -> DataFrame:
    """Score words by ln((c+1)/(C+V)) - ln((o+1)/(O+V)).

    ``counts`` has one row per word with its counts c and o on the two sides; C and O
    are the side totals and V the number of distinct words.  Words with c + o below
    ``min_total`` are dropped after scoring.
    """
    counts = _checkpointed(counts.select("word", F.col(first).cast("long").alias(first),
                                         F.col(second).cast("long").alias(second)))
    totals = counts.agg(F.sum(first).alias("C"), F.sum(second).alias("O"),
                        F.count("*").alias("V")).first()
    c_total, o_total, vocab = (totals["C"] or 0), (totals["O"] or 0), totals["V"]
    c, o = F.col(first), F.col(second)
    score: Column = (F.log((c + 1) / F.lit(float(c_total + vocab)))
                     - F.log((o + 1) / F.lit(float(o_total + vocab))))
    return counts.where(c + o >= min_total).select("word", first, second,
                                                   score.alias("log_odds"))


def heavy_hitter_words(reviews: DataFrame, share: float = 0.001) -> DataFrame:
    """Tokens making up at least ``share`` of all review tokens, with their counts.

    Counts are exact: the per-word reduction combines map-side and its output is
    one row per distinct word, which is small next to the texts.
    """
    tokens = reviews.where(F.col("text").isNotNull()).select(
        F.explode(word_tokens("text")).alias("word"))
    counts = _checkpointed(tokens.groupBy("word").agg(F.count("*").alias("word_count")))
    total = counts.agg(F.sum("word_count").alias("n")).first()["n"] or 0
    return counts.where(F.col("word_count") >= F.lit(share * total))
