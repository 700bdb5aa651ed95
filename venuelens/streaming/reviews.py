"""Streaming jobs over the review feed.

Each job cleans rows exactly as the batch ingest does (the same projection), and
keeps its progress in a checkpoint folder: a restarted query resumes after the
last committed micro-batch, so no row is lost or written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuelens.functions.time import valid_date
from venuelens.plans.ingest import clean_reviews
from venuelens.streaming.sinks import (append_to_table, read_changelog, read_feed_stream,
                                       run_until_caught_up, update_changelog)

CLEAN_REVIEW_COLUMNS = ["business_id", "cool", "date", "funny", "review_id", "stars", "text",
                        "useful", "user_id"]


def ingest_reviews(spark: SparkSession, source: str, table: str, checkpoint: str,
                   max_files_per_trigger: int | None = 500) -> DataFrame:
    """Append cleaned review rows to ``table`` until the source is caught up."""
    stream = clean_reviews(read_feed_stream(spark, source, "reviews", max_files_per_trigger))
    run_until_caught_up(append_to_table(stream, table, checkpoint))
    return spark.read.parquet(table).select(*CLEAN_REVIEW_COLUMNS)


def dedup_review_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                        max_files_per_trigger: int | None = 500) -> DataFrame:
    """Append each distinct cleaned review row once, dropping re-delivered copies.

    Rows are compared on all nine columns with nulls equal.  The dedup state is
    keyed by a SHA-256 digest of the row's JSON form (which names every non-null
    field), so it holds 32 bytes per distinct row instead of the review text.
    """
    stream = clean_reviews(read_feed_stream(spark, source, "reviews", max_files_per_trigger))
    digest = F.sha2(F.to_json(F.struct(*CLEAN_REVIEW_COLUMNS)), 256)
    distinct = stream.withColumn("_row", digest).dropDuplicates(["_row"]).drop("_row")
    run_until_caught_up(append_to_table(distinct, table, checkpoint))
    return spark.read.parquet(table).select(*CLEAN_REVIEW_COLUMNS)


def running_review_counts(spark: SparkSession, source: str, out: str, checkpoint: str,
                          max_files_per_trigger: int | None = 500) -> DataFrame:
    """Running reviews and distinct review ids per business id.

    Two update-mode queries share the source: one counts rows per business, the other
    drops repeated (business, review id) pairs before counting.  Both keep one state
    row per business (plus the seen pairs) and log only changed businesses.
    """
    def reviews():
        rows = clean_reviews(read_feed_stream(spark, source, "reviews", max_files_per_trigger))
        return rows.where(F.col("business_id").isNotNull())

    totals = reviews().groupBy("business_id").agg(F.count("*").alias("reviews"))
    distinct = (reviews().where(F.col("review_id").isNotNull())
                .dropDuplicates(["business_id", "review_id"])
                .groupBy("business_id").agg(F.count("*").alias("distinct_reviews")))
    run_until_caught_up(update_changelog(totals, f"{out}/reviews", f"{checkpoint}/reviews"))
    run_until_caught_up(update_changelog(distinct, f"{out}/distinct", f"{checkpoint}/distinct"))
    total_now = read_changelog(spark, f"{out}/reviews", ["business_id"], ["business_id", "reviews"])
    distinct_now = read_changelog(spark, f"{out}/distinct", ["business_id"],
                                  ["business_id", "distinct_reviews"])
    return total_now.join(distinct_now, "business_id", "left").select(
        "business_id", "reviews",
        F.coalesce("distinct_reviews", F.lit(0)).cast("long").alias("distinct_reviews"))


# Windows start on Mondays: the epoch (1970-01-01) was a Thursday, four days earlier.
WEEK_OFFSET = "4 days"


def weekly_review_counts(spark: SparkSession, source: str, out: str, checkpoint: str,
                         max_files_per_trigger: int | None = 500) -> DataFrame:
    """Reviews per business in Monday-to-Sunday event-time weeks.

    There is no watermark: a review counts in its own week however late it arrives.  State
    holds one row per business and week, as many as the result.
    """
    rows = clean_reviews(read_feed_stream(spark, source, "reviews", max_files_per_trigger))
    # Event time is midnight UTC of the review's valid date, so week boundaries do not
    # depend on the session time zone.
    day = F.unix_date(valid_date("date"))
    timed = rows.select("business_id", F.timestamp_seconds(day * 86400).alias("event_time")).where(
        F.col("business_id").isNotNull() & F.col("event_time").isNotNull())
    start_day = F.floor(F.unix_seconds(F.col("window.start")) / 86400).cast("int")
    weekly = (timed.groupBy("business_id", F.window("event_time", "7 days", "7 days", WEEK_OFFSET))
              .agg(F.count("*").alias("reviews"))
              .select("business_id", F.date_from_unix_date(start_day).alias("week_start"),
                      "reviews"))
    run_until_caught_up(update_changelog(weekly, out, checkpoint))
    return read_changelog(spark, out, ["business_id", "week_start"],
                          ["business_id", "week_start", "reviews"])
