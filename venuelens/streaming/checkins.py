"""Streaming daily check-in counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuelens.functions.time import day_text
from venuelens.plans.ingest import checkin_events
from venuelens.streaming.sinks import (read_changelog, read_feed_stream, run_until_caught_up,
                                       update_changelog)


def daily_checkin_counts(spark: SparkSession, source: str, out: str, checkpoint: str,
                         max_files_per_trigger: int | None = 500) -> DataFrame:
    """Check-ins per business and valid day, kept current as check-in records arrive."""
    events = checkin_events(read_feed_stream(spark, source, "checkins", max_files_per_trigger))
    daily = events.select("business_id", day_text("date").alias("day")).where(
        F.col("day").isNotNull()).groupBy("business_id", "day").agg(
        F.count("*").alias("checkins"))
    run_until_caught_up(update_changelog(daily, out, checkpoint))
    return read_changelog(spark, out, ["business_id", "day"], ["business_id", "day", "checkins"])
