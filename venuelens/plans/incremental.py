"""The six reports, brought up to date by each delivery of reviews and check-ins.

What the reports count is additive, so sums over all earlier deliveries are kept instead of
the deliveries.  A new delivery is summed on its own and added to them.  Sums and reports
are published as one version together with the delivery's name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuelens.functions.text import space_tokens
from venuelens.plans.reports import (GRAINS, described_checkins, described_word_counts,
                                     named_review_counts)
from venuelens.sources.tables import read_table, write_tables
from venuelens.sources.versions import latest_version, publish, versions

# Keys of each table of sums; its other columns add up.
SUM_KEYS = {
    "review_sums": ["business_id"],
    "word_sums": ["business_id", "words"],
    "checkin_sums": ["business_id", *[name for name, _ in GRAINS.values()]],
}


def delivery_sums(review: DataFrame, checkin: DataFrame) -> dict[str, DataFrame]:
    """What one delivery of cleaned reviews and check-in events adds to the sums."""
    tokens = review.where(F.col("text").isNotNull()).select(
        "business_id", F.explode(space_tokens("text")).alias("words"))
    periods = [bucket(F.col("date")).alias(name) for name, bucket in GRAINS.values()]
    return {
        "review_sums": review.groupBy("business_id").agg(
            F.count("*").alias("review_count"), F.count("stars").alias("rated"), F.sum("stars").alias("stars")),
        "word_sums": tokens.groupBy("business_id", "words").agg(F.count("*").alias("word_count")),
        "checkin_sums": checkin.groupBy("business_id", *periods).agg(F.count("*").alias("count")),
    }


def added_up(name: str, sums: DataFrame) -> DataFrame:
    """A table of sums with one row per key; null keys are equal."""
    keys = SUM_KEYS[name]
    return sums.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums.columns if c not in keys])


def by_business(spark: SparkSession, sums: DataFrame) -> DataFrame:
    """``sums`` dealt by business, so that adding up and joining with businesses need no further shuffle.

    The number of partitions is given, as adaptive execution would merge partitions otherwise
    and the join would have to deal them anew.
    """
    return sums.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "business_id")


def _write_reports(spark: SparkSession, business: DataFrame, words: DataFrame, folder: str) -> None:
    reviews, checkins = (read_table(spark, folder, name) for name in ("review_sums", "checkin_sums"))
    rated = F.when(F.col("rated") > 0, F.round(F.col("stars") / F.col("rated"), 0))
    write_tables({
        "review_count": named_review_counts(business, reviews.select("business_id", "review_count")),
        "business_closed_words": described_word_counts(business, words),
        "business_stars_avg": reviews.select("business_id", rated.alias("avg_stars"))}, folder)
    means = read_table(spark, folder, "business_stars_avg")
    write_tables({
        f"business_checkin_{grain}_stars_compare": described_checkins(
            business, checkins.groupBy(name, "business_id").agg(F.sum("count").alias("count")), means, grain)
        for grain, (name, _) in GRAINS.items()}, folder)


def take_delivery(spark: SparkSession, root: str, delivery: str, business: DataFrame,
                  review: DataFrame, checkin: DataFrame) -> str:
    """Bring the reports under ``root`` up to date and return the folder that holds them.

    ``business`` is the whole cleaned business table; ``review`` and ``checkin`` are the
    cleaned rows of this delivery only.  A delivery whose name was taken in before changes
    nothing; equal rows of other deliveries count again.  Deliveries may come in any order.
    After a stop the earlier version stands, and taking the delivery in again completes it.
    """
    if not versions(spark, root).where(F.col("delivery") == delivery).isEmpty():
        return latest_version(spark, root).folder
    last, new = latest_version(spark, root), delivery_sums(review, checkin)

    def write(folder: str) -> None:
        sums = {name: read_table(spark, last.folder, name).unionByName(rows) if last else rows
                for name, rows in new.items()}
        sums["word_sums"] = by_business(spark, sums["word_sums"])
        sums = {name: added_up(name, rows) for name, rows in sums.items()}
        words = sums["word_sums"].persist()      # written as sums, then joined for the report
        try:
            write_tables(sums, folder)
            _write_reports(spark, business, words, folder)
        finally:
            words.unpersist()
    return publish(spark, root, delivery, write).folder
