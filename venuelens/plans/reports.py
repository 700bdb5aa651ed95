"""Report stage: six business reports over the cleaned tables.

Every report aggregates the fact table first and joins business attributes to
the aggregate, so the join sees one row per (bucket, business) instead of one
row per review or check-in.  Counts and means combine map-side, which keeps a
business holding a large share of all reviews from overloading one task.  Only the
join of words carries a hint: adaptive execution turns the others into broadcast joins
when the business side is measured small, splits skewed partitions otherwise.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from venuelens.functions.text import space_tokens
from venuelens.functions.time import day_text, iso_week, leading_date, month_text
from venuelens.sources.tables import read_table, row_counts, write_tables

# Report table name for each report, in the order they are built.
REPORT_TABLES = ["review_count", "business_closed_words", "business_stars_avg",
                 "business_checkin_daily_stars_compare", "business_checkin_weekly_stars_compare",
                 "business_checkin_monthly_stars_compare"]


def review_counts(business: DataFrame, review: DataFrame) -> DataFrame:
    """Review rows per business with its name and open flag.

    Every review row counts (repeats and null review ids too); the feed's listed
    review_count is not used.  Closed businesses first, then most reviewed, then id
    (then name, so a business listed under two names is ordered the same every run).
    """
    return named_review_counts(business, review.groupBy("business_id").agg(
        F.count("*").alias("review_count")))


def named_review_counts(business: DataFrame, counts: DataFrame) -> DataFrame:
    """`review_counts` from the counts per business_id."""
    named = business.select("business_id", F.col("name").alias("business_name"), "is_open")
    return (counts.join(named, "business_id", "inner")
            .select("business_id", "review_count", "business_name", "is_open")
            .orderBy(F.col("is_open").asc_nulls_first(), F.col("review_count").desc(),
                     F.col("business_id").asc(), F.col("business_name").asc_nulls_first()))


def review_word_counts(business: DataFrame, review: DataFrame) -> DataFrame:
    """Occurrences of each space-separated token in each business's reviews, with
    name, is_open, stars, postal_code, categories and WiFi attached."""
    tokens = review.where(F.col("text").isNotNull()).select(
        "business_id", F.explode(space_tokens("text")).alias("words"))
    return described_word_counts(business, tokens.groupBy("business_id", "words").agg(
        F.count("*").alias("word_count")))


def described_word_counts(business: DataFrame, counts: DataFrame) -> DataFrame:
    """`review_word_counts` from the counts per business_id and word.

    The hint has the few businesses of a partition hashed; a merge join would sort all words.
    """
    attrs = business.select("business_id", "name", "is_open", "stars", "postal_code",
                            "categories", "WiFi").hint("shuffle_hash")
    return counts.join(attrs, "business_id", "inner").select(
        "business_id", "words", "word_count", "name", "is_open", "stars", "postal_code",
        "categories", "WiFi")


def average_stars(review: DataFrame, scale: int = 0) -> DataFrame:
    """Mean review rating per business id, rounded half up (to whole stars by default).

    Ids with no business row stay, and null ids form one group.
    """
    return review.groupBy("business_id").agg(
        F.round(F.avg("stars"), scale).alias("avg_stars"))


# Check-in period grains: output column name and the bucket expression of an item.
GRAINS: dict[str, tuple[str, callable]] = {
    "daily": ("day", lambda d: day_text(d)),
    "weekly": ("week_of_year", lambda d: iso_week(leading_date(d)).cast("int")),
    "monthly": ("month", lambda d: month_text(d)),
}


def checkin_counts(checkin: DataFrame, grain: str) -> DataFrame:
    """Check-in events per (period, business_id); invalid items form a null period."""
    name, bucket = GRAINS[grain]
    return checkin.groupBy(bucket(F.col("date")).alias(name), "business_id").agg(
        F.count("*").alias("count"))


def checkin_report(business: DataFrame, checkin: DataFrame, stars_avg: DataFrame,
                   grain: str, how: str = "inner") -> DataFrame:
    """Check-ins per business and period with name, city, address, listed stars and
    the all-time rounded review mean.  Businesses missing from either the business
    table or the review means give no row; a business listed k times gives k rows.
    ``how="left"`` keeps check-ins of businesses missing from either side."""
    return described_checkins(business, checkin_counts(checkin, grain), stars_avg, grain, how)


def described_checkins(business: DataFrame, counts: DataFrame, stars_avg: DataFrame,
                       grain: str, how: str = "inner") -> DataFrame:
    """`checkin_report` from the counts per period and business_id."""
    name, _ = GRAINS[grain]
    attrs = business.select("business_id", "name", "city", "address", "stars")
    means = stars_avg.select("business_id", "avg_stars")
    return (counts
            .join(attrs, "business_id", how)
            .join(means, "business_id", how)
            .select(name, "business_id", "count", "name", "city", "address", "stars",
                    "avg_stars"))


def checkin_report_sql(spark: SparkSession, business: DataFrame, checkin: DataFrame,
                       stars_avg: DataFrame, grain: str) -> DataFrame:
    """The check-in report written as Spark SQL over named DataFrames.

    Same rows and plan as ``checkin_report``; useful where analysts maintain the
    joins as SQL text.
    """
    name, _ = GRAINS[grain]
    return spark.sql(
        f"""SELECT c.{name}, c.business_id, c.count, b.name, b.city, b.address, b.stars,
                   m.avg_stars
            FROM {{counts}} c
            JOIN {{business}} b ON c.business_id = b.business_id
            JOIN {{means}} m ON c.business_id = m.business_id""",
        counts=checkin_counts(checkin, grain), business=business, means=stars_avg)


def run_reports(spark: SparkSession, clean_folder: str, out_folder: str) -> DataFrame:
    """Build the six reports from the cleaned tables in ``clean_folder``.

    The review means are written first (together with the two review reports) and
    read back by the three check-in reports.  Returns one (table_name, row_count) row
    per written report.
    """
    business = read_table(spark, clean_folder, "business")
    review = read_table(spark, clean_folder, "review")
    checkin = read_table(spark, clean_folder, "checkin")

    write_tables({"review_count": review_counts(business, review),
                  "business_closed_words": review_word_counts(business, review),
                  "business_stars_avg": average_stars(review)}, out_folder)
    stars_avg = read_table(spark, out_folder, "business_stars_avg")
    write_tables({f"business_checkin_{grain}_stars_compare":
                  checkin_report(business, checkin, stars_avg, grain)
                  for grain in ("daily", "weekly", "monthly")}, out_folder)
    return row_counts(spark, out_folder, REPORT_TABLES)


# What each report adds up over a business's rows.
_REPORT_SUMS = dict(zip(REPORT_TABLES, ["review_count", "word_count", "avg_stars", "count", "count", "count"]))


def report_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and total of each business in each written report, to compare two builds.

    ``total`` adds up review counts, word counts, mean ratings or check-ins.
    """
    tables = [read_table(spark, folder, name).select(
        F.lit(name).alias("table_name"), "business_id", F.col(column).cast("double").alias("value"))
        for name, column in _REPORT_SUMS.items()]
    return reduce(DataFrame.unionByName, tables).groupBy("table_name", "business_id").agg(
        F.count("*").alias("row_count"), F.sum("value").alias("total"))
