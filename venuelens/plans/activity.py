"""Activity analytics over reviews, check-ins and tips.

Pattern throughout: aggregate the fact table per business (or member) first,
then join the small per-key results.  Windows only ever run over aggregated
rows (one per business and month or day), never over raw reviews.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from venuelens.functions.text import trim_blank, trim_spaces, word_tokens
from venuelens.functions.time import (iso_week, iso_weekday, iso_year, leading_date,
                                      month_text, valid_date, valid_full_time_date)
from venuelens.operators.ranking import top_k_per_group
from venuelens.plans.curation import city_state_dimension, current_business_rows



def review_stats_per_business(reviews: DataFrame) -> DataFrame:
    """Per business id: review rows, rated reviews and the sum of ratings."""
    return reviews.groupBy("business_id").agg(
        F.count("*").alias("n_reviews"), F.count("stars").alias("n_rated"),
        F.sum("stars").alias("sum_stars"))


def rating_gap(business_rows: DataFrame, reviews: DataFrame) -> DataFrame:
    """Listed stars against the unrounded mean review rating, per current business."""
    stats = reviews.where(F.col("stars").isNotNull()).groupBy("business_id").agg(
        F.avg("stars").alias("mean_stars"), F.count("*").alias("rated_reviews"))
    return business_rows.join(stats, "business_id").select(
        "business_id", F.col("stars").alias("listed_stars"), "mean_stars", "rated_reviews",
        (F.col("stars") - F.col("mean_stars")).alias("gap"))


def listed_vs_actual_review_counts(business_rows: DataFrame, reviews: DataFrame) -> DataFrame:
    """Listed review count against delivered review rows per current business."""
    delivered = reviews.groupBy("business_id").agg(F.count("*").alias("delivered_count"))
    joined = business_rows.join(delivered, "business_id", "left")
    got = F.coalesce(F.col("delivered_count"), F.lit(0)).cast("long")
    return joined.select("business_id", F.col("review_count").alias("listed_count"),
                         got.alias("delivered_count"),
                         (F.col("review_count") - got).alias("missing_count"))


def distinct_members(members: DataFrame, columns: list[str]) -> DataFrame:
    """One row per trimmed member id (rows equal in user_id are copies)."""
    rows = members.select(trim_spaces("user_id").alias("user_id"), *columns)
    return rows.groupBy("user_id").agg(*[F.first(c, ignorenulls=True).alias(c)
                                         for c in columns])


def member_review_activity(members: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per known member: reviews, mean rating given, first and last valid review day,
    and the member's listed review count."""
    stats = reviews.groupBy("user_id").agg(
        F.count("*").alias("reviews"), F.avg("stars").alias("mean_stars"),
        F.min(valid_date("date")).alias("first_day"), F.max(valid_date("date")).alias("last_day"))
    listed = distinct_members(members, ["review_count"])
    return stats.join(listed, "user_id").select(
        "user_id", "reviews", "mean_stars", "first_day", "last_day",
        F.col("review_count").alias("listed_count"))


def category_ratings(bridge: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per category: businesses carrying it, their reviews and mean rating.

    Reviews are reduced per business before meeting the bridge, so the join sees one
    row per (business, category) instead of one per (review, category).
    """
    stats = review_stats_per_business(reviews)
    joined = bridge.join(stats, "business_id", "left")
    return joined.groupBy(F.col("category")).agg(
        F.count("*").alias("businesses"),
        F.coalesce(F.sum("n_reviews"), F.lit(0)).cast("long").alias("reviews"),
        (F.sum("sum_stars") / F.sum("n_rated")).alias("mean_stars"))


def top_businesses_per_city(businesses: DataFrame, reviews: DataFrame, k: int = 10) -> DataFrame:
    """The k most reviewed current businesses of each (state, city) place.

    A business belongs to the place of its blank-trimmed state and case-folded city;
    the place is named with the spelling chosen by ``city_state_dimension``.
    Businesses without city or state match no place and are left out.
    """
    current = current_business_rows(businesses, ["business_id", "city", "state"]).select(
        "business_id", trim_blank("state").alias("state"),
        F.lower(trim_blank("city")).alias("city_key"))
    places = city_state_dimension(businesses).select(
        "state", F.lower("city").alias("city_key"), "city")
    counts = reviews.groupBy("business_id").agg(F.count("*").alias("reviews"))
    ranked_input = (current.join(places, ["state", "city_key"])
                    .join(counts, "business_id", "left")
                    .select("state", "city", "business_id",
                            F.coalesce("reviews", F.lit(0)).cast("long").alias("reviews")))
    top = top_k_per_group(ranked_input, ["state", "city"],
                          [F.col("reviews").desc(), F.col("business_id").asc()], k,
                          spread_col="business_id")
    return top.select("state", "city", F.col("rank").cast("int").alias("rank"), "business_id",
                      "reviews")


def top_words_per_business(reviews: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent lower-cased, punctuation-stripped tokens per business."""
    tokens = reviews.where(F.col("business_id").isNotNull() & F.col("text").isNotNull()).select(
        "business_id", F.explode(word_tokens("text")).alias("word"))
    counts = tokens.groupBy("business_id", "word").agg(F.count("*").alias("word_count"))
    top = top_k_per_group(counts, ["business_id"],
                          [F.col("word_count").desc(), F.col("word").asc()], k,
                          spread_col="word")
    return top.select("business_id", F.col("rank").cast("int").alias("rank"), "word",
                      "word_count")


def monthly_review_trend(reviews: DataFrame) -> DataFrame:
    """Reviews and mean rating per business and month, with running totals."""
    dated = reviews.where(F.col("business_id").isNotNull()).select(
        "business_id", month_text("date").alias("month"), "stars").where(
        F.col("month").isNotNull())
    monthly = dated.groupBy("business_id", "month").agg(
        F.count("*").alias("reviews"), F.count("stars").alias("n_rated"),
        F.sum("stars").alias("sum_stars"), F.avg("stars").alias("month_mean_stars"))
    running = (Window.partitionBy("business_id").orderBy("month")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return monthly.select(
        "business_id", "month", "reviews", "month_mean_stars",
        F.sum("reviews").over(running).alias("cumulative_reviews"),
        (F.sum("sum_stars").over(running) / F.sum("n_rated").over(running))
        .alias("cumulative_mean_stars"))


def rolling_checkins_28d(events: DataFrame) -> DataFrame:
    """Daily check-ins per business with the total of that day and the 27 before."""
    daily = events.select("business_id", valid_date("date").alias("day")).where(
        F.col("day").isNotNull()).groupBy("business_id", "day").agg(
        F.count("*").alias("checkins"))
    trailing = (Window.partitionBy("business_id").orderBy(F.unix_date("day"))
                .rangeBetween(-27, 0))
    return daily.select("business_id", "day", "checkins",
                        F.sum("checkins").over(trailing).alias("trailing_28d"))


def checkin_hour_heatmap(events: DataFrame) -> DataFrame:
    """Check-ins per business, ISO weekday (1 = Monday) and hour of day."""
    day = valid_full_time_date("date")
    timed = events.select("business_id", iso_weekday(day).alias("weekday"),
                          F.substring("date", 12, 2).try_cast("int").alias("hour")).where(
        F.col("weekday").isNotNull())
    return timed.groupBy("business_id", "weekday", "hour").agg(F.count("*").alias("checkins"))


def business_engagement(reviews: DataFrame, tips: DataFrame, events: DataFrame) -> DataFrame:
    """Reviews, tips and check-ins per business id seen in any of the three feeds.

    The three feeds are tagged and unioned, then reduced in a single aggregation,
    instead of two full outer joins.
    """
    def tagged(df: DataFrame, r: int, t: int, c: int) -> DataFrame:
        return df.where(F.col("business_id").isNotNull()).select(
            "business_id", F.lit(r).alias("r"), F.lit(t).alias("t"), F.lit(c).alias("c"))

    union = tagged(reviews, 1, 0, 0).unionByName(tagged(tips, 0, 1, 0)).unionByName(
        tagged(events, 0, 0, 1))
    return union.groupBy("business_id").agg(
        F.sum("r").cast("long").alias("reviews"), F.sum("t").cast("long").alias("tips"),
        F.sum("c").cast("long").alias("checkins"))


def member_cohort_activity(members: DataFrame, reviews: DataFrame) -> DataFrame:
    """Reviews written per member join-year cohort and review year."""
    joined_year = distinct_members(members, ["member_since"]).select(
        "user_id", F.year(valid_date(trim_spaces("member_since"))).alias("cohort_year")).where(
        F.col("cohort_year").isNotNull())
    review_years = reviews.select("user_id", F.year(valid_date("date")).alias("review_year")).where(
        F.col("review_year").isNotNull())
    per_member = review_years.groupBy("user_id", "review_year").agg(F.count("*").alias("n"))
    joined = per_member.join(joined_year, "user_id")
    return joined.groupBy("cohort_year", "review_year").agg(
        F.count("*").alias("members"), F.sum("n").cast("long").alias("reviews")).select(
        F.col("cohort_year").cast("int"), F.col("review_year").cast("int"), "members", "reviews")


def first_review_delay(members: DataFrame, reviews: DataFrame) -> DataFrame:
    """Days from a member's valid join day to their first validly dated review."""
    joined = distinct_members(members, ["member_since"]).select(
        "user_id", valid_date(trim_spaces("member_since")).alias("joined_day")).where(
        F.col("joined_day").isNotNull())
    first = reviews.select("user_id", valid_date("date").alias("d")).where(
        F.col("d").isNotNull()).groupBy("user_id").agg(F.min("d").alias("first_review_day"))
    return first.join(joined, "user_id").select(
        "user_id", "joined_day", "first_review_day",
        F.datediff("first_review_day", "joined_day").alias("delay_days"))


def checkins_iso_year_week(events: DataFrame) -> DataFrame:
    """Check-ins per business keyed by ISO week-based year and week number."""
    day = leading_date("date")
    dated = events.select("business_id", iso_year(day).alias("iso_year"),
                          iso_week(day).cast("int").alias("iso_week")).where(
        F.col("iso_year").isNotNull())
    return dated.groupBy("business_id", "iso_year", "iso_week").agg(F.count("*").alias("count"))


def checkins_monthly_all_businesses(businesses: DataFrame, events: DataFrame,
                                    reviews: DataFrame) -> DataFrame:
    """Monthly check-ins per business, keeping businesses without reviews, with the
    unrounded and rounded review means (null when no rated review)."""
    rows = businesses.where(F.col("business_id").isNotNull()).select(
        trim_spaces("business_id").alias("business_id"), "review_count", "stars",
        trim_spaces("name").alias("name"), trim_spaces("city").alias("city"),
        trim_spaces("address").alias("address"))
    best = rows.groupBy("business_id").agg(
        F.max(F.struct("review_count", "stars", "name", "city", "address")).alias("b"))
    attrs = best.select("business_id", "b.name", "b.city", "b.address", "b.stars")
    counts = events.groupBy(month_text("date").alias("month"), "business_id").agg(
        F.count("*").alias("count"))
    means = reviews.groupBy("business_id").agg(F.avg("stars").alias("mean_stars"))
    return (counts.join(attrs, "business_id")
            .join(means, "business_id", "left")
            .select("month", "business_id", "count", "name", "city", "address", "stars",
                    "mean_stars", F.round("mean_stars", 0).alias("avg_stars")))


def geo_grid_density(business_geo: DataFrame, reviews: DataFrame) -> DataFrame:
    """Businesses, reviews and mean rating per 0.1-degree grid cell."""
    cells = business_geo.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "business_id", F.floor(F.col("latitude") * 10).cast("int").alias("lat_cell"),
        F.floor(F.col("longitude") * 10).cast("int").alias("lon_cell"))
    stats = review_stats_per_business(reviews)
    joined = cells.join(stats, "business_id", "left")
    return joined.groupBy("lat_cell", "lon_cell").agg(
        F.count("*").alias("businesses"),
        F.coalesce(F.sum("n_reviews"), F.lit(0)).cast("long").alias("reviews"),
        (F.sum("sum_stars") / F.sum("n_rated")).alias("mean_stars"))
