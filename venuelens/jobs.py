"""Runnable jobs: each takes a Spark session and the folder of raw feeds, and
returns the resulting DataFrame (lazily, except where a job writes tables).
Instead of a folder of Parquet feeds, all but the streaming jobs also take a `FeedSet`,
which reads JSON feeds and feeds with renamed fields.

These are the entry points a scheduler or notebook calls; the DataFrame logic
lives in ``venuelens.plans`` and ``venuelens.streaming``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuelens.functions.text import utf8_byte_sum
from venuelens.operators.dedup import keep_max_per_key
from venuelens.plans import (activity, approx, checkin_history, curation, duplicates, friends, geo,
                             ingest, models, quality, recommend, reports, search, words)
from venuelens.plans import star_schema as star
from venuelens.session import scratch_path
from venuelens.sources.feeds import FeedSet
from venuelens.streaming import bursts as stream_bursts
from venuelens.streaming import checkins as stream_checkins
from venuelens.streaming import reviews as stream_reviews
from venuelens.streaming import tips as stream_tips
from venuelens.streaming.sinks import feed_source_glob

Feeds = str | FeedSet


def _feeds(spark: SparkSession, source: Feeds) -> FeedSet:
    return source if isinstance(source, FeedSet) else FeedSet(spark, source)


# ---- ingest stage: the ten cleaned tables -------------------------------------------

def clean_tips(spark: SparkSession, folder: Feeds) -> DataFrame:
    return ingest.clean_tips(_feeds(spark, folder).tip_lines)


def clean_businesses(spark: SparkSession, folder: Feeds) -> DataFrame:
    return ingest.clean_businesses(_feeds(spark, folder).businesses)


def business_categories(spark: SparkSession, folder: Feeds) -> DataFrame:
    return ingest.business_categories(_feeds(spark, folder).businesses)


def business_postal_codes(spark: SparkSession, folder: Feeds) -> DataFrame:
    return ingest.business_postal_codes(_feeds(spark, folder).businesses)


def business_cities(spark: SparkSession, folder: Feeds) -> DataFrame:
    return ingest.business_cities(_feeds(spark, folder).businesses)


def business_states(spark: SparkSession, folder: Feeds) -> DataFrame:
    return ingest.business_states(_feeds(spark, folder).businesses)


def checkin_events(spark: SparkSession, folder: Feeds) -> DataFrame:
    return ingest.checkin_events(_feeds(spark, folder).checkins)


def clean_reviews(spark: SparkSession, folder: Feeds) -> DataFrame:
    return ingest.clean_reviews(_feeds(spark, folder).reviews)


def clean_members(spark: SparkSession, folder: Feeds) -> DataFrame:
    return ingest.clean_members(_feeds(spark, folder).members)


def friend_edges(spark: SparkSession, folder: Feeds) -> DataFrame:
    return ingest.friend_edges(_feeds(spark, folder).members)


def ingest_feeds(spark: SparkSession, folder: Feeds, out_folder: str | None = None) -> DataFrame:
    """Write the ten cleaned tables (to a new folder under the checkpoint root unless
    ``out_folder`` is given) and return their row counts."""
    return ingest.run_ingest(_feeds(spark, folder), out_folder or scratch_path(spark, "cleaned"))


def ingest_delivery(spark: SparkSession, folder: Feeds, out_folder: str | None = None) -> DataFrame:
    """Write the ten cleaned tables of a new sender's feeds and return how many values each
    column holds; known fields that a whole feed lacks are logged."""
    return ingest.ingest_delivery(_feeds(spark, folder), out_folder or scratch_path(spark, "cleaned"))


# ---- report stage: the six reports ----------------------------------------------------

def _cleaned(spark: SparkSession, folder: Feeds):
    feeds = _feeds(spark, folder)
    return (ingest.clean_businesses(feeds.businesses), ingest.clean_reviews(feeds.reviews),
            ingest.checkin_events(feeds.checkins))


def review_counts(spark: SparkSession, folder: Feeds) -> DataFrame:
    business, review, _ = _cleaned(spark, folder)
    return reports.review_counts(business, review)


def review_word_counts(spark: SparkSession, folder: Feeds) -> DataFrame:
    business, review, _ = _cleaned(spark, folder)
    return reports.review_word_counts(business, review)


def average_stars(spark: SparkSession, folder: Feeds) -> DataFrame:
    _, review, _ = _cleaned(spark, folder)
    return reports.average_stars(review)


def _checkin_report(spark: SparkSession, folder: Feeds, grain: str) -> DataFrame:
    business, review, checkin = _cleaned(spark, folder)
    return reports.checkin_report(business, checkin, reports.average_stars(review), grain)


def checkins_daily(spark: SparkSession, folder: Feeds) -> DataFrame:
    return _checkin_report(spark, folder, "daily")


def checkins_weekly(spark: SparkSession, folder: Feeds) -> DataFrame:
    return _checkin_report(spark, folder, "weekly")


def checkins_monthly(spark: SparkSession, folder: Feeds) -> DataFrame:
    return _checkin_report(spark, folder, "monthly")


def build_reports(spark: SparkSession, folder: Feeds, clean_folder: str | None = None,
                  out_folder: str | None = None) -> DataFrame:
    """Run the report stage over cleaned tables (ingesting ``folder`` first when no
    ``clean_folder`` is given) and return the row count of each written report."""
    if clean_folder is None:
        clean_folder = scratch_path(spark, "cleaned")
        ingest.run_ingest(_feeds(spark, folder), clean_folder)
    return reports.run_reports(spark, clean_folder, out_folder or scratch_path(spark, "reports"))


# ---- curated tables and dimensions ----------------------------------------------------

def _dedup_reviews(feeds: FeedSet) -> DataFrame:
    return curation.dedup_reviews(ingest.clean_reviews(feeds.reviews))


def _dedup_ratings(feeds: FeedSet) -> DataFrame:
    """Current reviews without their texts."""
    return curation.dedup_reviews(ingest.clean_reviews(feeds.reviews), with_text=False)


def dedup_reviews(spark: SparkSession, folder: Feeds) -> DataFrame:
    return _dedup_reviews(_feeds(spark, folder))


def dedup_businesses(spark: SparkSession, folder: Feeds) -> DataFrame:
    return curation.dedup_businesses(_feeds(spark, folder).businesses)


def business_category_bridge(spark: SparkSession, folder: Feeds) -> DataFrame:
    return curation.business_category_bridge(_feeds(spark, folder).businesses)


def category_dimension_keyed(spark: SparkSession, folder: Feeds) -> DataFrame:
    return curation.category_dimension_keyed(_feeds(spark, folder).businesses)


def city_state_dimension(spark: SparkSession, folder: Feeds) -> DataFrame:
    return curation.city_state_dimension(_feeds(spark, folder).businesses)


def business_attributes_long(spark: SparkSession, folder: Feeds) -> DataFrame:
    return curation.business_attributes_long(_feeds(spark, folder).businesses)


def dict_attribute_flags(spark: SparkSession, folder: Feeds) -> DataFrame:
    return curation.dict_attribute_flags(_feeds(spark, folder).businesses)


def business_hours_parsed(spark: SparkSession, folder: Feeds) -> DataFrame:
    return curation.business_hours_parsed(_feeds(spark, folder).businesses)


def businesses_open_at(spark: SparkSession, folder: Feeds, weekday: str = "Saturday",
                       minute: int = 1320) -> DataFrame:
    return curation.businesses_open_at(_feeds(spark, folder).businesses, weekday, minute)


def elite_years(spark: SparkSession, folder: Feeds) -> DataFrame:
    return curation.elite_years(_feeds(spark, folder).members)


def star_schema(spark: SparkSession, folder: Feeds, out_folder: str | None = None) -> DataFrame:
    """Write the star schema of reviews and return its fact table."""
    feeds = _feeds(spark, folder)
    return star.build_star_schema(curation.dedup_businesses(feeds.businesses),
                                  ingest.clean_members(feeds.members),
                                  ingest.clean_reviews(feeds.reviews),
                                  out_folder or scratch_path(spark, "star-schema"))


# ---- activity analytics ---------------------------------------------------------------

def rating_gap(spark: SparkSession, folder: Feeds) -> DataFrame:
    feeds = _feeds(spark, folder)
    return activity.rating_gap(curation.dedup_businesses(feeds.businesses), _dedup_ratings(feeds))


def listed_vs_actual_review_counts(spark: SparkSession, folder: Feeds) -> DataFrame:
    feeds = _feeds(spark, folder)
    return activity.listed_vs_actual_review_counts(
        curation.dedup_businesses(feeds.businesses), _dedup_ratings(feeds))


def member_review_activity(spark: SparkSession, folder: Feeds) -> DataFrame:
    feeds = _feeds(spark, folder)
    return activity.member_review_activity(feeds.members, _dedup_ratings(feeds))


def category_ratings(spark: SparkSession, folder: Feeds) -> DataFrame:
    feeds = _feeds(spark, folder)
    return activity.category_ratings(curation.business_category_bridge(feeds.businesses),
                                     _dedup_ratings(feeds))


def top_businesses_per_city(spark: SparkSession, folder: Feeds) -> DataFrame:
    feeds = _feeds(spark, folder)
    return activity.top_businesses_per_city(feeds.businesses, _dedup_ratings(feeds))


def top_words_per_business(spark: SparkSession, folder: Feeds) -> DataFrame:
    return activity.top_words_per_business(_dedup_reviews(_feeds(spark, folder)))


def monthly_review_trend(spark: SparkSession, folder: Feeds) -> DataFrame:
    return activity.monthly_review_trend(_dedup_ratings(_feeds(spark, folder)))


def rolling_checkins_28d(spark: SparkSession, folder: Feeds) -> DataFrame:
    return activity.rolling_checkins_28d(ingest.checkin_events(_feeds(spark, folder).checkins))


def checkin_hour_heatmap(spark: SparkSession, folder: Feeds) -> DataFrame:
    return activity.checkin_hour_heatmap(ingest.checkin_events(_feeds(spark, folder).checkins))


def business_engagement(spark: SparkSession, folder: Feeds) -> DataFrame:
    feeds = _feeds(spark, folder)
    return activity.business_engagement(_dedup_ratings(feeds), ingest.clean_tips(feeds.tip_lines),
                                        ingest.checkin_events(feeds.checkins))


def member_cohort_activity(spark: SparkSession, folder: Feeds) -> DataFrame:
    feeds = _feeds(spark, folder)
    return activity.member_cohort_activity(feeds.members, _dedup_ratings(feeds))


def first_review_delay(spark: SparkSession, folder: Feeds) -> DataFrame:
    feeds = _feeds(spark, folder)
    return activity.first_review_delay(feeds.members, _dedup_ratings(feeds))


def checkins_iso_year_week(spark: SparkSession, folder: Feeds) -> DataFrame:
    return activity.checkins_iso_year_week(ingest.checkin_events(_feeds(spark, folder).checkins))


def checkins_monthly_all_businesses(spark: SparkSession, folder: Feeds) -> DataFrame:
    feeds = _feeds(spark, folder)
    return activity.checkins_monthly_all_businesses(
        feeds.businesses, ingest.checkin_events(feeds.checkins),
        ingest.clean_reviews(feeds.reviews))


def rating_at_checkin(spark: SparkSession, folder: Feeds) -> DataFrame:
    feeds = _feeds(spark, folder)
    return checkin_history.rating_at_checkin(ingest.clean_reviews(feeds.reviews),
                                             ingest.checkin_events(feeds.checkins))


def checkin_rollup(spark: SparkSession, folder: Feeds) -> DataFrame:
    feeds = _feeds(spark, folder)
    places = curation.ranked_business_rows(feeds.businesses, [F.col("state"), F.col("city")])
    return checkin_history.checkin_rollup(places, ingest.checkin_events(feeds.checkins))


def checkin_forecast(spark: SparkSession, folder: Feeds) -> DataFrame:
    return checkin_history.checkin_forecast(ingest.checkin_events(_feeds(spark, folder).checkins))


def geo_grid_density(spark: SparkSession, folder: Feeds) -> DataFrame:
    feeds = _feeds(spark, folder)
    geo = curation.current_business_rows(feeds.businesses, ["business_id", "latitude", "longitude"])
    return activity.geo_grid_density(geo, _dedup_ratings(feeds))


# ---- word statistics and sketches -----------------------------------------------------

def closed_vs_open_words(spark: SparkSession, folder: Feeds) -> DataFrame:
    feeds = _feeds(spark, folder)
    return words.closed_vs_open_words(curation.dedup_businesses(feeds.businesses),
                                      _dedup_reviews(feeds))


def closure_warnings(spark: SparkSession, folder: Feeds) -> DataFrame:
    feeds = _feeds(spark, folder)
    # Of listings that are equally current, one that says closed counts.
    listed = curation.ranked_business_rows(feeds.businesses, [(-F.col("is_open")).alias("closed")])
    return words.closure_warnings(listed.select("business_id", (-F.col("closed")).alias("is_open")),
                                  ingest.clean_reviews(feeds.reviews))


def category_search(spark: SparkSession, folder: Feeds) -> DataFrame:
    """The ten reviews that match each category's name best."""
    feeds = _feeds(spark, folder)
    reviews = keep_max_per_key(
        ingest.clean_reviews(feeds.reviews).where(F.col("review_id").isNotNull()).select(
            "review_id", "useful", "funny", "cool", "text"), ["review_id"], ["useful", "funny", "cool"])
    categories = curation.business_category_bridge(feeds.businesses).select(F.col("category").alias("query"))
    return search.matching_reviews(reviews, categories).withColumnRenamed("query", "category")


def star_word_log_odds(spark: SparkSession, folder: Feeds) -> DataFrame:
    return words.star_word_log_odds(_dedup_reviews(_feeds(spark, folder)))


def approx_heavy_hitter_words(spark: SparkSession, folder: Feeds) -> DataFrame:
    return words.heavy_hitter_words(ingest.clean_reviews(_feeds(spark, folder).reviews))


def approx_distinct_reviewers(spark: SparkSession, folder: Feeds) -> DataFrame:
    return approx.approx_distinct_reviewers(_feeds(spark, folder).reviews)


def approx_review_length_quantiles(spark: SparkSession, folder: Feeds) -> DataFrame:
    return approx.approx_review_length_quantiles(_dedup_reviews(_feeds(spark, folder)))


# ---- delivery checks ------------------------------------------------------------------

def feed_validation_report(spark: SparkSession, folder: Feeds) -> DataFrame:
    return quality.feed_validation_report(_feeds(spark, folder))


# ---- friend graph ---------------------------------------------------------------------

def _friend_graph(spark: SparkSession, folder: Feeds):
    members = _feeds(spark, folder).members
    return members, friends.directed_edges(members)


def friend_degrees(spark: SparkSession, folder: Feeds) -> DataFrame:
    _, edges = _friend_graph(spark, folder)
    return friends.friend_degrees(edges)


def mutual_friend_pairs(spark: SparkSession, folder: Feeds) -> DataFrame:
    _, edges = _friend_graph(spark, folder)
    return friends.mutual_friend_pairs(edges)


def dangling_friend_refs(spark: SparkSession, folder: Feeds) -> DataFrame:
    members, edges = _friend_graph(spark, folder)
    return friends.dangling_friend_refs(edges, members)


def friend_profiles(spark: SparkSession, folder: Feeds) -> DataFrame:
    members, edges = _friend_graph(spark, folder)
    return friends.friend_profiles(edges, ingest.clean_members(members))


def friend_led_reviews(spark: SparkSession, folder: Feeds) -> DataFrame:
    _, edges = _friend_graph(spark, folder)
    return friends.friend_led_reviews(edges, ingest.clean_reviews(_feeds(spark, folder).reviews))


def friend_components(spark: SparkSession, folder: Feeds) -> DataFrame:
    members, edges = _friend_graph(spark, folder)
    return friends.connected_components(friends.graph_vertices(members, edges), edges)


def friend_pagerank(spark: SparkSession, folder: Feeds) -> DataFrame:
    members, edges = _friend_graph(spark, folder)
    return friends.pagerank(friends.graph_vertices(members, edges), edges)


def friend_triangles(spark: SparkSession, folder: Feeds) -> DataFrame:
    _, edges = _friend_graph(spark, folder)
    return friends.triangle_counts(edges)


def friend_communities(spark: SparkSession, folder: Feeds) -> DataFrame:
    members, edges = _friend_graph(spark, folder)
    return friends.label_propagation(friends.graph_vertices(members, edges), edges)


# ---- streaming jobs, run until the feed present at start is consumed -------------------

def _stream_paths(spark: SparkSession, label: str) -> tuple[str, str]:
    root = scratch_path(spark, label)
    return f"{root}/table", f"{root}/checkpoint"


def stream_review_ingest(spark: SparkSession, folder: str) -> DataFrame:
    table, ckpt = _stream_paths(spark, "stream-review-ingest")
    return stream_reviews.ingest_reviews(spark, feed_source_glob(folder, "reviews"), table, ckpt)


def stream_dedup_reviews(spark: SparkSession, folder: str) -> DataFrame:
    table, ckpt = _stream_paths(spark, "stream-review-dedup")
    return stream_reviews.dedup_review_stream(spark, feed_source_glob(folder, "reviews"), table,
                                              ckpt)


def stream_review_counts(spark: SparkSession, folder: str) -> DataFrame:
    out, ckpt = _stream_paths(spark, "stream-review-counts")
    return stream_reviews.running_review_counts(spark, feed_source_glob(folder, "reviews"), out,
                                                ckpt)


def stream_weekly_review_counts(spark: SparkSession, folder: str) -> DataFrame:
    out, ckpt = _stream_paths(spark, "stream-weekly-reviews")
    return stream_reviews.weekly_review_counts(spark, feed_source_glob(folder, "reviews"), out,
                                               ckpt)


def stream_checkin_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    out, ckpt = _stream_paths(spark, "stream-daily-checkins")
    return stream_checkins.daily_checkin_counts(spark, feed_source_glob(folder, "checkins"), out,
                                                ckpt)


def review_bursts(spark: SparkSession, folder: str) -> DataFrame:
    out, ckpt = _stream_paths(spark, "review-bursts")
    return stream_bursts.review_bursts(spark, feed_source_glob(folder, "reviews"), out, ckpt)


def stream_tip_ingest_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    out, ckpt = _stream_paths(spark, "stream-tips")
    tips, _ = stream_tips.ingest_tips_with_quarantine(
        spark, feed_source_glob(folder, "tip_lines"), f"{out}/tips", f"{out}/quarantine", ckpt)
    return tips


# ---- models -----------------------------------------------------------------------------

def review_star_classifier(spark: SparkSession, folder: Feeds) -> DataFrame:
    return models.review_star_classifier(_dedup_reviews(_feeds(spark, folder)))


def closure_classifier(spark: SparkSession, folder: Feeds) -> DataFrame:
    feeds = _feeds(spark, folder)
    return models.closure_classifier(curation.dedup_businesses(feeds.businesses), feeds.businesses,
                                     _dedup_ratings(feeds))


def member_clusters(spark: SparkSession, folder: Feeds) -> DataFrame:
    return models.member_clusters(_feeds(spark, folder).members)


def review_topics(spark: SparkSession, folder: Feeds) -> DataFrame:
    return models.review_topics(_dedup_reviews(_feeds(spark, folder)))


def review_word_vectors(spark: SparkSession, folder: Feeds) -> DataFrame:
    return models.review_word_vectors(_dedup_reviews(_feeds(spark, folder)))


def business_recommendations(spark: SparkSession, folder: Feeds) -> DataFrame:
    """Recommendations from four fifths of the reviews; the rest, chosen by the bytes of
    both ids, is held out to measure them."""
    pairs = ingest.clean_reviews(_feeds(spark, folder).reviews).select(
        "user_id", "business_id").dropna().distinct()
    held_out = (utf8_byte_sum("user_id") + utf8_byte_sum("business_id")) % 5 == 0
    return recommend.recommend_businesses(pairs.where(~held_out))


# ---- geography ------------------------------------------------------------------------

def nearest_competitors(spark: SparkSession, folder: Feeds) -> DataFrame:
    businesses = _feeds(spark, folder).businesses
    listed = curation.ranked_business_rows(
        businesses, [F.col(c) for c in ("is_open", "latitude", "longitude")])
    return geo.nearest_competitors(listed, curation.business_category_bridge(businesses))


def business_places(spark: SparkSession, folder: Feeds) -> DataFrame:
    """Name and position of each current business; among equal listings, the last name counts."""
    name = F.nullif(F.col("name"), F.lit("0"))                 # '0' stands for a missing name
    return curation.ranked_business_rows(
        _feeds(spark, folder).businesses, [name.alias("name"), F.col("latitude"), F.col("longitude")]).select(
        "business_id", "name", "latitude", "longitude")


def duplicate_businesses(spark: SparkSession, folder: Feeds) -> DataFrame:
    return duplicates.duplicate_businesses(business_places(spark, folder))


def nearby_businesses(spark: SparkSession, folder: Feeds) -> DataFrame:
    rows = curation.current_business_rows(_feeds(spark, folder).businesses,
                                          ["business_id", "latitude", "longitude"])
    return geo.nearby_pairs(rows.where(F.col("latitude").isNotNull()
                                       & F.col("longitude").isNotNull()))
