"""Ingest stage: clean the five raw feeds into ten flat tables.

Every cleaning step is a projection (plus ``explode`` for packed lists), so the
feed-to-table path has no shuffle; only the four value dimensions aggregate.
The dimensions are derived from the written business table, so the business feed is
parsed once.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuelens.functions.text import trim_spaces, unquote_enclosing, unquote_everywhere
from venuelens.operators.reshape import (explode_delimited, expand_dict_columns,
                                         fill_strings, flatten_struct)
from venuelens.schemas import (ATTRIBUTE_FIELDS, EXPANDED_DICT_KEYS, QUOTED_ENUM_ATTRIBUTES,
                               WEEKDAYS)
from venuelens.sources.feeds import FEEDS, FeedSet, absent_fields, parse_tip_lines
from venuelens.sources.tables import column_fill, read_table, row_counts, write_tables

log = logging.getLogger(__name__)

# Cleaned table name for each cleaning step, in the order the ingest writes them.
TABLES = ["tip", "business", "business_categories", "business_postal_code", "business_city",
          "business_state", "checkin", "review", "user", "user_friends"]


def clean_tips(tip_lines: DataFrame) -> DataFrame:
    """Tip table from raw JSON lines: one row per non-empty line.

    Ids and date lose outer U+0020 spaces; text is kept as decoded.  A line that is
    not a complete JSON object gives a row of nulls.
    """
    tip = parse_tip_lines(tip_lines.where(F.col("line") != ""))
    return tip.select(
        trim_spaces("tip.business_id").alias("business_id"),
        F.col("tip.compliment_count").alias("compliment_count"),
        trim_spaces("tip.date").alias("date"),
        F.col("tip.text").alias("text"),
        trim_spaces("tip.user_id").alias("user_id"),
    )


def _business_fields(businesses: DataFrame, fill_value: str = "0",
                     anchored_unquote: bool = False) -> DataFrame:
    """Trimmed identity fields, 39 attributes and 7 hours, with null strings as '0'.

    Quoted enums are unquoted.  The fill comes before the dict attributes are parsed,
    so a missing dict parses later as null flags while a ``None`` value inside a dict
    reads as 'False'.
    """
    identity = [trim_spaces(c).alias(c)
                for c in ["business_id", "city", "name", "postal_code", "state", "address"]]
    scalars = [F.col(c) for c in ["categories", "is_open", "latitude", "longitude",
                                  "review_count", "stars"]]
    attributes = []
    for field, column in zip(ATTRIBUTE_FIELDS, flatten_struct("attributes", ATTRIBUTE_FIELDS)):
        if field in QUOTED_ENUM_ATTRIBUTES:
            unquote = unquote_enclosing if anchored_unquote else unquote_everywhere
            column = unquote(column).alias(field)
        attributes.append(column)
    hours = flatten_struct("hours", WEEKDAYS, prefix="hours_")
    return fill_strings(businesses.select(*identity, *scalars, *attributes, *hours), fill_value)


def clean_businesses(businesses: DataFrame, fill_value: str = "0",
                     anchored_unquote: bool = False) -> DataFrame:
    """The 75-column business table: 12 business fields, 36 plain attributes,
    7 opening-hours columns and 20 flags expanded from three dict attributes.

    ``fill_value`` replaces null strings; ``anchored_unquote`` strips only quotes that
    enclose a whole enum value (so ``'menu'`` stays ``menu``).
    """
    fields = _business_fields(businesses, fill_value, anchored_unquote)
    return expand_dict_columns(fields, EXPANDED_DICT_KEYS)


def business_categories(businesses: DataFrame) -> DataFrame:
    """Distinct trimmed items of the category lists ('0' for a missing list)."""
    filled = businesses.select(F.coalesce(F.col("categories"), F.lit("0")).alias("categories"))
    return explode_delimited(filled, "categories", ",").distinct()


def _distinct_cleaned(businesses: DataFrame, column: str) -> DataFrame:
    cleaned = F.coalesce(trim_spaces(column), F.lit("0")).alias(column)
    return businesses.select(cleaned).distinct()


def business_postal_codes(businesses: DataFrame) -> DataFrame:
    """Distinct cleaned postal codes, kept as text."""
    return _distinct_cleaned(businesses, "postal_code")


def business_cities(businesses: DataFrame) -> DataFrame:
    """Distinct cleaned city names; case-sensitive and not qualified by state."""
    return _distinct_cleaned(businesses, "city")


def business_states(businesses: DataFrame) -> DataFrame:
    """Distinct cleaned state codes."""
    return _distinct_cleaned(businesses, "state")


def checkin_events(checkins: DataFrame) -> DataFrame:
    """One row per item of each packed check-in list; items are not validated."""
    trimmed = checkins.select(trim_spaces("business_id").alias("business_id"), "date")
    return explode_delimited(trimmed, "date", ",", keep=["business_id"])


def clean_reviews(reviews: DataFrame) -> DataFrame:
    """Review table: ids and date trimmed of U+0020, everything else copied."""
    return reviews.select(
        trim_spaces("business_id").alias("business_id"), "cool",
        trim_spaces("date").alias("date"), "funny",
        trim_spaces("review_id").alias("review_id"), "stars", "text", "useful",
        trim_spaces("user_id").alias("user_id"),
    )


MEMBER_COLUMNS = ["average_stars", "compliment_cool", "compliment_cute", "compliment_funny",
                  "compliment_hot", "compliment_list", "compliment_more", "compliment_note",
                  "compliment_photos", "compliment_plain", "compliment_profile",
                  "compliment_writer", "cool", "elite", "fans", "funny", "name",
                  "review_count", "useful", "user_id", "member_since"]
_TRIMMED_MEMBER_COLUMNS = {"elite", "name", "user_id", "member_since"}


def clean_members(members: DataFrame) -> DataFrame:
    """User table: 21 member columns without the friend list; text fields trimmed."""
    return members.select(*[trim_spaces(c).alias(c) if c in _TRIMMED_MEMBER_COLUMNS
                            else F.col(c) for c in MEMBER_COLUMNS])


def friend_edges(members: DataFrame, exclude: tuple[str, ...] = ()) -> DataFrame:
    """One directed (user_id, friends) edge per listed friend, as listed.

    Items in ``exclude`` (for example ``("None", "")``) are dropped; by default
    every item becomes an edge.
    """
    trimmed = members.select(trim_spaces("user_id").alias("user_id"), "friends")
    edges = explode_delimited(trimmed, "friends", ",", keep=["user_id"])
    return edges.where(~F.col("friends").isin(*exclude)) if exclude else edges


def feed_tables(feeds: FeedSet) -> dict[str, DataFrame]:
    """The cleaned tables that come straight from a feed, by table name."""
    return {
        "tip": clean_tips(feeds.tip_lines),
        "business": clean_businesses(feeds.businesses),
        "checkin": checkin_events(feeds.checkins),
        "review": clean_reviews(feeds.reviews),
        "user": clean_members(feeds.members),
        "user_friends": friend_edges(feeds.members),
    }


def business_dimensions(business: DataFrame) -> dict[str, DataFrame]:
    """The four value dimensions of the business feed or of the cleaned business table."""
    return {
        "business_categories": business_categories(business),
        "business_postal_code": business_postal_codes(business),
        "business_city": business_cities(business),
        "business_state": business_states(business),
    }


def write_cleaned(feeds: FeedSet, out_folder: str) -> None:
    """Write the ten cleaned tables of one delivery under ``out_folder``.

    Each table is replaced as a whole, so a rerun (also after a stop part-way)
    leaves the same ten tables.  Independent writes run concurrently.
    """
    write_tables(feed_tables(feeds), out_folder)
    write_tables(business_dimensions(read_table(feeds.spark, out_folder, "business")), out_folder)


def run_ingest(feeds: FeedSet, out_folder: str) -> DataFrame:
    """Write the ten cleaned tables (see `write_cleaned`) and return one (table_name,
    row_count) row per table, counted in the written files."""
    write_cleaned(feeds, out_folder)
    return row_counts(feeds.spark, out_folder, TABLES)


def ingest_delivery(feeds: FeedSet, out_folder: str) -> DataFrame:
    """Write the ten cleaned tables and return how well each of their columns is filled.

    For deliveries from a new sender: known fields that no record holds are null in every
    record and are logged as warnings.  Returns (table_name, column_name, row_count,
    filled), where filled counts non-null values.
    """
    for name in FEEDS:
        for field in absent_fields(feeds.feed(name)):
            log.warning("no record of %s holds the field %s", name, field)
    write_cleaned(feeds, out_folder)
    return column_fill(feeds.spark, out_folder, TABLES)
