"""Curated tables: one current row per key, and keyed dimensions for a star schema.

Raw feeds repeat rows and re-deliver records with newer counts.  These plans
reduce them to one row per key with a map-side-combining aggregate, so a key
that holds a large share of all rows is reduced before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuelens.functions.dicts import dict_entries
from venuelens.functions.text import split_items, trim_blank, trim_spaces, unquote_enclosing
from venuelens.operators.dedup import keep_max_per_key
from venuelens.plans.ingest import clean_businesses
from venuelens.schemas import ATTRIBUTE_FIELDS, DICT_ATTRIBUTES, WEEKDAYS

REVIEW_COLUMNS = ["review_id", "business_id", "user_id", "stars", "useful", "funny", "cool",
                  "text", "date"]
BUSINESS_COLUMNS = ["business_id", "review_count", "stars", "name", "city", "state", "is_open"]


def dedup_reviews(clean_review: DataFrame, with_text: bool = True) -> DataFrame:
    """One row per non-null review id: the copy with the largest (useful, funny, cool).

    ``with_text=False`` leaves the text out, so it is never read or moved.  Text breaks
    ties last, so the other columns are the same either way.
    """
    columns = [c for c in REVIEW_COLUMNS if with_text or c != "text"]
    text_last = sorted(columns, key=lambda c: c == "text")
    keyed = clean_review.where(F.col("review_id").isNotNull()).select(*text_last)
    return keep_max_per_key(keyed, ["review_id"], ["useful", "funny", "cool"]).select(*columns)


# Columns that break ties between re-deliveries with equal review_count and stars, in
# order, so the kept row is the same whichever columns a caller asks for.
BUSINESS_TIE_COLUMNS = ["name", "city", "state", "address", "postal_code", "is_open",
                        "latitude", "longitude", "categories"]


def current_business_rows(businesses: DataFrame, columns: list[str]) -> DataFrame:
    """One cleaned business row per id (ids that were null in the feed are dropped):
    the re-delivery with the largest review_count, then stars, then the tie columns."""
    wanted = list(dict.fromkeys(["business_id", "review_count", "stars"] + BUSINESS_TIE_COLUMNS
                                + columns))
    cleaned = clean_businesses(businesses).select(*wanted).where(F.col("business_id") != "0")
    return keep_max_per_key(cleaned, ["business_id"], ["review_count", "stars"]).select(*columns)


def dedup_businesses(businesses: DataFrame) -> DataFrame:
    """Current business rows with id, review_count, stars, name, city, state, is_open."""
    return current_business_rows(businesses, BUSINESS_COLUMNS)


def ranked_business_rows(businesses: DataFrame, ties: list[Column]) -> DataFrame:
    """One row per business id with the largest review_count, then stars, then ``ties``."""
    cleaned = clean_businesses(businesses).where(F.col("business_id") != "0").select(
        "business_id", "review_count", "stars", *ties)
    return keep_max_per_key(cleaned, ["business_id"], cleaned.columns[1:])


def merge_reviews(table: DataFrame, delivery: DataFrame) -> DataFrame:
    """Upsert one delivery of cleaned reviews into a keyed review table.

    Rows without review id are rejected; new ids are inserted; a known id is replaced
    only by a row with larger (useful, funny, cool).  Merging the same delivery again
    changes nothing, and the final table does not depend on delivery order.
    """
    incoming = dedup_reviews(delivery)
    both = table.select(*REVIEW_COLUMNS).unionByName(incoming)
    return keep_max_per_key(both, ["review_id"], ["useful", "funny", "cool"])


def business_category_bridge(businesses: DataFrame) -> DataFrame:
    """Distinct (business_id, category) pairs, empty items dropped."""
    rows = businesses.where(F.col("business_id").isNotNull() & F.col("categories").isNotNull())
    pairs = rows.select(trim_spaces("business_id").alias("business_id"),
                        F.explode(split_items("categories", ",")).alias("category"))
    return pairs.where(F.col("category") != "").distinct()


def category_dimension_keyed(businesses: DataFrame) -> DataFrame:
    """Categories with a stable surrogate key and their number of businesses.

    The key is a 64-bit hash of the category text, so the same category gets the
    same key on every run and on any input, without a central key registry.
    """
    counts = business_category_bridge(businesses).groupBy("category").agg(
        F.count("*").alias("business_count"))
    return counts.select(F.xxhash64("category").alias("category_key"), "category",
                         "business_count")


def city_state_dimension(businesses: DataFrame) -> DataFrame:
    """Distinct (state, city) places, merging case variants of a city within a state.

    The city is shown in its most frequent spelling among distinct businesses
    (ties: the smallest string).
    """
    rows = businesses.where(F.col("city").isNotNull() & F.col("state").isNotNull()).select(
        trim_blank("state").alias("state"), trim_blank("city").alias("city"),
        trim_spaces("business_id").alias("business_id"))
    rows = rows.withColumn("city_key", F.lower("city"))
    spellings = rows.groupBy("state", "city_key", "city").agg(
        F.countDistinct("business_id").alias("n"))
    best = spellings.groupBy("state", "city_key").agg(
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("city"))).getField("city")
        .alias("city"))
    counts = rows.groupBy("state", "city_key").agg(
        F.countDistinct("business_id").alias("business_count"))
    return best.join(counts, ["state", "city_key"]).select("state", "city", "business_count")


def business_attributes_long(businesses: DataFrame) -> DataFrame:
    """One (business_id, attribute, value) row per non-null attribute, with enclosing
    quotes removed (``u'free'`` gives ``free``; ``True`` and dict text are unchanged)."""
    pairs = F.array(*[F.struct(F.lit(a).alias("attribute"),
                               F.col("attributes").getField(a).alias("value"))
                      for a in ATTRIBUTE_FIELDS])
    rows = businesses.where(F.col("business_id").isNotNull()).select(
        trim_spaces("business_id").alias("business_id"), F.inline(pairs))
    return rows.where(F.col("value").isNotNull()).select(
        "business_id", "attribute", unquote_enclosing("value").alias("value"))


def dict_attribute_flags(businesses: DataFrame) -> DataFrame:
    """One (business_id, attribute, key, flag) row per key of every dict attribute."""
    per_attr = F.array(*[F.struct(F.lit(a).alias("attribute"),
                                  dict_entries(F.col("attributes").getField(a)).alias("entries"))
                         for a in DICT_ATTRIBUTES])
    rows = businesses.where(F.col("business_id").isNotNull()).select(
        trim_spaces("business_id").alias("business_id"), F.inline(per_attr))
    return rows.select("business_id", "attribute", F.inline("entries"))


_HOURS = r"^(\d{1,2}):(\d{1,2})-(\d{1,2}):(\d{1,2})\z"


def business_hours_parsed(businesses: DataFrame) -> DataFrame:
    """Opening hours as minutes from midnight per (business, weekday, hours text).

    A close time at or before the open time means the business closes after
    midnight (``0:0-0:0`` is open all day); such rows are flagged ``overnight``.
    """
    days = F.array(*[F.struct(F.lit(d).alias("weekday"), F.col("hours").getField(d).alias("text"))
                     for d in WEEKDAYS])
    rows = (businesses.where(F.col("business_id").isNotNull())
            .select(trim_spaces("business_id").alias("business_id"), F.inline(days))
            .where(F.col("text").rlike(_HOURS))
            .distinct())
    part = [F.regexp_extract("text", _HOURS, i).try_cast("int") for i in range(1, 5)]
    ok = (part[0] <= 23) & (part[1] <= 59) & (part[2] <= 23) & (part[3] <= 59)
    parsed = rows.where(ok).select(
        "business_id", "weekday",
        (part[0] * 60 + part[1]).alias("open_minute"),
        (part[2] * 60 + part[3]).alias("close_minute"))
    return parsed.withColumn("overnight", F.col("close_minute") <= F.col("open_minute"))


def businesses_open_at(businesses: DataFrame, weekday: str = "Saturday",
                       minute: int = 1320) -> DataFrame:
    """Current businesses open at ``weekday`` and ``minute`` of the day, with is_open.

    Open when that day's hours cover the minute (overnight hours run to midnight),
    or when the previous day's overnight hours have not yet closed.
    """
    previous = WEEKDAYS[(WEEKDAYS.index(weekday) - 1) % 7]
    hours = business_hours_parsed(businesses)
    m = F.lit(minute)
    same_day = (F.col("weekday") == weekday) & (
        ((F.col("open_minute") <= m) & (m < F.col("close_minute")))
        | (F.col("overnight") & (m >= F.col("open_minute"))))
    spill = (F.col("weekday") == previous) & F.col("overnight") & (m < F.col("close_minute"))
    open_ids = hours.where(same_day | spill).select("business_id").distinct()
    current = current_business_rows(businesses, ["business_id", "is_open"])
    return current.join(open_ids, "business_id", "left_semi")


def elite_years(members: DataFrame) -> DataFrame:
    """Distinct elite members per year from the packed elite lists.

    White space is dropped and a year split as ``20,20`` is read as 2020; items that
    are not a year from 2004 to 2030 are ignored.
    """
    text = F.regexp_replace(F.col("elite"), r"\s+", "")
    repaired = F.regexp_replace(text, r"(^|,)20,20(?=,|$)", "$12020")
    years = members.select(trim_spaces("user_id").alias("user_id"),
                           F.explode(F.split(repaired, ",")).alias("item"))
    valid = years.where(F.col("item").rlike(r"^\d{4}\z")).select(
        "user_id", F.col("item").try_cast("int").alias("year"))
    valid = valid.where(F.col("year").between(2004, 2030)).distinct()
    return valid.groupBy("year").agg(F.count("*").alias("elite_members"))
