"""Validation of raw deliveries before the reports run.

For each feed, every rule is a conditional count inside one aggregation over the
feed, plus one distinct-row count for repeats.  Rows are compared through a
SHA-256 digest of their JSON form (which names every non-null field), so the
repeat count shuffles digests rather than whole rows with their texts.  Rows are
counted per business id before unknown ids are looked up, so a busy business costs no
more than others.  The counts are unpivoted into (feed, rule, bad_rows, total_rows).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuelens.functions.text import split_items, trim_spaces
from venuelens.functions.time import valid_full_time_date
from venuelens.sources.feeds import FeedSet, parse_tip_lines



def _bad_time(c: Column) -> Column:
    """A non-null time whose U+0020-trimmed text is not a real yyyy-MM-dd HH:mm:ss."""
    return c.isNotNull() & valid_full_time_date(trim_spaces(c)).isNull()


def _id_rules(c: Column) -> dict[str, Column]:
    return {"null_id": c.isNull(), "padded_id": c.isNotNull() & (c != trim_spaces(c))}


def _orphans(df: DataFrame, known_ids: DataFrame) -> DataFrame:
    """Rows of ``df`` whose business_id is not among ``known_ids``, counted per id first."""
    counts = df.select(trim_spaces("business_id").alias("business_id")).where(
        F.col("business_id").isNotNull()).groupBy("business_id").agg(F.count("*").alias("n"))
    return counts.join(known_ids, "business_id", "left_anti").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("orphan_business"))


def _feed_rows(feed: str, df: DataFrame, rules: dict[str, Column],
               duplicate_of: list[str], known_ids: DataFrame | None = None) -> DataFrame:
    """One (feed, rule, bad_rows, total_rows) row per rule, plus duplicate_row and, given
    ``known_ids``, orphan_business."""
    counts = df.agg(F.count("*").alias("total_rows"),
                    *[F.count(F.when(cond, 1)).alias(name) for name, cond in rules.items()])
    digest = F.sha2(F.to_json(F.struct(*duplicate_of)), 256).alias("row_digest")
    distinct = df.select(digest).distinct().agg(F.count("*").alias("distinct_rows"))
    stacked = counts.unionByName(distinct, allowMissingColumns=True)
    if known_ids is not None:
        stacked = stacked.unionByName(_orphans(df, known_ids), allowMissingColumns=True)
        rules = rules | {"orphan_business": F.lit(False)}
    both = stacked.agg(*[F.max(c).alias(c) for c in stacked.columns])
    names = list(rules) + ["duplicate_row"]
    values = [F.col(n) for n in rules] + [F.col("total_rows") - F.col("distinct_rows")]
    pairs = F.array(*[F.struct(F.lit(n).alias("rule"), v.cast("long").alias("bad_rows"))
                      for n, v in zip(names, values)])
    return both.select(F.lit(feed).alias("feed"), F.inline(pairs),
                       F.col("total_rows").cast("long").alias("total_rows"))


def feed_validation_report(feeds: FeedSet) -> DataFrame:
    """Rows of each raw feed breaking each basic rule (null, padded or orphan ids,
    repeated rows, malformed times, lines that are not JSON objects)."""
    known = feeds.businesses.select(trim_spaces("business_id").alias("business_id")).where(
        F.col("business_id").isNotNull()).distinct()

    business = feeds.businesses
    parts = [_feed_rows("business", business, _id_rules(F.col("business_id")),
                        business.columns)]

    parts.append(_feed_rows("review", feeds.reviews, {
        **_id_rules(F.col("review_id")), "bad_time": _bad_time(F.col("date"))},
        feeds.reviews.columns, known))

    items = split_items("date", ",")
    parts.append(_feed_rows("checkin", feeds.checkins, {
        **_id_rules(F.col("business_id")),
        "bad_time": F.coalesce(F.exists(items, lambda i: _bad_time(i)), F.lit(False))},
        feeds.checkins.columns, known))

    members = feeds.members
    parts.append(_feed_rows("user", members, {
        **_id_rules(F.col("user_id")), "bad_time": _bad_time(F.col("member_since"))},
        members.columns))

    tips = parse_tip_lines(feeds.tip_lines).select(
        "line", F.col("tip.business_id").alias("business_id"), F.col("tip.date").alias("date"),
        F.col("tip").isNull().alias("_bad_json"))
    parts.append(_feed_rows("tip", tips, {
        **_id_rules(F.col("business_id")), "bad_time": _bad_time(F.col("date")),
        "bad_json": F.col("_bad_json")}, ["line"], known))

    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result
