"""Star schema of reviews: a fact table keyed to business, member and day dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from venuelens.functions.time import valid_date
from venuelens.operators.dedup import keep_max_per_key
from venuelens.sources.tables import read_table, write_table, write_tables

KEY_BUCKETS = 4096
DIMENSION_KEYS = {"dim_business": "business_key", "dim_member": "member_key", "dim_day": "date_key"}


def with_key(rows: DataFrame, id_column: str, key: str) -> DataFrame:
    """Number ``rows`` (one per non-null id) from 1 on, in no order, and add a row of nulls
    with key 0.

    Ids are ranked inside hash buckets and the buckets' numbers interleaved, so keys never
    collide, no task sees all ids, and the same ids get the same keys on a rerun.
    """
    bucket = F.pmod(F.xxhash64(id_column), F.lit(KEY_BUCKETS))
    rank = F.row_number().over(Window.partitionBy("_bucket").orderBy(id_column))
    keyed = rows.withColumn("_bucket", bucket).select(
        ((rank.cast("long") - 1) * KEY_BUCKETS + F.col("_bucket") + 1).alias(key), *rows.columns)
    unknown = rows.sparkSession.range(1).select(F.lit(0).cast("long").alias(key))
    return keyed.unionByName(unknown, allowMissingColumns=True)


def current_ratings(clean_review: DataFrame) -> DataFrame:
    """Current reviews without texts; the latest of copies with equal votes."""
    rows = clean_review.where(F.col("review_id").isNotNull()).select(
        "review_id", "useful", "funny", "cool", "date", "business_id", "user_id", "stars")
    return keep_max_per_key(rows, ["review_id"], ["useful", "funny", "cool", "date", "business_id",
                                                  "user_id", "stars"])


def day_dimension(facts: DataFrame) -> DataFrame:
    """One row per day of ``facts`` (date_key), and one of nulls for key 0."""
    keys = facts.select("date_key").unionByName(
        facts.sparkSession.range(1).select(F.lit(0).alias("date_key"))).distinct()
    day = F.when(F.col("date_key") != 0,
                 F.to_date(F.lpad(F.col("date_key").cast("string"), 8, "0"), "yyyyMMdd"))
    return keys.select("date_key", day.alias("day")).select(
        "*", F.year("day").alias("year"), F.quarter("day").alias("quarter"),
        F.month("day").alias("month"), F.dayofmonth("day").alias("day_of_month"),
        (F.weekday("day") + 1).alias("iso_weekday"))


def unmatched_keys(spark: SparkSession, folder: str) -> dict[str, int]:
    """Distinct keys of the written facts that their dimension lacks, by dimension."""
    facts = read_table(spark, folder, "fact_review")
    return {name: facts.select(key).distinct().join(read_table(spark, folder, name), key, "left_anti"
                                                    ).count()
            for name, key in DIMENSION_KEYS.items()}


def build_star_schema(businesses: DataFrame, clean_user: DataFrame, clean_review: DataFrame,
                      folder: str) -> DataFrame:
    """Write dim_business, dim_member, dim_day and fact_review under ``folder`` and return
    the facts: one row per review id.

    ``businesses`` has one row per business.  Key 0 stands for an id that is null or in no
    dimension, and for an invalid date.  A fact whose key is in no dimension is an error.
    """
    spark = clean_review.sparkSession
    members = keep_max_per_key(clean_user.where(F.col("user_id").isNotNull()), ["user_id"], [])
    write_tables({"dim_business": with_key(businesses, "business_id", "business_key"),
                  "dim_member": with_key(members, "user_id", "member_key")}, folder)
    business = read_table(spark, folder, "dim_business").select("business_id", "business_key")
    member = read_table(spark, folder, "dim_member").select("user_id", "member_key")
    date_key = F.coalesce(F.date_format(valid_date("date"), "yyyyMMdd").cast("int"), F.lit(0))
    facts = current_ratings(clean_review).join(business, "business_id", "left").join(
        member, "user_id", "left").select(
        "review_id", F.coalesce("business_key", F.lit(0)).alias("business_key"),
        F.coalesce("member_key", F.lit(0)).alias("member_key"), date_key.alias("date_key"),
        "stars", "useful", "funny", "cool")
    write_table(facts, folder, "fact_review")
    facts = read_table(spark, folder, "fact_review")
    write_table(day_dimension(facts), folder, "dim_day")
    missing = {name: n for name, n in unmatched_keys(spark, folder).items() if n}
    if missing:
        raise RuntimeError(f"facts have keys that dimensions lack: {missing}")
    return facts
