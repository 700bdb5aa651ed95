"""Businesses that get unusually many reviews within a day, reported while reviews arrive.

Reviews are kept in spans of `HISTORY_DAYS` days, one partition each.  What counts as usual
reaches back no further than one span, so a batch rewrites the spans that its reviews fall
in and judges only those and the next ones again.  A late review may thus add, change or
withdraw a report, at the cost of its own time and not of the whole history.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from venuelens.functions.time import valid_full_time_date
from venuelens.plans.ingest import clean_reviews
from venuelens.session import checkpoint_frame
from venuelens.streaming.sinks import read_feed_stream, run_until_caught_up

DAY = 86_400
HISTORY_DAYS = 29             # the day in question and the 28 before it
REVIEWS = "span long, business_id string, review_id string, second long, counts boolean"
BURSTS = "span long, business_id string, day date, peak_reviews long"


def seconds_of(text: Column) -> Column:
    """Seconds since 1970 of a real date and time, free of time zones; else null."""
    hour, minute, second = (F.substring(text, at, 2).try_cast("long") for at in (12, 15, 18))
    return F.unix_date(valid_full_time_date(text)) * DAY + hour * 3600 + minute * 60 + second


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _replace_spans(rows: DataFrame, path: str) -> None:
    """Overwrite the partitions that ``rows`` fall in.  The copy is taken before any goes."""
    (checkpoint_frame(rows).repartition("span", F.pmod(F.xxhash64("business_id"), F.lit(8)))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("span").parquet(path))


def find_bursts(reviews: DataFrame, least: int = 3, factor: float = 5.0) -> DataFrame:
    """(span, business_id, day, peak_reviews) of bursts among reviews (business_id, second).

    A review is part of a burst if its business got at least ``least`` reviews in the 24
    hours up to it, and ``factor`` times as many as on an average day of the 28 before.
    """
    span = F.floor(F.col("second") / (HISTORY_DAYS * DAY))
    # Each review is judged in its own span and serves as history in the next.
    judged = reviews.select("business_id", "second", F.explode(F.array(span, span + 1)).alias("span"), span.alias("own"))
    timeline = Window.partitionBy("business_id", "span").orderBy("second")
    counted = judged.withColumns({
        "recent": F.count("*").over(timeline.rangeBetween(1 - DAY, 0)),
        "before": F.count("*").over(timeline.rangeBetween(1 - HISTORY_DAYS * DAY, -DAY))})
    return counted.where((F.col("span") == F.col("own")) & (F.col("recent") >= least)
                         & (F.col("recent") >= factor * F.col("before") / (HISTORY_DAYS - 1))).groupBy(
        "span", "business_id", F.date_from_unix_date(F.floor(F.col("second") / DAY).cast("int")).alias("day")).agg(
        F.max("recent").alias("peak_reviews"))


def _take_in(changes: DataFrame, out: str) -> None:
    """Merge changed reviews (business_id, review_id, seconds, earliest first) and judge anew.

    Doing so again changes nothing, so a batch that is replayed after a stop does no harm.
    """
    spark = changes.sparkSession
    span = F.floor(F.col("second") / (HISTORY_DAYS * DAY))
    # A time that proved not to be the earliest stays, marked as not counting.
    new = checkpoint_frame(changes.select("business_id", "review_id", F.posexplode("seconds").alias("place", "second")).select(
        span.alias("span"), "business_id", "review_id", "second", (F.col("place") == 0).alias("counts")))
    touched = [r[0] for r in new.select("span").distinct().collect()]
    if not touched:
        return
    key = ["span", "business_id", "review_id", "second"]
    held = _read(spark, f"{out}/reviews", REVIEWS).where(F.col("span").isin(touched)).join(new, key, "left_anti")
    _replace_spans(held.select(*new.columns).unionByName(new), f"{out}/reviews")

    judged = sorted({s + i for s in touched for i in (0, 1)})
    needed = _read(spark, f"{out}/reviews", REVIEWS).where(
        F.col("span").isin(sorted({s - i for s in judged for i in (0, 1)})) & F.col("counts"))
    # An empty row for each span replaces the reports of one that has none any more.
    empty = spark.createDataFrame([(s, None, None, None) for s in judged], BURSTS)
    _replace_spans(find_bursts(needed).where(F.col("span").isin(judged)).unionByName(empty), f"{out}/bursts")


def review_bursts(spark: SparkSession, source: str, out: str, checkpoint: str,
                  max_files_per_trigger: int | None = 500) -> DataFrame:
    """(business_id, day, peak_reviews) of all bursts, after taking in what ``source`` holds.

    Each review id counts once for a business, at its earliest time.  Rows without an id, a
    business or a real date and time are left out.  Reports in ``out`` are up to date after
    every micro-batch; a stopped query resumes where it was.
    """
    reviews = clean_reviews(read_feed_stream(spark, source, "reviews", max_files_per_trigger))
    timed = reviews.select("business_id", "review_id", seconds_of(F.col("date")).alias("second")).dropna()
    times = timed.groupBy("business_id", "review_id").agg(F.array_sort(F.collect_set("second")).alias("seconds"))
    run_until_caught_up(times.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
                        .foreachBatch(lambda changes, _: _take_in(changes, out)).trigger(availableNow=True).start())
    return _read(spark, f"{out}/bursts", BURSTS).where(F.col("business_id").isNotNull()).select(
        "business_id", "day", "peak_reviews")
