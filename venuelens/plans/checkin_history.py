"""Check-ins in time: ratings known at the moment of each, totals on every level, and forecasts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from venuelens.functions.time import day_text, valid_date, valid_full_time_date
from venuelens.session import checkpoint_frame

HALF_LIFE = 60                # days after which a day counts half for the forecast
SHARED_CHECKINS = 10          # check-ins that every business's week is mixed with


def rating_at_checkin(review: DataFrame, checkin: DataFrame) -> DataFrame:
    """Mean rating that a business had at each time somebody checked in.

    One row per business_id and checkin_time: its check-ins, the ratings written until then
    (that second included) and their mean, null if there are none.  Times that are not a
    real date and time, and reviews without a business, are left out.

    Ratings and check-ins are added up per second, then per day.  Running sums go over a
    business's days first and over the seconds of a day after that, so no task sorts the
    whole history of a busy business.
    """
    def timed(rows: DataFrame, *columns: Column) -> DataFrame:
        return rows.where(valid_full_time_date("date").isNotNull()).select(
            "business_id", F.col("date").alias("checkin_time"), *columns)

    ratings = timed(review.where(F.col("business_id").isNotNull() & F.col("stars").isNotNull()),
                    F.lit(0).alias("checkins"), F.lit(1).alias("rated"), "stars")
    events = ratings.unionByName(timed(checkin, F.lit(1).alias("checkins"), F.lit(0).alias("rated"),
                                       F.lit(0.0).alias("stars")))
    sums = [F.sum(c).alias(c) for c in ("checkins", "rated", "stars")]
    seconds = events.groupBy("business_id", "checkin_time", F.substring("checkin_time", 1, 10).alias("day")).agg(*sums)

    earlier_days = Window.partitionBy("business_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = seconds.groupBy("business_id", "day").agg(*sums[1:]).select(
        F.col("business_id").alias("b"), F.col("day").alias("d"),
        *[F.coalesce(F.sum(c).over(earlier_days), F.lit(0)).alias(f"{c}_before") for c in ("rated", "stars")])
    that_day = Window.partitionBy("business_id", "day").orderBy("checkin_time")
    running = seconds.withColumns({c: F.sum(c).over(that_day) for c in ("rated", "stars")}).where(
        F.col("checkins") > 0).join(before, F.col("business_id").eqNullSafe(F.col("b")) & (F.col("day") == F.col("d")))
    rated = F.col("rated") + F.col("rated_before")
    return running.select("business_id", "checkin_time", "checkins", rated.alias("rated_reviews"),
                          F.when(rated > 0, (F.col("stars") + F.col("stars_before")) / rated).alias("mean_stars"))


def checkin_rollup(business: DataFrame, checkin: DataFrame) -> DataFrame:
    """Check-ins of every place in every period.

    Places are everywhere (``place_level`` 0), a state, a city in its state and a business in
    its city; periods are all time (null), a year, a month and a day.  ``business`` has one
    row per business_id with state and city.  Check-ins of other businesses, and those
    without a valid day, are left out.

    Check-ins are counted per business and day once; all levels add up those counts.
    """
    days = checkin.select("business_id", day_text("date").alias("day")).dropna().groupBy(
        "business_id", "day").agg(F.count("*").alias("checkins"))
    placed = days.join(business.select("business_id", "state", "city"), "business_id")
    # Periods are the first 0, 4, 7 and 10 characters of a day.
    spread = placed.select("state", "city", "business_id", "checkins", F.explode(
        F.array(*[F.left("day", F.lit(n)) for n in (0, 4, 7, 10)])).alias("period"))
    places = ["state", "city", "business_id"]
    levels = [["period", *places[:n]] for n in range(4)]
    totals = spread.groupingSets([[F.col(c) for c in level] for level in levels], "period", *places).agg(
        F.sum("checkins").alias("checkins"),
        (3 - sum(F.grouping(c).cast("int") for c in places)).cast("int").alias("place_level"))
    return totals.select("place_level", *places, F.nullif(F.col("period"), F.lit("")).alias("period"), "checkins")


def checkin_forecast(checkin: DataFrame, horizon: int = 28) -> DataFrame:
    """Expected check-ins of each business and day, with a test on the last ``horizon`` days.

    One row per business and day for the last ``horizon`` days of the data, with their
    check-ins, and for as many days after them, with null.  Forecasts for the former learn
    only from the days before them, those for the latter from all.  Businesses first seen
    within the test, events without a valid day and those without a business are left out.

    A forecast is the business's mean per day, in which a day counts half as much as one
    `HALF_LIFE` days later and days without check-ins count too, times the weekday's share
    of its check-ins.  Shares are drawn towards those of all businesses where a business
    has few.  These means are plain sums, so a long history never meets in one task.
    """
    daily = checkpoint_frame(checkin.select("business_id", valid_date("date").alias("day")).dropna().groupBy(
        "business_id", "day").agg(F.count("*").alias("checkins")))
    last = daily.agg(F.max("day")).first()[0]
    if last is None:
        return daily.select("business_id", "day", "checkins", F.lit(0.0).alias("forecast"))
    tested = last - dt.timedelta(days=horizon - 1)

    def pattern(until: dt.date) -> Column:
        """Faded check-ins by weekday, up to and including a day."""
        age = F.datediff(F.lit(until), "day")
        faded = F.when(age >= 0, F.col("checkins") * F.pow(F.lit(0.5), age / HALF_LIFE))
        return F.array(*[F.coalesce(F.sum(F.when(F.weekday("day") == i, faded)), F.lit(0.0)) for i in range(7)])

    known = {"before": tested - dt.timedelta(days=1), "all": last}
    patterns = [pattern(until).alias(name) for name, until in known.items()]
    everyone = daily.agg(*patterns).first()
    businesses = daily.groupBy("business_id").agg(F.min("day").alias("first"), *patterns).where(
        F.col("first") < F.lit(tested))

    fade = 0.5 ** (1 / HALF_LIFE)

    def expected(name: str) -> Column:
        days = F.datediff(F.lit(known[name]), "first") + 1
        mean = F.aggregate(name, F.lit(0.0), lambda a, b: a + b) * (1 - fade) / (1 - F.pow(F.lit(fade), days))
        shared = [SHARED_CHECKINS * n / sum(everyone[name]) for n in everyone[name]]
        own = F.get(name, F.weekday("day")) + F.get(F.array(*map(F.lit, shared)), F.weekday("day"))
        return mean * 7 * own / (F.aggregate(name, F.lit(float(SHARED_CHECKINS)), lambda a, b: a + b))

    calendar = F.sequence(F.lit(tested), F.lit(last + dt.timedelta(days=horizon)))
    is_past = F.col("day") <= F.lit(last)
    return businesses.withColumn("day", F.explode(calendar)).join(daily, ["business_id", "day"], "left").select(
        "business_id", "day", F.when(is_past, F.coalesce("checkins", F.lit(0))).alias("checkins"),
        F.when(is_past, expected("before")).otherwise(expected("all")).alias("forecast"))
