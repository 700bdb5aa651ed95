import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from venuelens import jobs
from venuelens.plans.checkin_history import checkin_forecast, checkin_rollup, rating_at_checkin

REVIEW, EVENT = "business_id string, date string, stars double", "business_id string, date string"


def test_ratings_count_from_their_second_on(spark):
    reviews = [("a", "2020-01-01 10:00:00", 4.0), ("a", "2020-01-01 10:00:01", 1.0), ("a", "2020-03-01 00:00:00", 1.0),
               ("a", "2020-02-30 00:00:00", 5.0), ("a", "2019-12-31 09:00:00", None), (None, "2019-01-01 00:00:00", 5.0),
               ("b", "2019-01-01 00:00:00", 2.0), ("b", "2019-01-01 00:00:00", 2.0)]
    events = [("a", "2020-01-01 09:59:59"), ("a", "2020-01-01 10:00:00"), ("a", "2020-01-01 10:00:00"),
              ("a", "2020-02-01 00:00:00"), ("a", "oops"), ("a", "2020-02-01"), ("b", "2019-01-01 00:00:00"),
              ("unrated", "2020-01-01 00:00:00"), (None, "2020-01-01 00:00:00")]
    got = rating_at_checkin(spark.createDataFrame(reviews, REVIEW), spark.createDataFrame(events, EVENT))
    assert {tuple(r) for r in got.collect()} == {
        ("a", "2020-01-01 09:59:59", 1, 0, None), ("a", "2020-01-01 10:00:00", 2, 1, 4.0),
        ("a", "2020-02-01 00:00:00", 1, 2, 2.5), ("b", "2019-01-01 00:00:00", 1, 2, 2.0),
        ("unrated", "2020-01-01 00:00:00", 1, 0, None), (None, "2020-01-01 00:00:00", 1, 0, None)}


def test_rollup_by_hand(spark):
    business = spark.createDataFrame([("a", "X", "c"), ("b", "X", "c"), ("e", "Y", "c")],
                                     "business_id string, state string, city string")
    events = [("a", "2020-01-05 10:00:00"), ("a", "2020-01-05"), ("b", "2020-02-01"), ("e", "2021-02-01"),
              ("unlisted", "2020-01-01"), ("a", "oops"), (None, "2020-01-01")]
    rows = [tuple(r) for r in checkin_rollup(business, spark.createDataFrame(events, EVENT)).collect()]
    found = {r[:5]: r[5] for r in rows}
    assert len(rows) == len(found) == 9 + 10 + 10 + 12
    assert found[0, None, None, None, None] == 4 and found[0, None, None, None, "2020"] == 3
    assert found[1, "X", None, None, "2020-01"] == 2 and found[2, "Y", "c", None, None] == 1
    assert found[3, "X", "c", "a", "2020-01-05"] == 2


def test_every_level_adds_up_to_the_same_total(spark, data_root):
    rolled = jobs.checkin_rollup(spark, str(data_root / "sf0.01"))
    kinds = rolled.groupBy("place_level", F.coalesce(F.length("period"), F.lit(0))).agg(F.sum("checkins")).collect()
    assert len(kinds) == 16 and len({r[2] for r in kinds}) == 1


def test_forecast_covers_every_day_and_beats_last_week(spark, data_root):
    rows = jobs.checkin_forecast(spark, str(data_root / "sf0.1")).collect()
    counts = {(r.business_id, str(r.day)): r.checkins for r in jobs.stream_checkin_daily_counts(
        spark, str(data_root / "sf0.1")).withColumn("day", F.to_date("day")).collect()}
    last = dt.date.fromisoformat(max(day for _, day in counts))
    by_business = defaultdict(dict)
    for r in rows:
        assert r.forecast >= 0
        assert r.checkins == (None if r.day > last else counts.get((r.business_id, str(r.day)), 0))
        by_business[r.business_id][(r.day - last).days] = r
    assert set(by_business) == {b for b, day in counts if (dt.date.fromisoformat(day) - last).days < -27}
    better = []
    for business, days in by_business.items():
        assert sorted(days) == list(range(-27, 29))
        seen = [days[i].checkins for i in range(-27, 1)]
        week = [counts.get((business, str(last + dt.timedelta(days=i))), 0) for i in range(-34, -27)]
        if sum(seen) >= 5:
            errors = [sum((a - b) ** 2 for a, b in zip(seen, guess))
                      for guess in ([days[i].forecast for i in range(-27, 1)], week * 4)]
            better.append(errors[0] < errors[1])
    assert len(better) >= 30 and sum(better) >= 0.9 * len(better)


def test_forecast_follows_weekdays_and_ignores_later_days(spark):
    monday = dt.date(2020, 1, 6)
    events = [("a", str(monday + dt.timedelta(days=7 * w))) for w in range(40) for _ in range(20)]
    later = [("a", str(monday + dt.timedelta(days=7 * 39 - i))) for i in range(20) for _ in range(50)]
    one, other = ({(r.day, round(r.forecast, 9)) for r in checkin_forecast(spark.createDataFrame(e, EVENT)).collect()
                   if r.checkins is not None} for e in (events, events + later))
    assert one == other
    assert all((19 < f < 25) if day.weekday() == 0 else f < 0.1 for day, f in one)
    assert checkin_forecast(spark.createDataFrame([("a", "oops"), (None, "2020-01-01")], EVENT)).collect() == []
