"""Properties that must hold whatever the data: consistent totals across report
grains, independence from input partitioning, and the time-validity rule checked
against Python's calendar on generated text."""

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.helpers import normalise
from venuelens.functions.time import leading_date, valid_date
from venuelens.plans import curation, ingest, reports
from venuelens.sources.feeds import FeedSet


def test_checkin_totals_agree_across_grains(spark, data_root):
    feeds = FeedSet(spark, str(data_root / "sf0.01"))
    business = ingest.clean_businesses(feeds.businesses)
    checkin = ingest.checkin_events(feeds.checkins)
    means = reports.average_stars(ingest.clean_reviews(feeds.reviews))
    totals = []
    for grain in ("daily", "weekly", "monthly"):
        report = reports.checkin_report(business, checkin, means, grain)
        totals.append(sorted(tuple(r) for r in report.groupBy("business_id").agg(
            F.sum("count")).collect()))
    assert totals[0] == totals[1] == totals[2]


def test_results_do_not_depend_on_partitioning(spark, data_root):
    folder = data_root / "odd" if (data_root / "odd").is_dir() else data_root / "sf0.01"
    feeds = FeedSet(spark, str(folder))
    outputs = []
    for parts in (1, 7):
        reviews = ingest.clean_reviews(feeds.reviews.repartition(parts))
        business = ingest.clean_businesses(feeds.businesses.repartition(parts))
        outputs.append((
            [tuple(r) for r in reports.review_counts(business, reviews).collect()],
            normalise(curation.dedup_reviews(reviews).collect()),
            normalise(reports.review_word_counts(business, reviews).collect()),
        ))
    assert outputs[0] == outputs[1]


def python_valid(text: str):
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?", text):
        return None
    try:
        fmt = "%Y-%m-%d %H:%M:%S" if len(text) > 10 else "%Y-%m-%d"
        return dt.datetime.strptime(text, fmt).date()
    except ValueError:
        return None


def python_leading(text: str):
    head, tail = text[:10], text[10:]
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2}", head) or (tail and tail[0] not in " T"):
        return None
    try:
        return dt.datetime.strptime(head, "%Y-%m-%d").date()
    except ValueError:
        return None


digits = st.integers(min_value=0, max_value=99).map(lambda n: f"{n:02d}")
times = st.builds(lambda y, mo, d, h, mi, s, sep, tail: f"{y:04d}-{mo}-{d}{sep}{h}:{mi}:{s}{tail}",
                  st.integers(min_value=1000, max_value=9999), digits, digits, digits, digits,
                  digits, st.sampled_from([" ", "T", "x", " "]),
                  st.sampled_from(["", "", "\t", " ", "Z"]))
dates = st.builds(lambda y, mo, d: f"{y:04d}-{mo}-{d}", st.integers(min_value=1000, max_value=9999),
                  digits, digits)
texts = st.lists(st.one_of(times, dates, st.text(max_size=12)), min_size=50, max_size=200)


@settings(max_examples=5, deadline=None)
@given(texts)
def test_time_validity_matches_python_calendar(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select(valid_date("v").alias("d"), leading_date("v").alias("l")).collect()
    for value, row in zip(values, got):
        assert row.d == python_valid(value), value
        assert row.l == python_leading(value), value
