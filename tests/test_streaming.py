"""Streaming jobs restarted between deliveries count every row exactly once.

Review rows and tip lines are made up for the test.  The second delivery repeats
rows, carries a review dated two years before the rest and a broken tip line.
"""

import datetime as dt

import pytest

from tests.helpers import normalise
from venuelens.plans.ingest import clean_reviews, clean_tips
from venuelens.schemas import REVIEW_FEED, TIP_LINES_FEED
from venuelens.streaming import checkins as stream_checkins
from venuelens.streaming import reviews as stream_reviews
from venuelens.streaming import tips as stream_tips
from venuelens.streaming.sinks import feed_source_glob

FIRST = [("r1", "u1", " b1", 4.0, 1, 0, 0, "nice", "2021-03-01 10:00:00"),
         ("r2", "u2", "b1", 2.0, 0, 0, 0, "meh", "2021-03-02 10:00:00"),
         ("r3", "u2", "b2", 5.0, 0, 1, 0, None, "2021-03-08 09:00:00"),
         (None, "u3", "b2", None, 0, 0, 0, "x", "oops")]
SECOND = [("r1", "u1", " b1", 4.0, 1, 0, 0, "nice", "2021-03-01 10:00:00"),
          ("r1", "u1", "b1", 4.0, 3, 0, 0, "nice", "2021-03-01 10:00:00"),
          ("r4", "u4", "b1", 3.0, 0, 0, 0, "late", "2019-02-27 08:00:00"),
          ("r5", "u5", None, 1.0, 0, 0, 0, "no business", "2021-03-03 00:00:00")]


@pytest.fixture()
def source(tmp_path):
    return tmp_path / "feeds"


def deliver(spark, folder, feed, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(
        str(folder / f"{feed}.parquet"))


def test_review_streams_resume_without_loss_or_repeats(spark, source, tmp_path):
    glob = feed_source_glob(str(source), "reviews")
    out = tmp_path / "out"

    def run_all():
        return {
            "ingest": stream_reviews.ingest_reviews(spark, glob, str(out / "t1"), str(out / "c1"), 1),
            "dedup": stream_reviews.dedup_review_stream(spark, glob, str(out / "t2"),
                                                        str(out / "c2"), 1),
            "counts": stream_reviews.running_review_counts(spark, glob, str(out / "t3"),
                                                           str(out / "c3"), 1),
            "weekly": stream_reviews.weekly_review_counts(spark, glob, str(out / "t4"),
                                                          str(out / "c4"), max_files_per_trigger=1),
        }

    deliver(spark, source, "reviews", FIRST, REVIEW_FEED)
    run_all()
    deliver(spark, source, "reviews", SECOND, REVIEW_FEED)
    run_all()
    results = run_all()

    batch = clean_reviews(spark.createDataFrame(FIRST + SECOND, REVIEW_FEED))
    assert normalise(results["ingest"].collect()) == normalise(batch.collect())
    assert normalise(results["dedup"].collect()) == normalise(batch.distinct().collect())
    assert normalise(results["counts"].collect()) == normalise(
        [("b1", 5, 3), ("b2", 2, 1)])
    assert normalise(results["weekly"].collect()) == normalise([
        ("b1", dt.date(2021, 3, 1), 4), ("b2", dt.date(2021, 3, 8), 1),
        ("b1", dt.date(2019, 2, 25), 1)])


def test_checkin_stream_counts_items_once(spark, source, tmp_path):
    glob = feed_source_glob(str(source), "checkins")
    schema = "business_id string, date string"
    deliver(spark, source, "checkins", [("b1 ", "2020-01-01 10:00:00, 2020-01-01 11:00:00, oops")],
            schema)
    stream_checkins.daily_checkin_counts(spark, glob, str(tmp_path / "o"), str(tmp_path / "c"), 1)
    deliver(spark, source, "checkins", [("b1", "2020-01-01 12:00:00"), ("b2", "")], schema)
    got = stream_checkins.daily_checkin_counts(spark, glob, str(tmp_path / "o"),
                                               str(tmp_path / "c"), 1)
    assert normalise(got.collect()) == normalise([("b1", "2020-01-01", 3)])


def test_tip_stream_quarantines_bad_lines(spark, source, tmp_path):
    glob = feed_source_glob(str(source), "tip_lines")
    first = [(0, '{"business_id": " b1", "user_id": "u1", "compliment_count": "1"}'),
             (1, "{'business_id': 'b2', 'text': 'single quoted'}"), (2, "")]
    second = [(3, '{"business_id": "b3", "dat'), (4, "junk"),
              (5, '{"business_id": "b4", "compliment_count": 2}')]
    tables = [str(tmp_path / "tips"), str(tmp_path / "bad"), str(tmp_path / "ck")]
    deliver(spark, source, "tip_lines", first, TIP_LINES_FEED)
    stream_tips.ingest_tips_with_quarantine(spark, glob, *tables, max_files_per_trigger=1)
    deliver(spark, source, "tip_lines", second, TIP_LINES_FEED)
    tips, bad = stream_tips.ingest_tips_with_quarantine(spark, glob, *tables, max_files_per_trigger=1)
    assert normalise(tips.collect()) == normalise([
        (0, "b1", None, None, None, "u1"), (1, "b2", None, None, "single quoted", None),
        (5, "b4", 2, None, None, None)])
    assert normalise(bad.collect()) == normalise([(3, '{"business_id": "b3", "dat'), (4, "junk")])


def test_weekly_counts_keep_reviews_however_late(spark, source, tmp_path):
    """Newest file first, one file per micro-batch, the last rows 15 years late."""
    rows = [[(f"r{y}", "u", "b", 5.0, 0, 0, 0, "x", f"{y}-06-01 10:00:00")] for y in (2021, 2020, 2015, 2006)]
    for row in rows:
        deliver(spark, source, "reviews", row, REVIEW_FEED)
        got = stream_reviews.weekly_review_counts(
            spark, feed_source_glob(str(source), "reviews"), str(tmp_path / "o"), str(tmp_path / "c"),
            max_files_per_trigger=1).collect()
    assert sorted((r.week_start.year, r.reviews) for r in got) == [(2006, 1), (2015, 1), (2020, 1), (2021, 1)]


def test_only_whole_lines_are_tips(spark):
    """Blank lines, text or brackets after an object and second objects; all made up for the test."""
    whole = '{"business_id": "b", "text": "t"}'
    lines = [whole, "", "  ", whole + " junk", whole + whole, whole + ", " + whole, "[" + whole + "]", "null",
             whole[:-3], "{'business_id': 'b'}", whole + "]", whole + "] and more", whole + ",", whole + "]]"]
    good, bad = stream_tips.split_tip_lines(spark.createDataFrame(list(enumerate(lines)), TIP_LINES_FEED))
    assert sorted(r.line_no for r in good.collect()) == [0, 9]
    assert sorted(r.line_no for r in bad.collect()) == [2, 3, 4, 5, 6, 7, 8, 10, 11, 12, 13]
    table = clean_tips(spark.createDataFrame(list(enumerate(lines)), TIP_LINES_FEED)).collect()
    assert len(table) == 13 and sum(r.business_id == "b" for r in table) == 2
