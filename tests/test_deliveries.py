"""Reports kept up to date by deliveries, and deliveries published as a whole."""

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_bag
from venuelens.plans import incremental, publishing
from venuelens.plans.incremental import take_delivery
from venuelens.plans.ingest import TABLES, run_ingest
from venuelens.plans.reports import REPORT_TABLES, described_word_counts, report_totals, run_reports
from venuelens.sources.feeds import FEEDS, FeedSet
from venuelens.sources.tables import read_table
from venuelens.sources.versions import latest_version


def rows(spark, folder, name):
    return read_table(spark, folder, name).collect()


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_deliveries_add_up_to_a_full_build(spark, data_root, tmp_path, tables, monkeypatch):
    feeds = FeedSet(spark, str(data_root / tables))
    clean, whole, root = (str(tmp_path / n) for n in ("clean", "whole", "root"))
    run_ingest(feeds, clean)
    run_reports(spark, clean, whole)
    business, review, checkin = (read_table(spark, clean, n) for n in ("business", "review", "checkin"))

    def deliver(number):
        def part(df):
            return df.where(F.pmod(F.xxhash64(*df.columns), F.lit(3)) == number)
        return take_delivery(spark, root, f"d{number}", business, part(review), part(checkin))

    first = deliver(1)
    with monkeypatch.context() as stopped:                    # a run that ends half-way
        stopped.setattr(incremental, "_write_reports", lambda *a: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError):
            deliver(0)
    assert latest_version(spark, root).folder == first
    deliver(0)
    last = deliver(2)
    assert deliver(1) == last == latest_version(spark, root).folder
    for name in REPORT_TABLES:
        assert_same_bag(rows(spark, last, name), rows(spark, whole, name))
    assert_same_bag(report_totals(spark, last).collect(), report_totals(spark, whole).collect())


def test_totals_by_hand(spark, tmp_path):
    business = spark.createDataFrame(
        [("b", "Bar", 1, 4.0, "1", "c", "no", "X", "a")],
        "business_id string, name string, is_open long, stars double, postal_code string, categories string, "
        "WiFi string, city string, address string")
    def review(*r):
        return spark.createDataFrame(r, "business_id string, stars double, text string")
    def checkin(*r):
        return spark.createDataFrame(r, "business_id string, date string")
    root = str(tmp_path)
    take_delivery(spark, root, "one", business, review(("b", 2.0, "so so"), (None, 1.0, "x")),
                  checkin(("b", "2020-01-05 10:00:00"), ("b", "oops")))
    folder = take_delivery(spark, root, "two", business, review(("b", 3.0, "so"), ("b", None, None), ("new", None, "y")),
                           checkin(("b", "2020-01-05 11:00:00"), ("b", "2020-01-06 11:00:00"), ("new", "oops")))
    assert [tuple(r) for r in rows(spark, folder, "review_count")] == [("b", 3, "Bar", 1)]
    assert {(r.words, r.word_count) for r in rows(spark, folder, "business_closed_words")} == {("so", 3)}
    assert {tuple(r) for r in rows(spark, folder, "business_stars_avg")} == {("b", 3.0), (None, 1.0), ("new", None)}
    daily = {(r.day, r["count"]) for r in rows(spark, folder, "business_checkin_daily_stars_compare")}
    assert daily == {("2020-01-05", 2), ("2020-01-06", 1), (None, 1)}
    weekly = {(r.week_of_year, r["count"]) for r in rows(spark, folder, "business_checkin_weekly_stars_compare")}
    assert weekly == {(1, 2), (2, 1), (None, 1)}


def test_word_sums_are_shuffled_once_for_sums_and_report(spark):
    business = spark.createDataFrame([("b", "Bar", 1, 4.0, "1", "c", "no"), ("b", "Inn", 1, 4.0, "1", "c", "no")],
        "business_id string, name string, is_open long, stars double, postal_code string, categories string, WiFi string")
    sums = spark.createDataFrame([("b", "so", 2), ("b", "so", 1), (None, "so", 1), ("x", None, 1)],
                                 "business_id string, words string, word_count long")
    words = incremental.added_up("word_sums", incremental.by_business(spark, sums)).persist()
    assert words.count() == 3
    report = described_word_counts(business, words)
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ENSURE_REQUIREMENTS") == 1 and "Sort" not in plan      # only businesses move
    assert {(r.name, r.words, r.word_count) for r in report.collect()} == {("Bar", "so", 3), ("Inn", "so", 3)}
    words.unpersist()


def test_deliveries_are_published_whole_or_not_at_all(spark, data_root, tmp_path, monkeypatch):
    whole = FeedSet(spark, str(data_root / "sf0.001"))
    root, lacking, empty = (str(tmp_path / n) for n in ("root", "lacking", "empty"))
    assert publishing.published_tables(spark, root).collect() == []
    for name in FEEDS:
        whole.feed(name).limit(0).write.parquet(f"{empty}/{name}.parquet")
        if name != "checkins":
            whole.feed(name).write.parquet(f"{lacking}/{name}.parquet")
    publishing.publish_delivery(FeedSet(spark, empty), root, "empty")
    found = {r.table_name: (r.delivery, r.row_count) for r in publishing.published_tables(spark, root).collect()}
    assert found == {name: ("empty", 0) for name in [*TABLES, *REPORT_TABLES]}
    publishing.publish_delivery(whole, root, "whole")
    published = publishing.published_tables(spark, root).collect()
    assert len(published) == 16 and {r.delivery for r in published} == {"whole"}
    with pytest.raises(publishing.IncompleteDelivery, match="checkins"):
        publishing.publish_delivery(FeedSet(spark, lacking), root, "lacking")
    with monkeypatch.context() as failing:
        failing.setattr(publishing, "run_reports", lambda *a: (_ for _ in ()).throw(OSError("full disk")))
        with pytest.raises(OSError):
            publishing.publish_delivery(FeedSet(spark, empty), root, "failing")
    assert publishing.published_tables(spark, root).collect() == published
