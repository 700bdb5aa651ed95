"""Feeds that arrive as JSON with a renamed field give the same tables as Parquet feeds."""

import json
import logging

import pytest

from tests.helpers import FEEDS, assert_same_bag
from venuelens import jobs
from venuelens.plans.ingest import TABLES
from venuelens.sources.feeds import FeedSet, read_feed

RENAMES = {"members": {"joined_at": "member_since"}}


@pytest.fixture(scope="module")
def delivery(spark, data_root, tmp_path_factory):
    folder = tmp_path_factory.mktemp("delivery")
    for name in FEEDS:
        feed = spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet")
        if name == "tip_lines":
            feed.select("line").write.text(f"{folder}/{name}.json")
        else:
            feed.withColumnRenamed("member_since", "joined_at").write.json(f"{folder}/{name}.json")
    return str(folder)


def test_tables_equal_those_of_the_parquet_feeds(spark, data_root, delivery, tmp_path):
    report = jobs.ingest_delivery(spark, FeedSet(spark, delivery, "json", RENAMES), f"{tmp_path}/json")
    jobs.ingest_feeds(spark, f"{data_root}/sf0.001", f"{tmp_path}/parquet")
    for name in TABLES:
        assert_same_bag(*(spark.read.parquet(f"{tmp_path}/{kind}/{name}").collect()
                          for kind in ("json", "parquet")))
    joined = report.where("table_name = 'user' AND column_name = 'member_since'").first()
    assert joined.filled > 0


def test_one_table_alone_comes_from_its_json_feed(spark, data_root, delivery):
    got = jobs.clean_members(spark, FeedSet(spark, delivery, "json", RENAMES))
    assert_same_bag(got.collect(), jobs.clean_members(spark, f"{data_root}/sf0.001").collect())


def test_fields_that_no_record_holds_are_reported(spark, tmp_path, caplog):
    # A made-up delivery of one record a feed.
    records = {"businesses": {"business_id": "b", "attributes": {"WiFi": "no"}}, "reviews": {"review_id": "r"},
               "checkins": {"business_id": "b"}, "members": {"user_id": "m", "joined_at": "2020-01-01"},
               "tip_lines": {"text": "x"}}
    for name, record in records.items():
        (tmp_path / f"{name}.json").write_text(json.dumps(record) + "\n")
    with caplog.at_level(logging.WARNING):
        jobs.ingest_delivery(spark, FeedSet(spark, str(tmp_path), "json"), f"{tmp_path}/out")
    assert "no record of members holds the field member_since" in caplog.messages
    assert "no record of businesses holds the field attributes.Alcohol" in caplog.messages
    assert "no record of businesses holds the field attributes.WiFi" not in caplog.messages


def test_renaming_to_an_unknown_field_is_an_error(spark, tmp_path):
    with pytest.raises(ValueError, match="members has no field joined"):
        read_feed(spark, str(tmp_path), "members", renames={"member_since": "joined"})
