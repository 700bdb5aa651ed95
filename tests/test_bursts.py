import random

import duckdb

from tests.helpers import assert_same_bag
from venuelens.plans import reference_sql
from venuelens.schemas import FEED_SCHEMAS
from venuelens.streaming import bursts


def deliver(spark, folder, rows):
    """Write made-up reviews (business_id, review_id, date) as one file of the feed."""
    full = [dict(business_id=b, review_id=r, date=d, user_id="u") for b, r, d in rows]
    spark.createDataFrame([{f.name: row.get(f.name) for f in FEED_SCHEMAS["reviews"]} for row in full],
                          FEED_SCHEMAS["reviews"]).coalesce(1).write.mode("append").parquet(f"{folder}/reviews.parquet")


def test_reports_follow_late_and_corrected_reviews(spark, tmp_path):
    def run():
        got = bursts.review_bursts(spark, f"{tmp_path}/reviews.parquet", f"{tmp_path}/out", f"{tmp_path}/checkpoint")
        return {(r.business_id, str(r.day), r.peak_reviews) for r in got.collect()}

    deliver(spark, tmp_path, [("a", "r0", "2020-05-01 22:00:00"), ("a", "r1", "2020-05-01 23:00:00"),
                              ("a", "r2", "2020-05-02 10:00:00")])
    assert run() == {("a", "2020-05-02", 3)}
    deliver(spark, tmp_path, [("a", "r0", "2020-05-01 22:00:00"), ("a", "r9", "oops"), (None, "x", "2020-05-02 10:00:00")])
    assert run() == {("a", "2020-05-02", 3)}                   # a copy and rows that do not count
    # Reviews of weeks before, in another span, make three a day usual.
    deliver(spark, tmp_path, [("a", f"old{i}", f"2020-04-{5 + i:02} 10:00:00") for i in range(18)])
    assert run() == set()
    # They turn out to be much older: the report is back.
    deliver(spark, tmp_path, [("a", f"old{i}", f"2018-{1 + i % 12:02}-{1 + i:02} 10:00:00") for i in range(18)])
    assert run() == {("a", "2020-05-02", 3)}
    deliver(spark, tmp_path, [("a", "r2", "2017-05-02 10:00:00")])
    assert run() == set()


def test_deliveries_in_any_order_give_the_reports_of_the_whole(spark, tmp_path, monkeypatch):
    rng = random.Random(3)
    rows = [(f"b{rng.randrange(3)}", f"r{rng.randrange(500)}",
             f"2021-0{rng.randint(1, 4)}-{rng.choice([3, 3, 4, 12, 28]):02} {rng.randrange(24):02}:30:00") for _ in range(700)]
    for number in range(3):
        deliver(spark, tmp_path, rows[number::3])
        with monkeypatch.context() as stopped:                 # a batch that ends half-way
            stopped.setattr(bursts, "find_bursts", lambda *_: (_ for _ in ()).throw(OSError("stopped")))
            try:
                bursts.review_bursts(spark, f"{tmp_path}/reviews.parquet", f"{tmp_path}/out", f"{tmp_path}/checkpoint")
            except Exception as err:
                assert "stopped" in str(err)
        got = bursts.review_bursts(spark, f"{tmp_path}/reviews.parquet", f"{tmp_path}/out", f"{tmp_path}/checkpoint", 1)
    sql = reference_sql("review_bursts").replace("FROM reviews", f"FROM read_parquet('{tmp_path}/reviews.parquet/*.parquet')")
    expected = duckdb.sql(sql).fetchall()
    assert len(expected) > 10
    assert_same_bag(got.collect(), expected)
