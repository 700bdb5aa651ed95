"""Merging review deliveries: any order, any re-send, same keyed table.

Review rows are made up for the test.
"""

import pytest

from tests.helpers import normalise
from venuelens.plans.curation import REVIEW_COLUMNS
from venuelens.plans.upsert import merge_delivery, read_review_table

SCHEMA = ("business_id string, cool long, date string, funny long, review_id string, "
          "stars double, text string, useful long, user_id string")
D1 = [("b1", 0, "2020-01-01", 0, "r1", 4.0, "a", 1, "u1"),
      ("b1", 0, "2020-01-02", 0, "r2", 3.0, "b", 0, "u2"),
      ("b2", 0, "2020-01-03", 0, None, 1.0, "no id", 9, "u3")]
D2 = [("b1", 1, "2020-01-01", 0, "r1", 4.0, "a", 5, "u1"),
      ("b3", 0, "2020-02-01", 0, "r3", 5.0, "c", 0, "u4"),
      ("b1", 0, "2020-01-02", 0, "r2", 3.0, "b", 0, "u2")]


def test_merge_is_order_independent_and_idempotent(spark, tmp_path):
    d1, d2 = spark.createDataFrame(D1, SCHEMA), spark.createDataFrame(D2, SCHEMA)
    results = []
    for i, order in enumerate([[d1, d2], [d2, d1, d2], [d2, d2, d1, d1]]):
        path = str(tmp_path / f"table{i}")
        for delivery in order:
            merge_delivery(spark, delivery, path, buckets=4)
        results.append(normalise(read_review_table(spark, path).collect()))
    expected = normalise([
        ("r1", "b1", "u1", 4.0, 5, 0, 1, "a", "2020-01-01"),
        ("r2", "b1", "u2", 3.0, 0, 0, 0, "b", "2020-01-02"),
        ("r3", "b3", "u4", 5.0, 0, 0, 0, "c", "2020-02-01")])
    assert read_review_table(spark, str(tmp_path / "table0")).columns == REVIEW_COLUMNS
    assert results == [expected, expected, expected]


def test_another_number_of_buckets_is_an_error(spark, tmp_path):
    path, delivery = str(tmp_path / "table"), spark.createDataFrame(D2, SCHEMA)
    merge_delivery(spark, delivery, path, buckets=4)
    with pytest.raises(ValueError, match="4 buckets"):
        merge_delivery(spark, delivery, path, buckets=8)
    merge_delivery(spark, delivery, path, buckets=4)
    assert read_review_table(spark, path).count() == 3


def test_files_stay_unless_a_known_review_changes(spark, tmp_path):
    path = tmp_path / "table"

    def files_after(*rows):
        merge_delivery(spark, spark.createDataFrame(rows, SCHEMA), str(path), buckets=1)
        return {f.name for f in path.rglob("*.parquet")}

    first = files_after(*D1)
    assert files_after(*D1) == first
    added = files_after(D2[1])
    assert added > first
    assert not files_after(D2[0]) & added
    assert normalise(read_review_table(spark, str(path)).select("review_id", "useful").collect()) == normalise(
        [("r1", 5), ("r2", 0), ("r3", 0)])
