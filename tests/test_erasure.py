"""Members leave all four tables, also when a run stops part-way."""

import pytest

from venuelens.plans import erasure


@pytest.fixture()
def tables(spark, tmp_path):
    # Made-up members and reviews.
    rows = {"user": (["a", "b", "c", "c", None], "user_id string"),
            "user_friends": ([("a", "b"), ("b", "c"), ("c", "a"), ("c", "None"), (None, "b")],
                             "user_id string, friends string"),
            "review": ([("r1", "a"), ("r2", "b"), ("r2", "b"), ("r3", None)],
                       "review_id string, user_id string"),
            "tip": (["c", None, None], "user_id string")}
    for name, (data, schema) in rows.items():
        data = [r if isinstance(r, tuple) else (r,) for r in data]
        spark.createDataFrame(data, schema).write.parquet(f"{tmp_path}/{name}")
    return str(tmp_path)


def contents(spark, folder):
    return {name: sorted(map(repr, spark.read.parquet(f"{folder}/{name}").collect()))
            for name in erasure.MEMBER_COLUMNS}


def test_requested_members_go_and_all_other_rows_stay(spark, tables):
    requests = spark.createDataFrame([("b",)], "user_id string")
    report = {tuple(r) for r in erasure.erase_members(spark, tables, requests).collect()}
    assert report == {("user", 5, 1), ("user_friends", 5, 3), ("review", 4, 2), ("tip", 3, 0)}
    left = contents(spark, tables)
    again = erasure.erase_members(spark, tables, requests).collect()
    assert [r.rows_removed for r in again] == [0, 0, 0, 0]
    assert contents(spark, tables) == left


def test_a_run_that_stopped_while_replacing_is_finished(spark, tables, monkeypatch):
    requests = spark.createDataFrame([("b",)], "user_id string")

    def stop_after_losing_a_table(session, folder):
        session.createDataFrame([], "user_id string").write.mode("overwrite").parquet(f"{folder}/user")
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(erasure, "_replace", stop_after_losing_a_table)
        with pytest.raises(InterruptedError):
            erasure.erase_members(spark, tables, requests)
    erasure.erase_members(spark, tables, requests)
    assert {k: len(v) for k, v in contents(spark, tables).items()} == {
        "user": 4, "user_friends": 2, "review": 2, "tip": 3}
