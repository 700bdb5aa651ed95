"""Generic operators checked against brute-force Python on small built inputs."""

import random

from venuelens.operators.dedup import keep_max_per_key
from venuelens.operators.reshape import explode_delimited, fill_strings


def test_keep_max_per_key_picks_largest_then_breaks_ties_deterministically(spark):
    rows = [("a", 1, 0, "x"), ("a", 3, 0, "y"), ("a", 3, 0, "z"), ("b", None, 1, "q"),
            ("b", 0, 1, "r"), (None, 5, 5, "n")]
    df = spark.createDataFrame(rows, "k string, u long, f long, t string")
    got = {r.k: tuple(r) for r in keep_max_per_key(df, ["k"], ["u", "f"]).collect()}
    assert got["a"] == ("a", 3, 0, "z")
    assert got["b"] == ("b", 0, 1, "r")
    assert got[None] == (None, 5, 5, "n")
    again = {r.k: tuple(r) for r in keep_max_per_key(df.repartition(3), ["k"], ["u", "f"]).collect()}
    assert again == got


def test_explode_delimited_and_fill(spark):
    df = spark.createDataFrame([("u1", "a, b, a"), ("u2", None), ("u3", ""), ("u4", "None")],
                               "id string, items string")
    got = sorted(tuple(r) for r in explode_delimited(df, "items", ",", keep=["id"]).collect())
    assert got == [("u1", "a"), ("u1", "a"), ("u1", "b"), ("u3", ""), ("u4", "None")]
    filled = fill_strings(spark.createDataFrame([(None, None)], "s string, n long"), "0").first()
    assert tuple(filled) == ("0", None)
