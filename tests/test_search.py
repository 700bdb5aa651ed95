import math

from venuelens.plans.search import matching_reviews


def test_scores_by_hand(spark):
    reviews = [("r1", "Pizza, pizza and beer"), ("r2", "beer"), ("r3", "a quiet (bar)"), ("r4", " ?! "), ("r5", None),
               ("r6", "beer")]
    queries = [("Beer Bar",), ("beer bar",), ("sushi",), ("",), (None,)]
    got = matching_reviews(spark.createDataFrame(reviews, "review_id string, text string"),
                           spark.createDataFrame(queries, "query string"), k=3).collect()

    def score(n, f, length):
        return math.log(1 + (4 - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * length / 2.25))
    best = [("r3", round(score(1, 1, 3), 6)), ("r2", round(score(3, 1, 1), 6)), ("r6", round(score(3, 1, 1), 6))]
    expected = {(q, i + 1, *row) for q in ("Beer Bar", "beer bar") for i, row in enumerate(best)}
    assert {tuple(r) for r in got} == expected


def test_no_reviews(spark):
    got = matching_reviews(spark.createDataFrame([], "review_id string, text string"),
                           spark.createDataFrame([("bar",)], "query string"))
    assert got.collect() == []
