from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from venuelens.plans.differences import _with_digest, delivery_differences, row_differences
from venuelens.plans.ingest import TABLES, clean_reviews, run_ingest, write_cleaned
from venuelens.sources.feeds import FEEDS, FeedSet
from venuelens.sources.tables import read_table

ROWS = st.lists(st.tuples(st.sampled_from([None, "", "a", "b"]), st.sampled_from([None, 0, 1])), max_size=12)


def test_differences_are_those_of_bags(spark):
    @settings(deadline=None, max_examples=8)
    @given(ROWS, ROWS)
    def check(old, new):
        added, removed, counts = row_differences(*(spark.createDataFrame(r, "x string, y int") for r in (old, new)))
        plus, minus = Counter(map(tuple, added.collect())), Counter(map(tuple, removed.collect()))
        assert plus == Counter(new) - Counter(old) and minus == Counter(old) - Counter(new)
        assert tuple(counts.first()) == (len(old), len(new), plus.total(), minus.total())
    check()


def test_applied_to_the_old_tables_they_give_the_new(spark, data_root, tmp_path):
    old, new, changed, out = (str(tmp_path / n) for n in ("old", "new", "feeds", "out"))
    feeds = FeedSet(spark, str(data_root / "odd"))
    run_ingest(feeds, old)
    for name in FEEDS:
        feeds.feed(name).sample(0.8, seed=1).write.parquet(f"{changed}/{name}.parquet")
    write_cleaned(FeedSet(spark, changed), new)
    found = {r.table_name: r for r in delivery_differences(spark, old, new, out).collect()}
    assert list(found) == TABLES
    for name, r in found.items():
        before, after, added, removed = (read_table(spark, f, n) for f, n in [
            (old, name), (new, name), (out, f"{name}_added"), (out, f"{name}_removed")])
        applied = before.exceptAll(removed).unionByName(added)
        assert applied.exceptAll(after).isEmpty() and after.exceptAll(applied).isEmpty()
        assert tuple(r)[1:] == (before.count(), after.count(), added.count(), removed.count())
    assert found["review"].rows_removed > 0


def test_no_rows(spark):
    reviews = clean_reviews(spark.createDataFrame([], "business_id string, cool long, date string, funny long, "
                            "review_id string, stars double, text string, useful long, user_id string"))
    added, removed, counts = row_differences(reviews, reviews)
    assert added.isEmpty() and removed.isEmpty() and tuple(counts.first()) == (0, 0, 0, 0)


def test_digests_take_32_bytes(spark):
    rows = _with_digest(spark.createDataFrame([("a", 1), ("a", None), (None, 1), ("a", 1)], "x string, y int")).collect()
    assert [len(r._row) for r in rows] == [32] * 4
    assert len({bytes(r._row) for r in rows}) == 3
