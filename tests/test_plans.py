"""Physical plans: no Python in the row path, no shuffle where none is needed,
and scans that read only the columns and rows a query uses."""

import re

import pytest

from venuelens import jobs

PYTHON_NODES = re.compile(r"BatchEvalPython|ArrowEvalPython|PythonUDF|InPandas|MapInArrow")
LAZY_JOBS = [
    "clean_tips", "clean_businesses", "business_categories", "business_postal_codes",
    "business_cities", "business_states", "checkin_events", "clean_reviews", "clean_members",
    "friend_edges", "review_counts", "review_word_counts", "average_stars", "checkins_daily",
    "checkins_weekly", "checkins_monthly", "dedup_reviews", "dedup_businesses",
    "business_category_bridge", "category_dimension_keyed", "city_state_dimension",
    "business_attributes_long", "dict_attribute_flags", "business_hours_parsed",
    "businesses_open_at", "elite_years", "rating_gap", "listed_vs_actual_review_counts",
    "member_review_activity", "category_ratings", "top_businesses_per_city",
    "top_words_per_business", "monthly_review_trend", "rolling_checkins_28d",
    "checkin_hour_heatmap", "business_engagement", "member_cohort_activity",
    "first_review_delay", "checkins_iso_year_week", "checkins_monthly_all_businesses",
    "geo_grid_density", "approx_distinct_reviewers", "approx_review_length_quantiles",
    "feed_validation_report", "friend_degrees", "mutual_friend_pairs", "dangling_friend_refs",
    "friend_profiles", "nearby_businesses",
]


def plan_of(df) -> str:
    """The formatted physical plan, with full scan schemas."""
    jvm = df.sparkSession._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.01")


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_python_evaluation(spark, folder, name):
    assert not PYTHON_NODES.search(plan_of(getattr(jobs, name)(spark, folder)))


@pytest.mark.parametrize("name", ["clean_tips", "clean_businesses", "checkin_events",
                                  "clean_reviews", "clean_members", "friend_edges"])
def test_cleaning_steps_do_not_shuffle(spark, folder, name):
    assert "Exchange" not in plan_of(getattr(jobs, name)(spark, folder))


def read_schemas(plan: str) -> list[str]:
    return re.findall(r"^ReadSchema: (.*)$", plan, re.M)


def test_review_counts_reads_only_needed_columns(spark, folder):
    schemas = set(read_schemas(plan_of(jobs.review_counts(spark, folder))))
    assert "struct<business_id:string>" in schemas
    assert "struct<business_id:string,name:string,is_open:bigint>" in schemas


def test_word_counts_prune_nested_attributes_and_push_filters(spark, folder):
    plan = plan_of(jobs.review_word_counts(spark, folder))
    assert "attributes:struct<WiFi:string>" in plan
    assert "PushedFilters: [IsNotNull(text)]" in plan


def test_dedup_combines_before_the_shuffle(spark, folder):
    plan = plan_of(jobs.dedup_reviews(spark, folder))
    partial = re.search(r"Functions \[1\]: \[partial_max", plan)
    assert partial and "Exchange" in plan


def test_each_dict_attribute_is_parsed_once(spark, folder):
    spark.conf.set("spark.sql.debug.maxToStringFields", "1000")
    try:
        plan = jobs.clean_businesses(spark, folder)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.debug.maxToStringFields")
    assert len(re.findall(r"from_json\(", plan)) == 3


@pytest.mark.parametrize("name", [
    "rating_gap", "listed_vs_actual_review_counts", "member_review_activity", "category_ratings",
    "top_businesses_per_city", "monthly_review_trend", "business_engagement", "member_cohort_activity",
    "first_review_delay", "geo_grid_density"])
def test_reports_without_words_never_read_review_texts(spark, folder, name):
    reviews = [s for s in read_schemas(plan_of(getattr(jobs, name)(spark, folder))) if "review_id" in s]
    assert reviews and not any("text" in s for s in reviews)


def test_words_of_both_sides_are_counted_without_their_businesses(spark):
    from venuelens.plans.words import side_counts
    businesses = spark.createDataFrame([("b1", 0), ("b2", 1), ("b3", None)], "business_id string, is_open long")
    reviews = spark.createDataFrame(
        [("b1", "Good good"), ("b2", "good"), ("b3", "good"), ("b4", "good"), ("b2", None)], "business_id string, text string")
    counts = side_counts(businesses, reviews)
    assert [tuple(r) for r in counts.collect()] == [("good", 2, 1)]
    plan = counts._jdf.queryExecution().optimizedPlan().toString()
    grouped = [line for line in plan.splitlines() if "Aggregate [" in line]
    assert len(grouped) == 1 and "business_id" not in grouped[0]


def test_closure_warnings_count_words_in_tasks_of_a_fixed_size(spark, monkeypatch):
    from venuelens.plans import words
    businesses = spark.createDataFrame([("c", 0), ("o", 1)], "business_id string, is_open long")
    reviews = spark.createDataFrame(
        [*[(f"r{i}", "c", "rats") for i in range(4)], ("r4", "o", "Rats nice nice"), ("r4", "o", "Rats nice nice"),
         ("r5", "x", "rats")], "review_id string, business_id string, text string")
    kept, checkpointed = [], words._checkpointed
    monkeypatch.setattr(words, "REVIEWS_PER_TASK", 1, raising=False)
    monkeypatch.setattr(words, "_checkpointed", lambda df: kept.append(df) or checkpointed(df))
    found = words.closure_warnings(businesses, reviews).collect()
    assert [(r.business_id, r.rank, r.word, r.word_count) for r in found] == [("o", 1, "rats", 1)]
    assert kept[0].rdd.getNumPartitions() == 7
