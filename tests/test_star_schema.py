from pathlib import Path

import pytest

from tests.helpers import assert_same_bag, duckdb_rows
from venuelens import jobs
from venuelens.plans import star_schema

FACTS_SQL = Path(star_schema.__file__).with_name("star_schema_facts.sql").read_text()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_facts_lead_to_their_ids_through_the_dimensions(spark, data_root, tmp_path, folder):
    if not (data_root / folder).is_dir():
        pytest.skip(f"no {folder} tables under the test data folder")
    facts = jobs.star_schema(spark, str(data_root / folder), str(tmp_path))
    for name, key in star_schema.DIMENSION_KEYS.items():
        dimension = spark.read.parquet(f"{tmp_path}/{name}")
        assert dimension.count() == dimension.select(key).distinct().count()
        facts = facts.join(dimension.select(key, {"dim_business": "business_id", "dim_member": "user_id",
                                                  "dim_day": "day"}[name]), key)
    got = facts.select("review_id", "business_id", "user_id", "day", "stars", "useful", "funny", "cool")
    assert_same_bag(got.collect(), duckdb_rows(FACTS_SQL, data_root / folder))


def test_keys_are_distinct_stable_and_never_zero_for_an_id(spark):
    ids = spark.range(20_000).selectExpr("concat('b', id) AS business_id")
    first, again = ({r.business_id: r.key for r in star_schema.with_key(
        ids.repartition(n), "business_id", "key").collect()} for n in (3, 7))
    assert first == again
    assert len(set(first.values())) == 20_001
    assert first[None] == 0
