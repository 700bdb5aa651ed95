"""Every query that ships DuckDB reference SQL returns the same bag of rows as the
statement, on a regular delivery and on one full of nulls, repeats and repeated keys."""

import pytest

from tests.helpers import assert_same_bag, duckdb_rows
from venuelens import jobs
from venuelens.plans import reference_sql, reference_sql_names

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", reference_sql_names())
def test_query_matches_reference_sql(spark, data_root, name, folder):
    if not (data_root / folder).is_dir():
        pytest.skip(f"no {folder} tables under the test data folder")
    path = str(data_root / folder)
    got = getattr(jobs, name)(spark, path).collect()
    assert_same_bag(got, duckdb_rows(reference_sql(name), path))
