import os
from pathlib import Path

import pytest

from venuelens.session import build_session

# Columns that an input table may have besides those an operator reads.  Their names are
# the ones operators use for columns of their own.
EXTRA = "key string, rank int, bucket string, n int, first int, name string, shard string, place int"


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="venuelens-tests", shuffle_partitions=4)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (doc_id, text) rows, with a source and columns of clashing names."""
    def make(rows, parts=3):
        full = [(i, t, None if n % 5 == 4 else f"s{n % 3}", *[None] * 8) for n, (i, t) in enumerate(rows)]
        return spark.createDataFrame(
            full, f"doc_id long, text string, source string, {EXTRA}").repartition(parts)
    return make


@pytest.fixture(scope="session")
def odd_rows():
    """Null, empty, blank, repeated, very long and non-ASCII texts, and a null id."""
    long = " ".join(f"word{i % 977}x{i}" for i in range(30_000))
    return [(1, None), (2, ""), (3, " \n\t "), (4, "one two"), (4, "one two"), (5, "one two"), (6, long),
            (7, long), (8, "Éan de aiê 😀 la voix"), (None, "no id at all"), (9, "a" * 5000)]
