import os
from pathlib import Path

import pytest

from venuelens.session import build_session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="venuelens-tests", shuffle_partitions=8)
    yield session
    session.stop()
