import os
import tempfile

import pytest

from ward_analytics.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    checkpoint = tempfile.mkdtemp(prefix="ward-tests-")
    session = build_session("local[4]", shuffle_partitions=4,
                            **{"spark.checkpoint.dir": checkpoint,
                               "spark.sql.warehouse.dir": checkpoint + "/warehouse"})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture()
def tmp_dir():
    return tempfile.mkdtemp(prefix="ward-test-run-")
