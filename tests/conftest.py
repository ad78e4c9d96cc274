import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def _data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def spark():
    # Tests run locally without a cluster, so the shared folder is a scratch folder.
    scratch = tempfile.mkdtemp(prefix="quakelake-test-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("quakelake-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", scratch)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables_small(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def tables(data_root) -> str:
    return os.path.join(data_root, "sf0.01")
