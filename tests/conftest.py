import os

import pytest
from pyspark.sql import SparkSession

from crosscurrent.session import STARTUP_CONFIG
from tests import awkward


@pytest.fixture(scope="session")
def spark():
    """Create a local SparkSession with task retries and a time zone far from UTC, which must not affect results."""
    session = (
        SparkSession.builder.master("local[*, 2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config(map=STARTUP_CONFIG)
        .config("spark.driver.memory", "3g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_folder():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_folder(data_folder):
    return os.path.join(data_folder, "sf0.01")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory):
    return awkward.write_folder(tmp_path_factory.mktemp("awkward"), awkward.tables())


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    return awkward.write_folder(tmp_path_factory.mktemp("empty"), {})
