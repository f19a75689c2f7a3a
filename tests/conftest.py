"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from larder.settings import MartSettings
from tests import tables

pytest.register_assert_rewrite("tests.comparing")


def table_folder(name: str) -> str:
    """Return the path of a realistic dataset under `TEST_DATA_DIR`."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Local Spark session in a time zone far from UTC, to expose time zone dependencies."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "20")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Dataset of a few hundred products with realistic values."""
    return table_folder("sf0.001")


@pytest.fixture(scope="session")
def larger_dir() -> str:
    """Dataset of a few thousand products."""
    return table_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Small dataset of edge cases."""
    return tables.write_tables(
        tmp_path_factory.mktemp("awkward"), tables.EDGE_CASE_TABLES
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Dataset in which every table except `saved_models` is empty."""
    return tables.write_tables(
        tmp_path_factory.mktemp("empty"), {"saved_models": tables.MODELS}
    )


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    """Parametrize a test over the sample and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def any_dir(request) -> str:
    """Parametrize a test over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def mart(tmp_path) -> MartSettings:
    """Settings for an empty mart in a temporary directory."""
    return MartSettings().under(str(tmp_path))
