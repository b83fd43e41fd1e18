"""Shared pytest fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from riskloom.session import build_session, spark_settings
from tests import awkward_data
from tests.helpers import LARGE_DATA_SETTINGS


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "12g",
            "spark.checkpoint.dir": str(scratch_dir / "shared"),
            "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
            "spark.log.level": "OFF",
        },
    )
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark):
    """Force small tables through the code paths for large and skewed data."""
    with spark_settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request):
    """Run a test once with default settings and once with ``as_if_large``."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture(scope="session")
def tiny_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return awkward_data.write_tables(
        tmp_path_factory.mktemp("awkward"), awkward_data.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def bare_dir(tmp_path_factory):
    return awkward_data.write_tables(
        tmp_path_factory.mktemp("bare"), awkward_data.make_degenerate_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return awkward_data.write_tables(tmp_path_factory.mktemp("empty"), {})
