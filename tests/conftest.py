"""Fixtures shared by all tests."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallyfold.session import build_session
from tests import awkward_tables

TEST_SETTINGS = {
    "spark.sql.shuffle.partitions": "4",
    "spark.driver.memory": "4g",
    "spark.python.unix.domain.socket.enabled": "true",
}


@pytest.fixture(scope="session", autouse=True)
def spark() -> Iterator[SparkSession]:
    session = build_session("local[4]", TEST_SETTINGS)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _get_sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_data() -> str:
    return _get_sample_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return _get_sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large_data() -> str:
    return _get_sample_folder("sf0.1")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return awkward_tables.write_all_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return awkward_tables.write_all_tables(
        tmp_path_factory.mktemp("empty"), models_only=True
    )
