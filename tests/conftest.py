"""Shared fixtures. TEST_DATA_DIR names the folder that holds sf0.001, sf0.01 and sf0.1."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from griya.session import start_session
from tests.hostile_data import write_edge_case_tables
from tests.planted_data import write_synthetic_datasets


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Start a session with its own checkpoint directory, so tuning cannot reuse scores from an earlier test run."""
    checkpoint_conf = {
        "spark.checkpoint.dir": tmp_path_factory.mktemp("shared").as_uri()
    }
    session = start_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            **checkpoint_conf,
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override session settings for one test and restore them afterwards."""
    original_conf: dict[str, str | None] = {}

    def set_conf(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in reversed(original_conf.items()):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


def _sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return _sample_folder("sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _sample_folder("sf0.01")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _sample_folder("sf0.1")


@pytest.fixture(scope="session")
def hostile_dir(tiny_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("hostile")
    write_edge_case_tables(Path(tiny_dir), data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def planted_dir(tiny_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("planted")
    write_synthetic_datasets(Path(tiny_dir), data_dir)
    return str(data_dir)
