"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from pledgebook.session import build_session
from tests.messy_data import generate_messy_tables
from tests.rows import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        # Each job runs on several datasets, and compiling its generated code takes longer than executing it.
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # DST skips 2023-10-01 00:00 here, the start of a billing period, exposing any session time zone dependence.
        "spark.sql.session.timeZone": "America/Asuncion",
    }
    session = build_session("pledgebook tests", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return _sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=7)
    )


@pytest.fixture
def data(tmp_path_factory: pytest.TempPathFactory) -> Callable[..., str]:
    """Provide a factory that writes billing lines and other tables to a new directory and returns its path."""
    return lambda *lines, **tables: write_tables(
        tmp_path_factory.mktemp("data"), billing_lines=lines, **tables
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Provide a function that overrides a Spark config value for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
