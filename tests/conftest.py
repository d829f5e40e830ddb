"""Shared fixtures. Set `TEST_DATA_DIR` to the folder containing `sf0.001`, `sf0.01` and `sf0.1`."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from roadledger.operators.skew import SLICE_ROWS_SETTING
from roadledger.sources.store import Store
from tests.datasets import generate_edge_case_tables, write_tables


def sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Results must not depend on the time zone, so test in one with daylight saving time.
        "spark.sql.session.timeZone": "Europe/Bratislava",
        # The tests plan thousands of tiny queries, and these two settings reduce the overhead.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
    }
    session = SparkSession.builder.master("local[*]").config(map=settings).getOrCreate()
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def tiny_slices(spark: SparkSession) -> Iterator[None]:
    """Treat a few dozen rows as a hot key, so small inputs exercise the skew-handling paths."""
    spark.conf.set(SLICE_ROWS_SETTING, "8")
    yield
    spark.conf.unset(SLICE_ROWS_SETTING)


@pytest.fixture
def store(spark: SparkSession, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def small_dir() -> str:
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return sample_folder("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
