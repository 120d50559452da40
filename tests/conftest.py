"""Shared fixtures for the Spark session and source data folders."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from slipgauge.runtime.session import build_session
from tests.support.settings import LARGE_SCALE_CONF, session_settings
from tests.support.tables import generate_messy_rows, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    conf = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.log.level": "OFF",
    }
    return build_session("local[*]", conf)


@pytest.fixture
def at_scale(spark: SparkSession) -> Iterator[None]:
    """Treat every table as too large to broadcast."""
    with session_settings(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture(params=["small", "at_scale"])
def at_any_size(request: pytest.FixtureRequest) -> None:
    """Run a test on both the broadcast and the shuffle paths."""
    if request.param == "at_scale":
        request.getfixturevalue("at_scale")


@pytest.fixture(scope="session")
def sample_source() -> str:
    """Return the path to realistic sample tables with a few thousand tasks."""
    data_dir = os.environ.get("TEST_DATA_DIR")
    if not data_dir:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return str(Path(data_dir, "sf0.01"))


@pytest.fixture(scope="session")
def messy_source(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("messy"), generate_messy_rows())


@pytest.fixture(scope="session")
def empty_source(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})
