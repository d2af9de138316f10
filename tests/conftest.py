"""Shared Spark session and dataset fixtures."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from footfall.operators import skew, windows
from footfall.session import build_session
from footfall.sinks.warehouse import Warehouse
from tests.awkward_data import write_edge_case_dataset

pytest.register_assert_rewrite("tests.support")

# The suite runs hundreds of jobs that are too short to benefit from the JVM's optimising compiler.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a Spark session with a large UTC offset to expose time zone dependencies."""
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("footfall-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 sample datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder of the sample data sets", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a small dataset of ties, boundary cases and malformed values, and return its path."""
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_dataset(output_dir)
    return str(output_dir)


@pytest.fixture(params=["awkward", "sf0.01"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the edge-case and sf0.01 dataset directories."""
    if request.param == "awkward":
        return request.getfixturevalue("awkward_dir")
    return str(request.getfixturevalue("samples") / request.param)


@pytest.fixture
def warehouse(spark: SparkSession) -> Warehouse:
    """Return a new, empty warehouse."""
    return Warehouse.scratch(spark)


@pytest.fixture(params=["no hot keys", "some hot keys", "too many hot keys to list"])
def any_skew(request: pytest.FixtureRequest, monkeypatch: pytest.MonkeyPatch) -> None:
    """Lower the hot-key thresholds so that small inputs exercise every skew-handling code path."""
    if request.param != "no hot keys":
        monkeypatch.setattr(skew, "HOT_ROWS", 50)
        monkeypatch.setattr(windows, "SLICE_ROW_BITS", 3)
    if request.param == "too many hot keys to list":
        monkeypatch.setattr(skew, "MAX_LISTED_KEYS", 0)
