"""Shared fixtures for the Spark session and test data folders."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import DataFrameWriter

from pointcount.runtime.session import build_session, changed_settings
from tests import builders

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark():
    """Shared session in a time zone with daylight saving, to catch time-zone-dependent results."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "6g",
        # The suite runs thousands of queries too short to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.default.parallelism": "4",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("pointcount-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> str:
    """Path to a realistic dataset of about 40,000 archived records."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample data sf0.01", False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    """Path to a small edge-case dataset with many nulls, ties, duplicates and extreme values."""
    return builders.write_edge_case_folder(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    """Path to a dataset in which every table is empty."""
    return builders.write_data_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def record_shuffles(spark, monkeypatch):
    """Capture full-record shuffles in each Parquet write's plan, with auto-broadcast disabled."""
    shuffles = []
    original_write = DataFrameWriter.parquet

    def capture_shuffles_and_write(writer, *args, **kwargs):
        query_execution = writer._df._jdf.queryExecution()
        plan = spark._jvm.PythonSQLUtils.explainString(query_execution, "formatted")
        exchanges = re.findall(
            r"\) Exchange\nInput \[(\d+)\].*\nArguments: (\w+)", plan
        )
        shuffles.extend(
            partitioning for num_cols, partitioning in exchanges if int(num_cols) > 20
        )
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_shuffles_and_write)
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield shuffles
