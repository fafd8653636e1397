"""Shared fixtures for the Spark session and sample data directories."""

import os
import sys
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from ticklane import settings
from ticklane.session import build_session

# The suite runs thousands of short jobs, which don't benefit from the optimising JIT and spawn a process per output file.
SHORT_JOB_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=600m"
if sys.platform == "linux":
    SHORT_JOB_JVM_OPTIONS += " -Djdk.lang.Process.launchMechanism=vfork"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        "ticklane-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": SHORT_JOB_JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # The sample data spans this zone's DST transition on 30 March 2025, which must not affect any result.
            "spark.sql.session.timeZone": "Europe/Rome",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def sample_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return sample_data_path("sf0.001")


@pytest.fixture(scope="session")
def data_dir() -> str:
    return sample_data_path("sf0.01")


@pytest.fixture
def tight_limits(spark: SparkSession) -> Iterator[None]:
    """Lower the size thresholds so small inputs exercise the query plans used for very large ones."""
    limits = {
        settings.BROADCAST_BYTES.key: "0",
        settings.BLOCK_ROWS.key: "3",
        settings.QUANTILE_ROWS.key: "8",
        settings.BLOCKS_PER_SPLIT.key: "20",
    }
    with settings.session_settings(spark, limits):
        yield
