"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from patronlens.operators.joins import BROADCAST_LIMIT_SETTING
from patronlens.session import build_session
from patronlens.workspace import generate_unique_name
from tests import made_up_shop
from tests.helpers import session_settings

# Thousands of tiny jobs run faster without the JVM's optimizing compiler.
_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Use a time zone with daylight saving time to expose unintended time zone conversions.
    time_zone = "America/New_York"
    session = build_session(
        "patronlens-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "1500m",
            "spark.buffer.pageSize": "1m",
            "spark.driver.extraJavaOptions": f"-Duser.timezone={time_zone} {_FAST_STARTUP_JVM_OPTIONS}",
            "spark.sql.session.timeZone": time_zone,
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # The space in the name exposes code that confuses a path with its encoded URI.
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared folder")),
            "spark.log.level": "OFF",
        },
    )
    yield session
    session.stop()


@pytest.fixture
def nothing_broadcast(spark):
    """Disable size-based broadcast joins to simulate tables that are too large to broadcast."""
    thresholds = {
        BROADCAST_LIMIT_SETTING: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, thresholds):
        yield


@pytest.fixture
def table():
    """Return a table name in a namespace that does not exist yet."""
    return f"{generate_unique_name('shop')}.stored"


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory containing a realistic sample of the shop's tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample sf0.01.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Return a directory of small edge-case tables: nulls, ties, duplicates and extreme values."""
    return made_up_shop.write(
        tmp_path_factory.mktemp("awkward"), made_up_shop.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Return a directory in which all of the shop's tables are empty."""
    return made_up_shop.write(tmp_path_factory.mktemp("empty"), {})
