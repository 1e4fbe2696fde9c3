"""Shared fixtures: a local Spark session and the input data directories."""

import os
from pathlib import Path

import pytest

from funnelfit.plans.skew import HEAVY_ROWS_SETTING
from funnelfit.plans.staging import CHECKPOINT_DIR_SETTING
from funnelfit.session import build_session
from tests import odd_tables
from tests.support import override_setting


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.sql.codegen.cache.maxEntries": "3000",
            CHECKPOINT_DIR_SETTING: str(tmp_path_factory.mktemp("shared")),
            # Use a zone with daylight saving time to expose time-zone-dependent results.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    edge_case_dir = tmp_path_factory.mktemp("odd")
    odd_tables.write_all(edge_case_dir)
    return str(edge_case_dir)


@pytest.fixture(params=["data_dir", "odd_dir"])
def folder(request):
    """Parametrize a test over the standard and edge-case data directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def skewed(spark):
    """Simulate a cluster: treat keys with over 20 rows as skewed; disable coalescing and auto-broadcast."""
    with (
        override_setting(spark, HEAVY_ROWS_SETTING, "20"),
        override_setting(
            spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
        ),
        override_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
    ):
        yield
