"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from rateloom.operators.skew import GROUP_LIMIT_SETTING
from rateloom.session import build_session
from tests import awkward_data
from tests.support import get_physical_plan, session_settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session at UTC+05:45 to catch results that depend on the session time zone."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("rateloom-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Return the sample directory, which holds a few weeks of realistic, dirty data."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Write small edge-case tables (ties, boundaries, invalid values) and return their directory."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **awkward_data.generate_tables()
    )


@pytest.fixture(scope="session", params=["sample_dir", "awkward_dir"])
def data_dir(request):
    """Parametrize a test over the sample and edge-case data directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def tiny_group_limit(spark):
    """Lower the skew threshold so groups of more than four rows are too large for one task."""
    with session_settings(spark, {GROUP_LIMIT_SETTING: "4"}):
        yield


@pytest.fixture
def as_if_large(spark):
    """Simulate large inputs by disabling automatic broadcast joins and AQE partition coalescing."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def written_plans(spark, monkeypatch):
    """Capture the physical plan of every subsequent Parquet write in the test."""
    plans, writer_cls = [], type(spark.range(0).write)
    original_parquet = writer_cls.parquet

    def capture_plan_and_write(self, *args, **kwargs):
        plans.append(get_physical_plan(self._df))
        original_parquet(self, *args, **kwargs)

    monkeypatch.setattr(writer_cls, "parquet", capture_plan_and_write)
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield plans
