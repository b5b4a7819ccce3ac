"""Shared Spark session and data directory fixtures."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests.edge_tables import write_edge_tables, write_empty_tables
from tests.support import TableFolder
from wickline.session import build_session
from wickline.settings import Settings
from wickline.streaming.store import Store


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "wickline-tests",
        # Retry failed tasks, as a cluster would.
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            # A half-hour offset and a DST change within the data expose time zone dependence.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sliced_spark(spark):
    """Return a session with AQE coalescing disabled, so small shuffles span multiple partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session


@pytest.fixture
def make_store(spark, tmp_path):
    """Return a factory for stores in ``tmp_path`` whose jobs process available data and stop."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 2)

    def create_store(**overrides) -> Store:
        options = {"trigger": None, "intake": None, "intake_bytes": None, **overrides}
        return Store(session, Settings(str(tmp_path), **options))

    return create_store


def sample_tables(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(f"set TEST_DATA_DIR to the folder that holds {scale_factor}")
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return sample_tables("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Return the path of a dataset large enough to train models and measure accuracy."""
    return sample_tables("sf0.1")


@pytest.fixture(scope="session")
def edge_dir(tmp_path_factory) -> str:
    return write_edge_tables(tmp_path_factory.mktemp("edge"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module", params=["sample", "edge", "empty"])
def folder(request, spark, sliced_spark) -> TableFolder:
    """Parametrize tests over the sample, edge-case and empty datasets."""
    session = sliced_spark if request.param == "edge" else spark
    return TableFolder(
        request.param, request.getfixturevalue(f"{request.param}_dir"), session
    )
