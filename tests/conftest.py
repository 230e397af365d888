"""Shared fixtures: a local Spark session and sample data."""

import os
from pathlib import Path

import pytest

from curbline.session import build_session
from tests.awkward_data import generate_edge_case_tables
from tests.support import NO_BROADCAST_CONFIG, write_data_dir


@pytest.fixture(scope="session")
def spark():
    """Create a session in a time zone with DST to expose any dependence on the session time zone."""
    settings = {
        "spark.driver.memory": "6g",
        "spark.log.level": "FATAL",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    return build_session("local[*]", settings)


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 sample datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Create a data directory of small, deliberately dirty edge-case tables."""
    return write_data_dir(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Create a data directory of empty tables."""
    return write_data_dir(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def set_conf(spark):
    """Yield a function that overrides Spark config values for the duration of one test."""
    original_conf = {}

    def override_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def nothing_broadcast(set_conf):
    """Disable broadcasting so every lookup uses its code path for large tables."""
    for key, value in NO_BROADCAST_CONFIG.items():
        set_conf(key, value)
