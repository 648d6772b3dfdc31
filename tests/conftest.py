"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from procurelake import queries
from procurelake.session import build_session


def data_root() -> str:
    # The folder holding sf0.001, sf0.01 and sf0.1 is named by the environment.
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    ck = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session("local[4]", "procurelake-tests", shuffle_partitions=4,
                            checkpoint_dir=ck)
    # The test tables never change, so jobs share each folder's built warehouse.
    queries.reuse_warehouses(True)
    yield session
    queries.reuse_warehouses(False)
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(data_root(), "sf0.01")
