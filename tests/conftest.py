"""Shared fixtures: one local Spark session and the test-data folders.

TEST_DATA_DIR names the folder holding the sf0.001, sf0.01 and sf0.1 table
folders (and the ``odd`` folder with nulls, repeats and repeated keys).
"""

from __future__ import annotations

import os
import tempfile

import pytest

from stockflow.session import OUTPUT_DIR_CONF, build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("stockflow-tests", master="local[4]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set(OUTPUT_DIR_CONF, tempfile.mkdtemp(prefix="stockflow-tests-"))
    yield session


@pytest.fixture(scope="session")
def test_data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(test_data_root) -> str:
    return os.path.join(test_data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(test_data_root) -> str:
    return os.path.join(test_data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd(test_data_root) -> str:
    return os.path.join(test_data_root, "odd")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="stockflow-test-")
