"""Shared fixtures: one local session per test run and the test-data folder."""

import os
import tempfile

import pytest

from voltide.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="voltide-tests-")
    session = build_session(
        "voltide-tests",
        master="local[4]",
        conf={
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    root = os.environ["TEST_DATA_DIR"]
    return root


@pytest.fixture(scope="session")
def small(data_root):
    return os.path.join(data_root, "sf0.01")
