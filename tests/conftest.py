"""Shared fixtures: one local Spark session with its own warehouse and
checkpoint folders, and the test-data folder taken from TEST_DATA_DIR."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(scratch):
    from tillslip.session import build_session
    session = build_session("local[8]", shuffle_partitions=8, extra_conf={
        "spark.sql.warehouse.dir": f"{scratch}/warehouse",
        "spark.checkpoint.dir": f"{scratch}/checkpoints",
        "spark.driver.memory": "6g",
    })
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def exports(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, name)
