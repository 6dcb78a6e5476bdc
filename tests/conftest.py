"""Shared fixtures: one local Spark session and the staged test tables.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest

from cohortlens.config import FACT_SCHEMA
from cohortlens.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cohortlens-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return Path(root)


@pytest.fixture()
def out_dir(tmp_path) -> str:
    return str(tmp_path / "published")


@pytest.fixture(scope="session")
def facts_of(spark):
    """Build a fact DataFrame from ``(state, gender, year, name, count)`` tuples."""

    def build(rows):
        return spark.createDataFrame(rows, FACT_SCHEMA)

    return build
