"""Shared fixtures: one local Spark session, a checkpoint folder, and the test data folder."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest

from policlinica.session import build_session

@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (from TEST_DATA_DIR)."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "policlinica-tests", {
        "spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"})
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(autouse=True, scope="module")
def _fresh_cache(spark):
    """Drop cached intermediates of earlier test modules."""
    spark.catalog.clearCache()
    yield


@pytest.fixture()
def work(tmp_path: Path) -> str:
    return str(tmp_path)
