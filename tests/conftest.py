"""Shared fixtures: one local Spark session and the folder of generated test tables.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the
``TEST_DATA_DIR`` environment variable; tests that need it are skipped when
it is not set.
"""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parent.parent))


def data_root() -> str | None:
    return os.environ.get("TEST_DATA_DIR") or None


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    scratch = tempfile.mkdtemp(prefix="tarewise-test-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("tarewise-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_dir():
    """The sf0.01 table folder."""
    root = data_root()
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return f"{root.rstrip('/')}/sf0.01"


@pytest.fixture(scope="session")
def small_dir():
    """The sf0.001 table folder."""
    root = data_root()
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return f"{root.rstrip('/')}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir():
    """Small tables with nulls, repeated rows and repeated keys."""
    root = data_root()
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return f"{root.rstrip('/')}/odd"


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="tarewise-run-")
