"""Shared fixtures: one local Spark session, the test tables and DuckDB connections over them."""

from __future__ import annotations

import os
import tempfile

import pytest

from compare import duck_connection
from termsight.session import local_session


def data_root() -> str:
    """The folder holding the sf0.001, sf0.01, sf0.1 and odd table folders (TEST_DATA_DIR)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding the test tables")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8, shuffle_partitions=8, app="termsight-tests")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="termsight-tests-"))
    yield session


@pytest.fixture(scope="session")
def tables():
    """Folder name -> path of each test table folder."""
    root = data_root()
    return {name: f"{root}/{name}" for name in ("sf0.001", "sf0.01", "odd")}


@pytest.fixture(scope="session")
def duck(tables):
    cache = {}

    def connect(name: str):
        if name not in cache:
            cache[name] = duck_connection(tables[name])
        return cache[name]

    return connect


@pytest.fixture()
def scratch():
    """A new, empty folder for one test."""
    return tempfile.mkdtemp(prefix="termsight-test-")
