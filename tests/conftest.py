"""Shared fixtures: a local Spark session and the stored test tables.

``TEST_DATA_DIR`` names the folder holding the ``sf0.001``, ``sf0.01`` and
``sf0.1`` data sets; it has no default.
"""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

from cargolens.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="cargolens-tests-")
    session = build_session("cargolens-tests", master="local[*]", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": work,
        "spark.driver.memory": "4g",
    })
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(work)
    yield session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def large_dir() -> str:
    return f"{data_root()}/sf0.1"


@pytest.fixture(scope="session")
def odd_dir() -> str:
    """A small copy of the tables with nulls, repeated rows and repeated keys."""
    path = Path(data_root()).parent / "odd" if not (Path(data_root()) / "odd").exists() else Path(data_root()) / "odd"
    if not path.exists():
        pytest.skip("no odd-rows data set next to the test data")
    return str(path)
