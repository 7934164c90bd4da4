"""Shared fixtures: one local Spark session and the test-table folders."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from footfall.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("local[4]", 4)
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sf_dir(data_dir) -> str:
    return str(data_dir / "sf0.01")
