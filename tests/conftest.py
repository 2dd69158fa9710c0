"""Shared fixtures: one local Spark session and the test-data folders.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01``,
``sf0.1`` and ``odd`` (a small copy with nulls, repeated rows and keys).
"""

from __future__ import annotations

import os
import subprocess

import pytest

from delayscope.session import build_session


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01, sf0.1 and odd")
    return root


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


def fresh_dir() -> str:
    return subprocess.check_output(["mktemp", "-d", "/tmp/run-XXXXXX"], text=True).strip()


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        master="local[4]",
        app_name="delayscope-tests",
        shuffle_partitions=8,
        checkpoint_dir=fresh_dir(),
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture()
def scratch() -> str:
    return fresh_dir()
