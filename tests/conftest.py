"""Shared fixtures: one local Spark session and the test data folders.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01`` and
``sf0.1`` (and, when present, ``odd``: a small copy with nulls, repeated rows
and repeated keys).
"""

from __future__ import annotations

import os
import tempfile

import pytest

from rateweave.session import build_session


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="rateweave-tests-")
    session = build_session("local[4]", "rateweave-tests", shuffle_partitions=4, checkpoint_dir=work)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


def data_dirs(root: str) -> list[str]:
    found = [os.path.join(root, d) for d in ("sf0.01", "odd") if os.path.isdir(os.path.join(root, d))]
    return found
