"""Shared fixtures: one local Spark session and the test-data folders.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01``,
``sf0.1`` and ``odd``.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from tablewarden.session import get_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    conf = {"spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "8g",
            "spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="tw-wh-", dir="/tmp")}
    s = get_session("tablewarden-tests", "local[8]", conf)
    if not s.conf.get("spark.checkpoint.dir", None) and not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tw-ck-", dir="/tmp"))
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(data_root(), request.param)


@pytest.fixture
def small_folder():
    return os.path.join(data_root(), "sf0.001")
