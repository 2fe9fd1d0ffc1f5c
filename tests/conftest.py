import os
import tempfile

import pytest

from inkprint.session import build_session


def data_dir() -> str:
    """The folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        master="local[4]", shuffle_partitions=4,
        extra={"spark.checkpoint.dir": tempfile.mkdtemp(prefix="inkprint-test-")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables_root():
    return data_dir()


@pytest.fixture(scope="session")
def scratch():
    return tempfile.mkdtemp(prefix="inkprint-scratch-")
