import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(__file__))

from payflow.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", app_name="payflow-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="payflow-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="payflow-test-")
