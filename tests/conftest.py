import os
import tempfile

import pytest

from shoprank.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("shoprank-tests", master="local[4]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    session.conf.set("spark.shoprank.outputDir", tempfile.mkdtemp(prefix="shoprank-test-out-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")
