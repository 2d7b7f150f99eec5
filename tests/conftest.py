import os
import tempfile

import pytest

from tillstar.session import build_session


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="tillstar-test-ckpt-")
    session = build_session(
        "local[4]",
        "tillstar-tests",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "4",
            "spark.checkpoint.dir": ckpt,
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(ckpt)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    root = os.environ["TEST_DATA_DIR"]
    return root


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="tillstar-test-")
