import os
import tempfile

import pytest

from chorus.session import build_session

DATA_DIR = os.environ["TEST_DATA_DIR"]


def table_root(scale: str) -> str:
    """Folder of one scale (``sf0.001``, ``sf0.01``, ``sf0.1``) or of the odd-rows copy (``odd``)."""
    return os.path.join(DATA_DIR, scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app="chorus-tests", **{
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.driver.memory": "4g",
    })
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()
