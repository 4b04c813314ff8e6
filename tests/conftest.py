import os
import tempfile

import pytest

from callsight.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[4]", conf={"spark.sql.shuffle.partitions": "4"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root):
    """Small tables with NULLs, repeated rows and repeated keys, next to the scale folders."""
    return os.path.join(data_root, "odd")


@pytest.fixture()
def scratch(spark):
    """A fresh folder under the session's checkpoint root."""
    from callsight.session import new_run_dir
    return new_run_dir(spark, "test")
