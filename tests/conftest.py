import os
import tempfile

import pytest

from termcoder.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="termcoder-tests", shuffle_partitions=8,
                            extra_conf={"spark.checkpoint.dir": tempfile.mkdtemp(prefix="tc-ckpt-")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture()
def tmp_dir():
    return tempfile.mkdtemp(prefix="tc-test-")
