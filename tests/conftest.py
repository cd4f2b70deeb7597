import os
import tempfile

import pytest

from streamledger.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    s = build_session(
        "streamledger-tests",
        master="local[4]",
        shuffle_partitions=4,
        conf={"spark.checkpoint.dir": f"{scratch}/checkpoints", "spark.ui.showConsoleProgress": "false"},
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def medium(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd(data_root):
    path = f"{data_root}/odd"
    if not os.path.isdir(path):
        pytest.skip("no odd-rows table folder")
    return path


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)
