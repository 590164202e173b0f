import os
import tempfile

import pytest

from delayflow.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    checkpoint = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session("local[4]", app_name="delayflow-tests", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": checkpoint})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
