import os
import tempfile

import pytest

from riskloom.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session("local[4]", 4, app_name="riskloom-tests",
                            extra={"spark.checkpoint.dir": f"{scratch}/checkpoints"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Folder holding sf0.001, sf0.01 and sf0.1 (required; no default)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def out_dir(tmp_path):
    return str(tmp_path)
