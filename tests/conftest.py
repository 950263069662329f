import os
import tempfile

import pytest

from catalogflow.session import build_session, ensure_checkpoint_dir


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", shuffle_partitions=8)
    ensure_checkpoint_dir(session, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


SCALES = os.environ.get("TEST_SCALES", "odd,sf0.01").split(",")


@pytest.fixture(scope="session", params=SCALES)
def tables(request, data_root):
    return os.path.join(data_root, request.param)
