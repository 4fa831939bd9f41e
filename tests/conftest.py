import os

import pytest

from carestar.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", app_name="carestar-tests", shuffle_partitions=8)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def small(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="session")
def odd(data_dir):
    path = os.path.join(os.path.dirname(data_dir), "odd")
    if not os.path.isdir(path):
        path = os.path.join(data_dir, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd copy of the tables next to the scale folders")
    return path
