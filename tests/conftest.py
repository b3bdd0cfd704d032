import os
import tempfile

import pytest

from firnline.session import build_session


def data_dir(name: str) -> str:
    """A folder of test tables below the root named by TEST_DATA_DIR (sf0.001, sf0.01, odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[8]", 8,
        extra={"spark.checkpoint.dir": tempfile.mkdtemp(prefix="firnline-test-ckpt-"),
               "spark.driver.memory": "8g"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd():
    return data_dir("odd")
