import os
import tempfile

import pytest

from touchline.session import build_session


def _data_dir() -> str:
    # The folder holding sf0.001, sf0.01, sf0.1 and odd comes from the
    # environment; there is no default on purpose.
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir() -> str:
    return _data_dir()


@pytest.fixture(scope="session")
def sf001(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_dir) -> str:
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="touchline-test-")


@pytest.fixture(scope="session")
def spark(scratch):
    extra = {
        "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
        "spark.driver.memory": "8g",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
    }
    session = build_session(master="local[*]", app_name="touchline-tests",
                            shuffle_partitions=8, extra=extra)
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
