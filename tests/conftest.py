import os
from pathlib import Path

import pytest

from shelfcast.session import create_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Use a session time zone far from UTC, with daylight saving, to catch time-zone-dependent logic.
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.driver.memory": "8g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = create_session("local[*]", options)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def small(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture
def data(tmp_path):
    """Create an empty data directory."""
    data_dir = tmp_path / "data"
    data_dir.mkdir()
    return data_dir


@pytest.fixture
def out(tmp_path):
    """Return the path of an output directory that does not exist yet."""
    return tmp_path / "out"
