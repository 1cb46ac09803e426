import os
from pathlib import Path

import pytest

from ledgerloom.session import build_session
from ledgerloom.sources.warehouse import Warehouse
from tests.support import force_small_slices


@pytest.fixture(scope="session")
def spark():
    overrides = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    session = build_session("ledgerloom-tests", "local[*]", overrides)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def small_slices(spark):
    with force_small_slices(spark):
        yield


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "ware house"))
