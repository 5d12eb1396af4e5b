import os
from pathlib import Path

import pytest

from starloom.session import build_session
from starloom.sources.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.helpers import write_dataset


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "starloom-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Use a time zone with DST transitions, which must not affect any result.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dirs():
    return {
        name: str(Path(os.environ["TEST_DATA_DIR"], name))
        for name in ("sf0.001", "sf0.01", "sf0.1")
    }


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_dataset(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))
