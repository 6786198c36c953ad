import os
import uuid
from functools import partial
from pathlib import Path

import pytest

from medialytics.session import build_session
from tests import odd_tables
from tests.streams import deliver
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    """Return a session whose time zone has a half-hour offset and DST, to expose time zone dependent results."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.driver.memory": "6g",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def datasets(spark, tmp_path_factory) -> dict[str, str]:
    """Return the raw table folders of the sample, edge-case and empty datasets, keyed by name."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=2,
        )
    data_dir = Path(os.environ["TEST_DATA_DIR"])
    return {
        **{name: str(data_dir / name) for name in ("sf0.001", "sf0.01", "sf0.1")},
        "odd": write_tables(tmp_path_factory.mktemp("odd"), **odd_tables.build()),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture
def out(tmp_path) -> str:
    """Return a job output path containing characters that require URI escaping."""
    return str(tmp_path / "job out+é,1")


@pytest.fixture
def feed(spark, out):
    """Return a function that delivers input rows to the streaming job in ``out``."""
    return partial(deliver, spark, out)
