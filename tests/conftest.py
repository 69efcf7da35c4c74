import os
from pathlib import Path

import pytest

from swelter.session import build_session
from tests.awkward import write_edge_case_warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a time zone with DST and a half-hour offset, to catch zone-dependent results."""
    session = build_session(
        "swelter-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # The tests run many short queries, so the JVM's optimizing JIT compiler only adds overhead.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def get_sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder of the sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_warehouse() -> str:
    return get_sample_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_warehouse() -> str:
    return get_sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large_warehouse() -> str:
    return get_sample_folder("sf0.1")


@pytest.fixture(scope="session")
def awkward_warehouse(tmp_path_factory) -> str:
    return write_edge_case_warehouse(tmp_path_factory.mktemp("awkward"))
