import os
from pathlib import Path

import pytest
from docgrid.session import build_session
from tests import awkward
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.default.parallelism": "4",
        # On tables this small, the optimising JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseSerialGC",
        "spark.driver.memory": "6g",
        "spark.log.level": "ERROR",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        # Use a zone with daylight saving time to verify that results are independent of the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    return build_session("local[*]", settings)


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=4,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_data(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.tables(seed=1))


@pytest.fixture
def make_data(tmp_path_factory):
    """Return a factory that writes the given tables to a new input directory. Omitted tables are written empty."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("inputs"), **tables)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "warehouse")
