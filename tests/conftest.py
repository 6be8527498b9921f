import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from lendmart.session import build_session
from lendmart.warehouse import Warehouse
from tests.awkward import make_edge_case_tables
from tests.builders import write_extracts


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    scratch_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "lendmart tests",
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "6g",
            # On small tables, the JVM's optimizing JIT compiler costs more time than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "4",
            "spark.checkpoint.dir": str(scratch_dir / "shared"),
            "spark.sql.warehouse.dir": str(scratch_dir / "catalog"),
            "spark.ui.showConsoleProgress": "false",
            # Use a large UTC offset with DST to verify that results don't depend on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _sample_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the sample tables, {name} among them.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _sample_path("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return _sample_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_extracts(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_extracts(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
