from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from oddsmill import Warehouse, build_session
from tests import messy
from tests.support import TableData, write_input_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.default.parallelism": "2",
        "spark.driver.memory": "6g",
        # The suite runs thousands of tiny jobs that don't benefit from the JVM's optimising JIT.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
        ),
        "spark.log.level": "ERROR",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        # Use a large, half-hour UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Marquesas",
    }
    session = build_session("local[*]", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample folder sf0.01", False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def messy_data() -> TableData:
    return messy.generate_input_tables(seed=1)


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory: pytest.TempPathFactory, messy_data: TableData) -> str:
    return write_input_tables(tmp_path_factory.mktemp("messy"), messy_data)


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
