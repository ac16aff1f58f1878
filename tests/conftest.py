"""Shared fixtures. ``TEST_DATA_DIR`` is the folder containing the sf0.001, sf0.01 and sf0.1 tables."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from fieldtally import build_session
from tests.builders import TableBuilder
from tests.damage import write_corrupted_copy


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    config = {
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "3g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "20",
    }
    session = build_session("local[*]", config)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tables_root() -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tiny_dir(tables_root: str) -> str:
    return os.path.join(tables_root, "sf0.001")


@pytest.fixture(scope="session")
def small_dir(tables_root: str) -> str:
    return os.path.join(tables_root, "sf0.01")


@pytest.fixture(scope="session")
def damaged_dir(small_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    folder = tmp_path_factory.mktemp("damaged")
    write_corrupted_copy(small_dir, folder)
    return str(folder)


@pytest.fixture
def without_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins, so that joins are planned as they are for large tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture(params=["given", "damaged"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Provide the original tables, then a corrupted copy with automatic broadcast joins disabled."""
    if request.param == "given":
        return request.getfixturevalue("small_dir")
    request.getfixturevalue("without_broadcasts")
    return request.getfixturevalue("damaged_dir")


@pytest.fixture
def make(spark: SparkSession) -> TableBuilder:
    return TableBuilder(spark)
