"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from skyledger.runtime import STATE_STORE_PROVIDER, build_session
from skyledger.sources.inputs import InputTables
from skyledger.sources.warehouse import Warehouse
from tests.awkward import write_edge_case_tables

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.log.level": "OFF",
        "spark.sql.shuffle.partitions": "8",
        # A half-hour UTC offset with DST exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        # For small inputs, the on-heap state store opens much faster than the on-disk one.
        STATE_STORE_PROVIDER: "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider",
    }
    return build_session("local[*]", spark_conf)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(sample_dir, tmp_path_factory) -> str:
    """Return a directory containing the sample tables plus edge-case rows."""
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(Path(sample_dir), output_dir)
    return str(output_dir)


@pytest.fixture
def sample(spark, sample_dir) -> InputTables:
    return InputTables(spark, sample_dir)


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.scratch(spark)
