from __future__ import annotations

import os
import uuid
from pathlib import Path

import pytest

from castmart.operators.frames import create_report_df
from castmart.runtime.folders import Folder
from castmart.runtime.session import get_session
from castmart.sources.warehouse import Warehouse
from tests import awkward
from tests.support import INPUT_TABLES, large_data_paths, write_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Use only the C1 JIT compiler: the tests run thousands of jobs too short to benefit from C2.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Results must not depend on the session time zone, so test with a large UTC offset.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    # Set maxFailures to 2 so that failed tasks are retried, as on a cluster.
    session = get_session("local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    for table in INPUT_TABLES:
        write_rows(
            data_dir / f"{table.name}.parquet",
            table.schema,
            getattr(awkward, table.name)(),
        )
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for table in INPUT_TABLES:
        write_rows(data_dir / f"{table.name}.parquet", table.schema, [])
    return str(data_dir)


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a DataFrame from a schema and rows."""
    return lambda schema, rows: create_report_df(spark, rows, schema)


@pytest.fixture
def as_if_large():
    with large_data_paths():
        yield


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path / "job"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"), f"t{uuid.uuid4().hex[:8]}_")
