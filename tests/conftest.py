import os
import tempfile

import pytest
from pyspark.sql import SparkSession

TABLES = ("accounts", "deals", "usage_snapshots", "deal_changes", "deletion_requests", "rulebook", "stage_map", "kpi_checkpoints")


def data_dir(name: str) -> str:
    """A data set under the folder named by TEST_DATA_DIR (which holds sf0.001, sf0.01, sf0.1 and odd)."""
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[8]")
        .appName("meterline-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
