import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(scale: str) -> str:
    return os.path.join(data_dir(), scale)


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[8]")
        .appName("medstrata-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not (session.sparkContext.getCheckpointDir() or session.conf.get("spark.checkpoint.dir", None)):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="medstrata-tests-"))
    yield session


@pytest.fixture
def warehouse(spark):
    from tests.warehouses import fresh_warehouse

    return fresh_warehouse(spark)
