import os
from pathlib import Path

import pytest

from freshet.session import build_session
from freshet.sources.data_folder import DataFolder
from freshet.sources.locations import StoragePath


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("freshet tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def many_blocks(spark):
    """Disable AQE partition coalescing, so that small inputs still exercise logic across partition boundaries."""
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(conf_key, "false")
    yield
    spark.conf.unset(conf_key)


@pytest.fixture
def folder(spark, tmp_path):
    return StoragePath(spark, str(tmp_path))


def _open_data_folder(spark, dataset_name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {dataset_name}", pytrace=False
        )
    return DataFolder(spark, str(Path(os.environ["TEST_DATA_DIR"], dataset_name)))


@pytest.fixture(scope="session")
def tiny(spark):
    return _open_data_folder(spark, "sf0.001")


@pytest.fixture(scope="session")
def small(spark):
    """Return a dataset large enough to check that a trained model performs better than chance."""
    return _open_data_folder(spark, "sf0.01")
