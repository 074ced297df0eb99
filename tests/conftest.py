"""Shared fixtures, including a session-scoped SparkSession and a per-test warehouse."""

import os
from contextlib import ExitStack

import pytest

from longshore import ParquetWarehouse
from longshore.files import CHECKPOINT_DIR_CONF_KEY
from longshore.session import build_session

# Tests are too short to benefit from the JVM's optimising JIT compiler.
SHORT_LIVED_JVM = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a SparkSession with one task retry, to mimic a cluster, and a time zone with DST."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*,2]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={base_dir} {SHORT_LIVED_JVM}",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(base_dir / "catalog"),
            CHECKPOINT_DIR_CONF_KEY: str(base_dir / "work"),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def larger_data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def warehouse(spark, tmp_path):
    return ParquetWarehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def setting(spark):
    """Provide a function that overrides Spark config values for the duration of one test."""
    with ExitStack() as cleanup:

        def set_conf(name, value):
            if (previous_value := spark.conf.get(name)) is None:
                cleanup.callback(spark.conf.unset, name)
            else:
                cleanup.callback(spark.conf.set, name, previous_value)
            spark.conf.set(name, value)

        yield set_conf
