"""Shared Spark session and snapshot fixtures."""

import os

import pytest
from pyspark.sql import SparkSession

from staywise.operators.components import REMAINDER_EDGES_CONF
from staywise.operators.skew import HOT_KEY_MIN_ROWS_CONF
from staywise.session import build_session
from tests.messy_data import generate_messy_records
from tests.support import write_snapshot


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
            "spark.driver.memory": "2g",
            # The suite runs many short queries, which are faster without the JVM's optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def strained(spark: SparkSession) -> SparkSession:
    """Return a session that forces hot-key handling, multiple range partitions and shuffle joins on small data.

    Its time zone is far from UTC and observes daylight saving time.
    """
    session = spark.newSession()
    for key, value in {
        HOT_KEY_MIN_ROWS_CONF: "3",
        REMAINDER_EDGES_CONF: "0",
        "spark.sql.shuffle.partitions": "5",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.session.timeZone": "America/St_Johns",
    }.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    """The folder that holds the sample snapshots sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_snapshot(tmp_path_factory.mktemp("messy"), generate_messy_records())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_snapshot(tmp_path_factory.mktemp("empty"), {})
