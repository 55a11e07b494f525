"""Shared Spark session and fixtures for the landing zone and warehouse."""

import os
from pathlib import Path

import pytest

from tallyhouse import Landing, Warehouse, build_session
from tests.builders import write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "3g",
        # The tests run thousands of jobs that are too short to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -XX:+UseParallelGC -Xmn400m"
        ),
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Results must not depend on the session time zone, so test with one far from UTC.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def uncoalesced(spark):
    """Return a Spark session with AQE partition coalescing disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "12")
    return session


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the sample app's exports at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark, tmp_path, request):
    """Return an empty warehouse. Tests can configure it through indirect parametrization."""
    return Warehouse(
        spark, str(tmp_path / "warehouse"), **getattr(request, "param", {})
    )


@pytest.fixture
def land(spark, tmp_path):
    """``land(input_name=[row, ...])`` adds one file per input to the landing zone and returns its ``Landing``."""

    def land_inputs(**inputs):
        write_inputs(tmp_path / "landing", inputs)
        return Landing(spark, str(tmp_path / "landing"))

    return land_inputs
