import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from closebook.sources.warehouse import Warehouse
from tests.awkward_market import make_edge_case_tables
from tests.support import TIGHT_LIMITS, settings, write_folder

_FAST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


def data_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        # Allow two attempts per task so that tests can inject a failure and trigger a retry.
        SparkSession.builder.master("local[*, 2]")
        .appName("closebook tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.driver.memory", "4g")
        # Tests run thousands of tiny queries, for which JIT optimization costs more than it saves.
        .config("spark.driver.extraJavaOptions", _FAST_JVM_OPTIONS)
        # Use a zone far from UTC and with daylight saving time to expose time zone dependencies.
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return data_folder("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_folder(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def tight_limits(spark):
    with settings(spark, TIGHT_LIMITS):
        yield
