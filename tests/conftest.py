"""Shared fixtures for the Spark session and test data directories."""

from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from shelfcast.sources.folders import new_work_path
from shelfcast.sources.models import load_model
from tests import made_up
from tests.support import get_sample_dir


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "1000",
        # Use a time zone with daylight saving time to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = (
        SparkSession.builder.master("local[*]").config(map=spark_conf).getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample():
    """Sample tables that are large enough to train on."""
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Small tables of edge-case rows, with a model whose feature slots and IDs are unordered."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), **made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """The same model as ``awkward``, with all other tables empty."""
    return made_up.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def model(spark, awkward):
    return load_model(spark, awkward)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def left_behind(spark):
    """Return a function that lists the name prefixes of work directories the test has created and not cleaned up."""
    work_root = Path(new_work_path(spark, "any").removeprefix("file:")).parent
    existing_dirs = set(work_root.glob("*"))
    return lambda: sorted(
        path.name.rpartition("-")[0]
        for path in set(work_root.glob("*")) - existing_dirs
    )
