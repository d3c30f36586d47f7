from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.awkward import write_edge_case_tables
from tests.results import JobResults
from tests.support import create_session, write_source
from weirhouse.operators.ordered import MIN_SLICE_ROWS_SETTING
from weirhouse.session import build_session
from weirhouse.sources.folders import Folder
from weirhouse.sources.tables import SCHEMAS
from weirhouse.streaming.replay import BATCHES_SETTING

# Force small datasets through the large-data code paths, in a time zone with daylight saving time.
STRESS_CONFIG = {
    MIN_SLICE_ROWS_SETTING: "2",
    BATCHES_SETTING: "4",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/Los_Angeles",
}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "8g"}
    session = build_session("tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strained(spark) -> SparkSession:
    return create_session(spark, STRESS_CONFIG)


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path))


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(path)
    return str(path)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("empty")
    for table in SCHEMAS:
        write_source(path, table, [])
    return str(path)


@pytest.fixture(scope="session")
def results(request, spark, sample_dir, awkward_dir, empty_dir) -> Iterator[JobResults]:
    """Provide job results by dataset, precomputing those that the selected tests are parametrized with."""
    datasets = {
        "sample": (sample_dir, {}),
        "awkward": (awkward_dir, STRESS_CONFIG),
        "empty": (empty_dir, {}),
    }
    with JobResults(spark, datasets) as job_results:
        for test in request.session.items:
            parameters = getattr(getattr(test, "callspec", None), "params", {})
            if {"job", "data"} <= parameters.keys():
                job_results.start(parameters["job"], parameters["data"])
        job_results.wait()
        yield job_results
