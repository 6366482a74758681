import os
from concurrent.futures import ThreadPoolExecutor
from functools import cache

import pytest
from pyspark.sql import SparkSession

from caretime.session import configure
from caretime.sources.warehouse import Warehouse
from tests.awkward_tables import generate_edge_case_tables
from tests.brute_force.jobs import ReferenceJobs
from tests.helpers import collect_rows, write_sources


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession with a large UTC offset to expose session time zone dependencies."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "3")
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    configure(session)
    return session


class Sources(dict):
    """Resolve sample dataset paths lazily, so tests on synthetic tables can run without them."""

    def __missing__(self, name):
        scale_factor = {"sample": "sf0.001", "larger": "sf0.01", "largest": "sf0.1"}[
            name
        ]
        return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def sources(tmp_path_factory):
    """Return source directories for the three samples, small edge-case tables and empty tables."""
    return Sources(
        awkward=write_sources(
            tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
        ),
        empty=write_sources(tmp_path_factory.mktemp("empty"), {}),
    )


@pytest.fixture(scope="session")
def brute_force(sources):
    return cache(lambda dataset: ReferenceJobs(sources[dataset]))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="module")
def job_results(request, spark, sources):
    """Return a function that gets the schema and rows of a ``job`` run on a ``dataset``.

    All of a module's cases are submitted up front and run concurrently.
    """
    cases = [
        (item.callspec.params["job"], item.callspec.params["dataset"])
        for item in request.session.items
        if item.module is request.module and "job_results" in item.fixturenames
    ]

    def run_job(job, dataset):
        result_df = job(spark, sources[dataset])
        return ", ".join(map(" ".join, result_df.dtypes)), collect_rows(result_df)

    with ThreadPoolExecutor(4) as pool:
        futures = {case: pool.submit(run_job, *case) for case in dict.fromkeys(cases)}
        yield lambda job, dataset: futures[job, dataset].result()
        pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def job_rows(job_results):
    return lambda job, dataset: job_results(job, dataset)[1]
