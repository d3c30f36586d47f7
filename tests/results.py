"""Run jobs concurrently, once per dataset, and cache the results for reuse across tests."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor, wait

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tests.support import create_session
from weirhouse.jobs import JOBS

# Query planning dominates runtime on small datasets, so several jobs can run concurrently.
MAX_CONCURRENT_JOBS = 5


class JobResults:
    """Job result cache. ``datasets`` maps each name to its source table directory and Spark config."""

    def __init__(
        self, spark: SparkSession, datasets: Mapping[str, tuple[str, Mapping[str, str]]]
    ):
        self._spark = spark
        self._data_sets = datasets
        self._pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
        self._runs: dict[tuple[str, str], Future] = {}

    def __enter__(self) -> JobResults:
        return self

    def __exit__(self, *_) -> None:
        self._pool.shutdown(cancel_futures=True)

    def folder(self, dataset: str) -> str:
        return self._data_sets[dataset][0]

    def start(self, job_name: str, dataset: str) -> Future:
        if (job_name, dataset) not in self._runs:
            self._runs[job_name, dataset] = self.submit(JOBS[job_name], dataset)
        return self._runs[job_name, dataset]

    def table(self, job_name: str, dataset: str) -> pa.Table:
        return self.start(job_name, dataset).result()

    def rows(self, job_name: str, dataset: str) -> list[dict]:
        return self.table(job_name, dataset).to_pylist()

    def submit(
        self, job: Callable[[SparkSession, str], DataFrame], dataset: str
    ) -> Future:
        data_dir, spark_conf = self._data_sets[dataset]
        return self._pool.submit(
            lambda: job(create_session(self._spark, spark_conf), data_dir).toArrow()
        )

    def wait(self) -> None:
        """Wait for all runs to finish so that tests that monkeypatch the library cannot affect them."""
        wait(self._runs.values())
