"""Fixtures that run jobs on sample data, and on edge-case and empty data with large-scale plans."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.jobs.awkward_archive import write_edge_case_archive

Job = Callable[[SparkSession, str], DataFrame]


@dataclass(frozen=True)
class Archive:
    spark: SparkSession
    folder: str

    def run(self, job: Job) -> pa.Table:
        return job(self.spark, self.folder).toArrow()

    def rows(self, table_name: str) -> list[dict]:
        return pq.read_table(f"{self.folder}/{table_name}.parquet").to_pylist()


@pytest.fixture(scope="session")
def archives(spark, large_spark, data_root, tmp_path_factory) -> dict[str, Archive]:
    sample_dir = data_root / "sf0.001"
    edge_case_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_archive(edge_case_dir, template=sample_dir)
    empty_dir = tmp_path_factory.mktemp("empty")
    for table_path in sample_dir.iterdir():
        pq.write_table(
            pq.read_schema(table_path).empty_table(), empty_dir / table_path.name
        )
    return {
        "ordinary": Archive(spark, str(sample_dir)),
        "awkward": Archive(large_spark, str(edge_case_dir)),
        "empty": Archive(large_spark, str(empty_dir)),
    }


@pytest.fixture(params=["ordinary", "awkward"])
def archive(request, archives) -> Archive:
    return archives[request.param]


@pytest.fixture(scope="module")
def running_jobs(request, archives) -> Iterator[dict[str, Future]]:
    """Run the jobs for a module's selected tests concurrently, since small jobs are mostly idle."""
    with ThreadPoolExecutor(6) as pool:
        futures = {}
        for item in request.session.items:
            if item.module is request.module and "result" in item.fixturenames:
                params = item.callspec.params
                futures[item.nodeid] = pool.submit(
                    archives[params["archive"]].run, params["job"]
                )
        yield futures
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(request, job, archive, running_jobs) -> pa.Table:
    """Return the output of running the test's ``job`` on its ``archive``."""
    return running_jobs[request.node.nodeid].result()
