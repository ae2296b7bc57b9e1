"""Read archived source data and replay it in its original arrival order."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import replace
from datetime import datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.quoting import column
from quayside.functions.times import timestamp_ntz_literal
from quayside.sinks.files import put_files
from quayside.sinks.table import Table
from quayside.storage import subpath, new_scratch_path
from quayside.streaming.feed import Feed
from quayside.streaming.ingest import ingest

JANUARY, FEBRUARY, MARCH, APRIL, MAY = (
    datetime(2024, month, 1) for month in range(1, 6)
)
# A replay has three runs, covering data that arrived before, during and after February.
RUN_CUTOFFS = (FEBRUARY, MARCH)
RUN_TIMES = (FEBRUARY, MARCH, MAY)
_NO_RUN_TIMES = (None, None, None)

LandingWriter = Callable[[DataFrame, str], object]
RunTimes = Sequence[datetime | None]


def read_archive(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(get_archive_path(data_dir, table_name))


def get_archive_path(data_dir: str, table_name: str) -> str:
    return subpath(data_dir, f"{table_name}.parquet")


def make_job_paths(spark: SparkSession, prefix: str) -> tuple[str, str]:
    """Return unique landing and table paths under the cluster's shared directory."""
    root = new_scratch_path(spark, prefix)
    return subpath(root, "landing"), subpath(root, "table")


def make_unique_view_name(prefix: str) -> str:
    """Generate a view name that does not collide with user views or those of other runs."""
    return f"{prefix}_{uuid.uuid4().hex}"


def split_into_runs(
    rows: DataFrame, arrival_col: str, cutoffs: Sequence[datetime] = RUN_CUTOFFS
) -> Iterator[tuple[int, DataFrame]]:
    """Split ``rows`` at the given arrival time cutoffs into runs numbered from 1."""
    arrival_time = column(arrival_col)
    is_before = [
        F.lit(False),
        *(arrival_time < timestamp_ntz_literal(cutoff) for cutoff in cutoffs),
        F.lit(True),
    ]
    for run_no, (before_start, before_end) in enumerate(pairwise(is_before), start=1):
        yield run_no, rows.filter(before_end & ~before_start)


def land_rows(rows: DataFrame, folder: str) -> None:
    rows.write.parquet(folder, mode="append")


def land_files(files: DataFrame, folder: str) -> None:
    """Write each row's ``file_text`` to a separate file named after its ``file_id``."""
    put_files(
        files.selectExpr("file_id || '.csv' AS name", "file_text AS content"), folder
    )


def extract_file_id(path: Column) -> Column:
    """Extract the ``file_id`` from the path of a file written by :func:`land_files`."""
    return F.substring_index(F.substring_index(path, "/", -1), ".", 1).cast("bigint")


def with_single_batch(feed: Feed) -> Feed:
    """Return a copy of ``feed`` with no batch size limit.

    Replayed files all land at once, so they cannot be batched oldest first.
    """
    return replace(feed, max_bytes_per_batch=None)


def replay(
    feed: Feed,
    rows: DataFrame,
    arrival_col: str,
    writer: LandingWriter = land_rows,
    run_times: RunTimes = _NO_RUN_TIMES,
) -> Table:
    """Run :func:`replay_runs` to completion and return the feed's target table."""
    for _ in replay_runs(feed, rows, arrival_col, writer, run_times):
        pass
    return feed.table(rows.sparkSession)


def replay_runs(
    feed: Feed,
    rows: DataFrame,
    arrival_col: str,
    writer: LandingWriter = land_rows,
    run_times: RunTimes = _NO_RUN_TIMES,
) -> Iterator[int]:
    """Land and ingest each batch, yielding the ``run_no`` that labels its rows.

    The next batch is written while the current run is in progress, so ``writer`` must only add
    files.
    """
    batches = dict(split_into_runs(rows, arrival_col))
    writer(batches[1], feed.source)
    for run_no, run_time in zip(batches, run_times, strict=True):
        run = ingest(
            rows.sparkSession,
            with_single_batch(feed),
            clock=run_time,
            labels={"run_no": run_no},
        )
        if run_no + 1 in batches:
            writer(batches[run_no + 1], feed.source)
        run.wait()
        yield run_no
