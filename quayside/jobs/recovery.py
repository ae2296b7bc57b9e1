"""Recovery scenarios: ingest real readings with injected failures and checkpoint loss."""

from __future__ import annotations

from dataclasses import replace

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.keys import all_not_null
from quayside.jobs.archive import (
    MARCH,
    read_archive,
    split_into_runs,
    with_single_batch,
    land_rows,
    make_job_paths,
)
from quayside.jobs.readings import (
    KEY,
    VALUE_COLUMNS,
    readings_feed,
    replay_readings,
    with_day,
)
from quayside.sinks.table import Table
from quayside.storage import new_scratch_path
from quayside.streaming.feed import Feed, KeyMemory
from quayside.streaming.ingest import ingest


class PlannedStop(Exception):
    """Raised to simulate a failure in a recovery scenario."""


class _FailOnceInsert:
    """Batch handler that appends one run's batches and fails once, ``before`` or ``after`` a write."""

    def __init__(self, fail_at: str | None) -> None:
        self._stop = fail_at

    def __call__(self, batch: DataFrame, target: Table, batch_id: int) -> None:
        self._reach("before")
        target.append(batch)
        self._reach("after")

    def _reach(self, phase: str) -> None:
        if self._stop == phase:
            self._stop = None
            raise PlannedStop(f"stopped {phase} a write")


def ingest_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail run 2 after its write and run 3 before its write, restarting each time.

    Returns the target table, which matches that of three uninterrupted runs: no rows are lost or
    duplicated. Readings with a null in any key column are filtered out.
    """
    feed = replace(
        with_single_batch(readings_feed(*make_job_paths(spark, "restarted"))),
        prepare=lambda df: with_day(df).filter(all_not_null(KEY)),
        key_memory=KeyMemory.TABLE,
    )
    failure_points = {2: "after", 3: "before"}
    for run_no, batch in split_into_runs(
        read_archive(spark, data_dir, "readings"), "_landed_at"
    ):
        land_rows(batch, feed.source)
        failing_feed = replace(
            feed, handler=_FailOnceInsert(failure_points.get(run_no))
        )
        try:
            ingest(spark, failing_feed, labels={"run_no": run_no}).wait()
        except StreamingQueryException as error:
            if PlannedStop.__name__ not in str(error):
                raise
            ingest(spark, failing_feed, labels={"run_no": run_no}).wait()
    return (
        feed.table(spark).read().select("_seq", *KEY, "measured", "quality", "run_no")
    )


def ingest_after_checkpoint_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate checkpoint loss to show the drawback of ``null_safe=False``.

    The second run reprocesses all files. Nulls never match, so only keys containing a null are
    duplicated. Returns each stored key with its first run number and row count.
    """
    feed = with_single_batch(readings_feed(*make_job_paths(spark, "progress-lost")))
    feed = replace(feed, null_safe=False)
    readings = read_archive(spark, data_dir, "readings")
    for run_no, batch in split_into_runs(readings, "_landed_at", [MARCH]):
        land_rows(batch, feed.source)
        ingest(spark, _reset_checkpoint(spark, feed), labels={"run_no": run_no}).wait()
    grouped_by_key = feed.table(spark).read().groupBy(*KEY)
    return grouped_by_key.agg(
        F.min("run_no").alias("first_run"), F.count("*").alias("n_stored")
    )


def reload_null_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, then reprocess all files with a new checkpoint, deduplicating against the table alone.

    Key comparison is null-safe, so the reload inserts no rows. Returns the table after the reload.
    """
    feed = readings_feed(*make_job_paths(spark, "reloaded"))
    replay_readings(spark, data_dir, feed)
    reload = ingest(spark, _reset_checkpoint(spark, feed), labels={"run_no": 4}).wait()
    return reload.table.read().select("_seq", *KEY, *VALUE_COLUMNS, "run_no")


def _reset_checkpoint(spark: SparkSession, feed: Feed) -> Feed:
    """Return a copy of the feed that has an empty checkpoint and deduplicates against its table."""
    return replace(
        feed, progress=new_scratch_path(spark, "progress"), key_memory=KeyMemory.TABLE
    )
