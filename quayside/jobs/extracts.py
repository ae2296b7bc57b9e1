"""Incremental extracts of readings, starting from the last confirmed watermark."""

from __future__ import annotations

from contextlib import suppress
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.times import truncate_to_seconds, timestamp_ntz_literal
from quayside.jobs.archive import APRIL, FEBRUARY, JANUARY, MARCH, MAY, read_archive
from quayside.jobs.backfills import DEFAULT_STEP
from quayside.jobs.recovery import PlannedStop
from quayside.operators.timeline import count_in_ranges
from quayside.plans.catch_up import load_from_watermarks
from quayside.plans.marks import load_window, replay_windows
from quayside.sinks.table import Table
from quayside.storage import new_scratch_path

LOOKBACK = timedelta(days=7)


class _SimulatedRun(NamedTuple):
    clock: datetime
    confirms: bool
    fails: bool


# Covers every combination of confirmation and failure.
_SIMULATED_RUNS = [
    _SimulatedRun(datetime(2024, 1, 20), confirms=True, fails=False),
    _SimulatedRun(FEBRUARY, confirms=False, fails=False),
    _SimulatedRun(datetime(2024, 2, 10), confirms=False, fails=True),
    _SimulatedRun(MARCH + timedelta(seconds=0.9), confirms=True, fails=True),
    _SimulatedRun(MAY, confirms=True, fails=False),
]


def extract_since_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate five incremental extracts sharing a watermark that only confirmed runs advance.

    Returns the rows of every extract with its load window. Confirmed windows have no gaps or
    overlaps, regardless of the outcome of the runs between them.
    """
    readings = read_archive(spark, data_dir, "readings")
    watermark_path = new_scratch_path(spark, "marks")
    extracts = Table(spark, new_scratch_path(spark, "extracts"))
    for run_no, run in enumerate(_SIMULATED_RUNS, start=1):
        with suppress(PlannedStop), load_window(
            spark, watermark_path, clock=run.clock
        ) as window:
            audit_columns = {
                "run_no": F.lit(run_no),
                "last_load": timestamp_ntz_literal(window.last_load),
                "this_load": timestamp_ntz_literal(window.this_load),
            }
            extracts.append(
                window.extract(readings, "_landed_at").withColumns(audit_columns)
            )
            if run.confirms:
                window.confirm()
            if run.fails:
                raise PlannedStop(f"run {run_no} stopped after its extract")
    return extracts.read().select(
        "run_no", "_seq", "_landed_at", "last_load", "this_load"
    )


def extract_with_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract monthly by event time, with a one-week lookback for late-arriving rows.

    Returns every reading with its status: ``in_window``, ``lookback`` or ``missed``.
    """
    readings = read_archive(spark, data_dir, "readings")
    watermark_path = new_scratch_path(spark, "marks")
    table = Table(spark, new_scratch_path(spark, "lookback"))
    n_extracts = F.lit(0)
    for run_no, run_time in enumerate([FEBRUARY, MARCH, APRIL, MAY], start=1):
        with load_window(spark, watermark_path, clock=run_time) as window:
            in_extended_window = window.covers(readings, "obs_time", LOOKBACK)
            should_extract = in_extended_window & (
                F.col("_landed_at") < timestamp_ntz_literal(run_time)
            )
            status = F.when(window.covers(readings, "obs_time"), "in_window").otherwise(
                "lookback"
            )
            audit_columns = {"run_no": F.lit(run_no), "status": status}
            table.insert_new(
                readings.filter(should_extract).withColumns(audit_columns),
                ["_seq"],
                among=in_extended_window,
            )
            window.confirm()
        n_extracts += F.when(should_extract, 1).otherwise(0)

    return (
        readings.select("_seq", n_extracts.alias("n_extracts"))
        .join(table.read().select("_seq", "run_no", "status"), "_seq", "left")
        .fillna({"status": "missed"})
        .select("_seq", "run_no", "n_extracts", "status")
    )


def replay_load_watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the load window of each station's logged runs and count the readings in each.

    Use this to audit the scheduler log for windows that were loaded twice or were empty, as happens
    after a clock is set back.
    """
    runs = read_archive(spark, data_dir, "load_runs")
    windows = replay_windows(
        runs, ["station"], "run_id", "started_at", "confirmed"
    ).select("run_id", "station", "last_load", "this_load", "mark_after")
    # Watermarks are whole seconds, so pre-aggregating by station and second before the shuffle is safe.
    arrivals = read_archive(spark, data_dir, "readings").select(
        "station", truncate_to_seconds(F.col("_landed_at")).alias("second")
    )
    counts = count_in_ranges(
        windows, arrivals, ["station"], "last_load", "this_load", "second"
    )
    return counts.drop("n_times")


def catch_up_in_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each registered station's backlog in chunks up to 1 May after an outage.

    Each station starts from its own watermark, which advances only after its rows are written.
    Returns row and file counts per station and chunk, including empty chunks.
    """
    watermarks = Table(spark, new_scratch_path(spark, "station-marks"))
    watermarks.append(_read_logged_watermarks(spark, data_dir))
    target = Table(spark, new_scratch_path(spark, "caught-up"))
    readings = read_archive(spark, data_dir, "readings")
    chunks = load_from_watermarks(
        readings, "_landed_at", ["_seq"], watermarks, target, MAY, DEFAULT_STEP
    )
    chunk_stats = (
        target.read()
        .groupBy("station", "chunk_index")
        .agg(F.count("*").alias("n_rows"), F.count_distinct("_file").alias("n_files"))
    )
    return chunks.join(chunk_stats, ["station", "chunk_index"], "left").fillna(0)


def _read_logged_watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each registered station's last confirmed watermark, defaulting to 1 January."""
    confirmed_runs = read_archive(spark, data_dir, "load_runs").filter("confirmed")
    latest_runs = confirmed_runs.groupBy("station").agg(
        F.max_by("started_at", "run_id").alias("started_at")
    )
    watermark = F.coalesce(
        truncate_to_seconds(F.col("started_at")), timestamp_ntz_literal(JANUARY)
    ).alias("mark")
    stations = read_archive(spark, data_dir, "stations")
    return stations.join(latest_runs, "station", "left").select("station", watermark)
