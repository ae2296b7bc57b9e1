"""Backfill jobs for readings: chunk planning, request validation and execution."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.times import timestamp_ntz_literal, ceil_div
from quayside.jobs.archive import JANUARY, MAY, read_archive
from quayside.operators.joins import semi_join
from quayside.operators.timeline import as_of_join, count_in_ranges
from quayside.plans.backfill import Backfill
from quayside.plans.chunks import (
    Period,
    count_chunks,
    invalid_range_reason,
    split_ranges,
)
from quayside.plans.periods import merge_ranges, find_date_gaps
from quayside.plans.sizing import compute_balanced_boundaries, bisect_large_chunks
from quayside.sinks.table import Table
from quayside.storage import materialize, new_scratch_path

# Sensor clocks restart from this time after a reset, so it is the earliest possible reading time.
CLOCK_RESET = datetime(2023, 1, 1)
DEFAULT_STEP = timedelta(days=5)
LONG_STEP = timedelta(days=30)
FIRST_ATTEMPT_TIME = datetime(2024, 3, 10)


def backfill_in_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill readings in five-day chunks and return statistics per chunk, including empty ones.

    Each chunk is a partition that can be overwritten independently. Readings whose timestamp is
    null or outside the period are skipped.
    """
    period = Period(CLOCK_RESET, MAY, DEFAULT_STEP)
    backfill = Backfill(spark, new_scratch_path(spark, "backfill"), period, "obs_time")
    backfill.resume(read_archive(spark, data_dir, "readings"))
    chunk_stats = (
        backfill.table.read()
        .groupBy("chunk_index")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("sensor_id").alias("n_sensors"),
            F.min("obs_time").alias("first_obs"),
            F.max("obs_time").alias("last_obs"),
        )
    )
    return period.chunks(spark).join(chunk_stats, "chunk_index", "left").fillna(0)


def backfill_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate backfill recovery over three attempts, tagging rows with their attempt number.

    The first, on 10 March, completes two chunks and writes a third without marking it complete. The
    second resumes from there. The third explicitly reloads the first chunk.
    """
    period = Period(JANUARY, MAY, LONG_STEP)
    backfill = Backfill(spark, new_scratch_path(spark, "resumed"), period, "obs_time")
    readings = read_archive(spark, data_dir, "readings")
    attempt_1, attempt_2, attempt_3 = (
        readings.withColumn("attempt", F.lit(n)) for n in (1, 2, 3)
    )
    attempt_1 = attempt_1.filter(
        F.col("_landed_at") < timestamp_ntz_literal(FIRST_ATTEMPT_TIME)
    )

    backfill.load(attempt_1, [0, 1])
    backfill.write(attempt_1, [2])
    backfill.resume(attempt_2)
    backfill.load(attempt_3, [0])
    return backfill.table.read().select(
        "_seq", "obs_time", "measured", "chunk_index", "attempt"
    )


def repair_stale_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill readings that landed before 10 March, then reload only the stale chunks.

    Chunks are compared by row count and checksum to avoid rewriting unchanged ones.
    Returns each chunk's row count before and after, and whether it was reloaded.
    """
    period = Period(JANUARY, MAY, DEFAULT_STEP)
    backfill = Backfill(spark, new_scratch_path(spark, "repaired"), period, "obs_time")
    readings = read_archive(spark, data_dir, "readings")
    backfill.resume(
        readings.filter(F.col("_landed_at") < timestamp_ntz_literal(FIRST_ATTEMPT_TIME))
    )
    comparison = backfill.refresh(readings)
    row_counts = backfill.table.read().groupBy("chunk_index").count()
    return comparison.join(row_counts, "chunk_index").selectExpr(
        "chunk_index", "n_stored AS n_before", "count AS n_after", "differs AS reloaded"
    )


def split_time_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split backfill requests into chunks; an invalid request yields one row with the reason.

    Requests are entered manually, so an invalid one must not block the others. A request's chunks
    cover its period without gaps or overlaps, and the last is truncated to the period's end.
    """
    requests = read_archive(spark, data_dir, "backfill_requests")
    invalid_reason = invalid_range_reason(*_requested_range()).alias("problem")
    chunks = split_ranges(requests, *_requested_range(), keep_invalid=True)
    return chunks.select(
        "request_id", "chunk_index", "chunk_start", "chunk_end", invalid_reason
    )


def backfill_request_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings that each chunk of each valid request would load.

    Use this to estimate a request's cost and find empty chunks before running it.
    """
    columns = ["request_id", "sensor_id", "chunk_index", "chunk_start", "chunk_end"]
    chunks = split_ranges(
        _read_valid_requests(spark, data_dir), *_requested_range()
    ).select(*columns)
    readings = read_archive(spark, data_dir, "readings")
    counts = count_in_ranges(
        chunks, readings, ["sensor_id"], "chunk_start", "chunk_end", "obs_time"
    )
    return counts.drop("sensor_id")


def merge_backfill_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each sensor's overlapping requests into periods to avoid duplicate loads.

    Adjacent requests are also merged. Each period uses the smallest step among its requests.
    """
    periods = merge_ranges(
        _read_valid_requests(spark, data_dir).filter("sensor_id IS NOT NULL"),
        ["sensor_id"],
        "start_at",
        "end_at",
        F.count("*").alias("n_requests"),
        F.min("step_minutes").alias("step_minutes"),
    )
    n_chunks = count_chunks(
        F.col("period_start"), F.col("period_end"), _requested_step()
    )
    return periods.withColumn("n_chunks", n_chunks)


def load_requested_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each requested reading once, even if several backfill requests cover it.

    Returns each loaded reading with the merged period that contains it.
    """
    periods = merge_backfill_requests(spark, data_dir)
    periods = materialize(
        periods.select("sensor_id", "period_start", "period_end"), "periods"
    )
    readings = semi_join(
        read_archive(spark, data_dir, "readings"), periods, ["sensor_id"]
    )
    requested_readings = (
        as_of_join(
            readings, periods, ["sensor_id"], "obs_time", ["period_start"], "period"
        )
        .filter("obs_time < period.period_end")
        .select(*readings.columns, "period.*")
    )
    table = Table(spark, new_scratch_path(spark, "requested"))
    table.append(requested_readings)
    return table.read().select(
        "_seq", "sensor_id", "obs_time", "period_start", "period_end"
    )


def find_gaps_to_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each sensor's days without data, ignoring readings with implausible timestamps.

    Returns each gap between two days with data as a period that can be backfilled.
    """
    is_plausible = F.col("obs_time").between(
        timestamp_ntz_literal(JANUARY), F.col("_landed_at")
    )
    readings = read_archive(spark, data_dir, "readings").filter(is_plausible)
    gaps = find_date_gaps(
        readings.filter("sensor_id IS NOT NULL"), ["sensor_id"], "obs_time"
    )
    return gaps.withColumn(
        "n_chunks", ceil_div(F.col("n_days"), DEFAULT_STEP.days).cast("int")
    )


def split_chunks_until_small(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan backfill chunks that each hold at most 1% of the readings or span at most an hour.

    Only oversized chunks are recursively bisected, so low-volume months remain single chunks.
    """
    period = Period(CLOCK_RESET, MAY, LONG_STEP)
    readings = read_archive(spark, data_dir, "readings")
    return bisect_large_chunks(readings, "obs_time", period, 100, timedelta(hours=1))


def balanced_chunk_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamps that split the readings into 32 chunks with nearly equal row counts.

    Fixed-duration chunks would cause data skew in a backfill or parallel read.
    """
    return compute_balanced_boundaries(
        read_archive(spark, data_dir, "readings"), "obs_time", 32
    )


def _requested_step() -> Column:
    return F.make_dt_interval(mins="step_minutes")


def _requested_range() -> tuple[Column, Column, Column]:
    return F.col("start_at"), F.col("end_at"), _requested_step()


def _read_valid_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = read_archive(spark, data_dir, "backfill_requests")
    return requests.filter(invalid_range_reason(*_requested_range()).isNull())
