"""Tests for time range chunking, watermarks, backfills and incremental loads."""

from datetime import datetime, timedelta, timezone
from itertools import pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from quayside import Backfill, Period, Table, split_ranges
from quayside.functions.times import EPOCH, timestamp_ntz_literal
from quayside.plans.catch_up import load_from_watermarks
from quayside.plans.sizing import compute_balanced_boundaries, bisect_large_chunks
from tests.compare import assert_rows_equal, get_scanned_files, collect_rows

START = datetime(2010, 1, 1)
DAY = timedelta(days=1)
MICROSECOND = timedelta(microseconds=1)


def create_time_series_df(spark, n_rows, step, start=START):
    return spark.range(n_rows).withColumn(
        "t", timestamp_ntz_literal(start) + F.lit(step) * F.col("id")
    )


@pytest.mark.parametrize(
    ("end", "step_days", "n_chunks", "last_start"),
    [
        (datetime(2011, 1, 1), 30, 13, datetime(2010, 12, 27)),
        (datetime(2010, 1, 20), 5, 4, datetime(2010, 1, 16)),
        (datetime(2010, 1, 21), 5, 4, datetime(2010, 1, 16)),
        (datetime(2010, 1, 20), 365, 1, START),
    ],
)
def test_dataframe_chunks_match_period_iteration(
    spark, end, step_days, n_chunks, last_start
):
    period = Period(START, end, step_days * DAY)
    assert len(period) == n_chunks and list(period)[-1] == (last_start, end)
    expected = [(index, *bounds) for index, bounds in enumerate(period)]
    assert_rows_equal(period.chunks(spark), expected)
    chunks_df = split_ranges(
        spark.range(1),
        timestamp_ntz_literal(START),
        timestamp_ntz_literal(end),
        period.step,
    )
    assert_rows_equal(chunks_df.drop("id"), expected)


def test_timezone_aware_period_is_normalized_to_utc():
    start = START.replace(hour=2, tzinfo=timezone(timedelta(hours=2)))
    assert list(Period(start, start + DAY, DAY)) == [(START, START + DAY)]


@given(st.integers(1, 10**4), st.integers(1, 10**4))
def test_chunks_cover_period_without_gaps_or_overlaps(length, step):
    period = Period(START, START + length * MICROSECOND, step * MICROSECOND)
    chunks = list(period)
    assert (chunks[0][0], chunks[-1][1]) == (period.start, period.end)
    assert all(
        prev[1] == curr[0] == prev[0] + period.step for prev, curr in pairwise(chunks)
    )
    assert timedelta(0) < chunks[-1][1] - chunks[-1][0] <= period.step


@pytest.mark.parametrize(
    ("end", "step"), [(START, DAY), (START - DAY, DAY), (START + DAY, 0 * DAY)]
)
def test_rejects_empty_period_or_zero_step(spark, end, step):
    with pytest.raises(ValueError, match="is not a"):
        Period(START, end, step)
    with pytest.raises(PySparkException, match="invalid range"):
        split_ranges(
            spark.range(1),
            timestamp_ntz_literal(START),
            timestamp_ntz_literal(end),
            step,
        ).collect()


def test_split_ranges_distributes_large_range_across_partitions(spark):
    end = START + timedelta(seconds=1)
    chunks_df = split_ranges(
        spark.range(1),
        timestamp_ntz_literal(START),
        timestamp_ntz_literal(end),
        MICROSECOND,
    )
    stats_df = chunks_df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.sum("chunk_index")
    )
    _, sizes, sums = zip(*collect_rows(stats_df))
    assert (sum(sizes), sum(sums)) == (10**6, sum(range(10**6)))
    assert max(sizes) < 10**6 / 5


def test_backfill_resumes_after_failure_and_reloads_selected_chunks(spark, target):
    df = create_time_series_df(spark, 7, DAY)
    period = Period(START, START + 6 * DAY, 2 * DAY)
    failing_expr = F.when(F.col("id") == 3, F.raise_error("power cut")).otherwise(1)
    with pytest.raises(PySparkException, match="power cut"):
        Backfill(spark, target, period, "t").resume(
            df.withColumn("by", failing_expr), 1
        )

    backfill = Backfill(spark, target, period, "t")
    assert backfill.finished() == {0}
    backfill.resume(df.withColumn("by", F.lit(2)))
    backfill.resume(df.withColumn("by", F.lit(3)))
    assert_rows_equal(backfill.table.read().select("by"), [(1,)] * 2 + [(2,)] * 4)

    backfill.load(df.filter("id < 4").withColumn("by", F.lit(4)), [0, 2])
    assert_rows_equal(
        backfill.table.read().select("id", "by"), [(0, 4), (1, 4), (2, 2), (3, 2)]
    )
    with pytest.raises(ValueError, match="another plan"):
        Backfill(spark, target, Period(START, START + 6 * DAY, DAY), "t").resume(df)


def test_refresh_reloads_only_changed_and_emptied_chunks(spark, target):
    df = create_time_series_df(spark, 8, DAY).withColumn(
        "nested", F.expr("map('a', array(NULL, 1))")
    )
    backfill = Backfill(spark, target, Period(START, START + 8 * DAY, 2 * DAY), "t")
    backfill.refresh(df)
    original_files = get_scanned_files(backfill.table.read())

    corrected_expr = F.expr("if(id = 2, map('a', array(1, NULL)), nested)")
    df = (
        df.filter("id < 6")
        .withColumn("nested", corrected_expr)
        .union(df.filter("id = 4"))
    )
    report_df = backfill.refresh(df)
    assert_rows_equal(
        report_df, [(0, 2, 2, False), (1, 2, 2, True), (2, 3, 2, True), (3, 0, 2, True)]
    )
    assert_rows_equal(backfill.table.read().drop("chunk_index"), collect_rows(df))
    unchanged_files = original_files & get_scanned_files(backfill.table.read())
    assert unchanged_files == {
        file for file in original_files if "chunk_index=0" in file
    }


def test_incremental_load_is_safe_to_retry_before_watermarks_advance(
    spark, target, monkeypatch
):
    df = create_time_series_df(spark, 8, DAY).withColumn("job", F.col("id") % 2)
    watermark_table = Table(spark, f"{target} marks")
    target_table = Table(spark, target)
    watermark_table.append(
        df.filter("id IN (0, 3)").select("job", F.col("t").alias("mark"))
    )

    def run_load():
        return load_from_watermarks(
            df, "t", ["id"], watermark_table, target_table, START + 6 * DAY, 2 * DAY
        )

    with monkeypatch.context() as patch:
        patch.setattr(watermark_table, "append", lambda _: None)
        run_load()
    assert (run_load().count(), run_load().count()) == (5, 0)
    assert_rows_equal(
        target_table.read().select("id", "chunk_index"),
        [(0, 0), (2, 1), (4, 2), (3, 0), (5, 1)],
    )


def test_bisecting_odd_length_chunks_preserves_coverage_and_row_counts(spark):
    period = Period(START, START + 997 * MICROSECOND, 301 * MICROSECOND)
    df = create_time_series_df(spark, 1000, MICROSECOND)
    chunks = sorted(
        collect_rows(bisect_large_chunks(df, "t", period, 100, 3 * MICROSECOND))
    )
    assert (chunks[0][0], chunks[-1][1]) == (period.start, period.end)
    assert all(prev[1] == curr[0] for prev, curr in pairwise(chunks))
    assert all(
        n_rows == (end - start) // MICROSECOND <= 10 for start, end, _, n_rows in chunks
    )


def test_bisecting_preserves_chunks_for_empty_input(spark):
    period = Period(START, START + 3 * DAY, 2 * DAY)
    chunks_df = bisect_large_chunks(
        create_time_series_df(spark, 0, DAY), "t", period, 100, MICROSECOND
    )
    assert_rows_equal(chunks_df, [(*bounds, 0, 0) for bounds in period])


def test_boundaries_stay_within_tolerance_beyond_sketch_capacity(spark):
    boundaries = collect_rows(
        compute_balanced_boundaries(
            create_time_series_df(spark, 10**6, MICROSECOND), "t", 4
        )
    )
    fractions = [(time - START) / timedelta(seconds=1) for _, time, _ in boundaries]
    assert fractions == pytest.approx([0.25, 0.5, 0.75], abs=0.002)
    assert_rows_equal(
        compute_balanced_boundaries(create_time_series_df(spark, 0, DAY), "t", 4), []
    )


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_chunk_assignment_is_independent_of_session_timezone(spark, target, zone):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", zone)
    timestamp_sql = (
        "TIMESTAMP '2024-03-09 00:00:00Z' + make_interval(0, 0, 0, 0, int(id)) AS at"
    )
    period = Period(datetime(2024, 3, 9), datetime(2024, 3, 11), timedelta(days=1))
    backfill = Backfill(session, target, period, "at")
    backfill.resume(session.range(-9, 60).selectExpr("id", timestamp_sql))
    assert_rows_equal(
        backfill.table.read().drop("at"), [(hour, hour // 24) for hour in range(48)]
    )
