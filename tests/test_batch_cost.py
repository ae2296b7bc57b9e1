"""Verify that batch cost scales with batch size rather than table history."""

import pytest
from pyspark.sql import functions as F

from quayside import Table, deduplicate
from quayside.jobs.readings import DAY_KEY_COLUMNS, readings_feed, with_day
from quayside.operators import bloom
from quayside.operators.joins import screen
from quayside.settings import BROADCAST_KEYS, SMALL_TABLE_BYTES
from quayside.streaming.batches import KeyLedger
from tests.compare import get_scanned_files, count_shuffled_rows


def create_readings_df(spark, first_day, n_days):
    interval_sql = f"make_dt_interval(int({first_day} + id div 100))"
    obs_time_sql = f"TIMESTAMP_NTZ '2023-01-01 12:00:00' + {interval_sql} AS obs_time"
    df = spark.range(100 * n_days).selectExpr(
        obs_time_sql, "id % 100 AS sensor_id", "'A' AS station"
    )
    return with_day(df)


@pytest.mark.parametrize("in_ledger", [False, True])
@pytest.mark.parametrize("broadcast_keys", [1, 1_000_000])
def test_batch_scan_and_shuffle_do_not_grow_with_table_history(
    spark, tmp_path, broadcast_keys, in_ledger
):
    session = spark.newSession()
    session.conf.set(SMALL_TABLE_BYTES.key, 0)
    session.conf.set(BROADCAST_KEYS.key, broadcast_keys)
    shuffled_row_counts = []
    for n_days in (3, 30):
        feed = readings_feed("unused", str(tmp_path / str(n_days)))
        table = (
            KeyLedger(session, feed, DAY_KEY_COLUMNS).table
            if in_ledger
            else feed.table(session)
        )
        table.append(create_readings_df(session, 0, n_days))
        # Corrupt the files between the first and last day so the job fails unless they are pruned.
        for file in sorted((tmp_path / str(n_days)).rglob("*.parquet"))[1:-1]:
            file.write_text("made unreadable for the test")
        latest_day_df = create_readings_df(session, n_days - 1, 1).withColumn(
            "sensor_id", F.col("sensor_id") + 10
        )
        batch_df = latest_day_df.union(
            create_readings_df(session, 0, 1).filter("sensor_id = 0")
        )
        deduplicated_df = deduplicate(batch_df, DAY_KEY_COLUMNS, seen=table.read())
        shuffled_row_counts.append(count_shuffled_rows(deduplicated_df))
        assert deduplicated_df.count() == 10
    assert shuffled_row_counts[1] <= 1.1 * shuffled_row_counts[0] < 500


@pytest.mark.parametrize("n_keys", [1_000_000, 5_000_000])
def test_broadcast_bloom_filter_size_is_bounded_for_large_batches(
    spark, monkeypatch, n_keys
):
    filter_sizes, original_build = [], bloom.build

    def build_spy(rows, hashed, n_blocks):
        filter_sizes.append(64 * n_blocks)
        return original_build(rows, hashed, n_blocks)

    monkeypatch.setattr(bloom, "build", build_spy)
    candidates_df, unmatched_df = screen(
        spark.range(-500, 700), spark.range(n_keys), ["id"]
    )
    assert sum(filter_sizes) < 5_000_000
    assert (candidates_df.count(), unmatched_df.count()) == (700, 500)


def test_upsert_too_large_for_bloom_filter_writes_one_file_per_partition(spark, target):
    session = spark.newSession()
    session.conf.set(SMALL_TABLE_BYTES.key, 0)
    session.conf.set(BROADCAST_KEYS.key, 0)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    table = Table(session, target, ["part"])
    initial_df = session.range(300).selectExpr(
        "id", "int(id % 3) AS part", "0 AS version"
    )
    table.append(initial_df)
    updates_df = initial_df.filter("id % 10 = 0 OR id = 299").withColumn(
        "version", F.lit(1)
    )
    table.replace(updates_df.select("id", "part"), updates_df)
    assert tuple(table.read().selectExpr("count(*)", "sum(version)").first()) == (
        300,
        31,
    )
    assert len(get_scanned_files(table.read())) == 3
