"""Test the main jobs on small synthetic inputs with hand-written expected results."""

from datetime import date, datetime, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quayside.jobs import (
    alarms,
    backfills,
    catalog,
    extracts,
    meters,
    orders,
    reading_handlers,
    reading_reports,
    readings,
)
from tests.compare import assert_rows_equal

JAN, FEB, MAR = (datetime(2024, month, 10) for month in (1, 2, 3))
HEADER = "Order Id,Station,ship-date,Qty #,Price/Unit %,Note.,_source\n"
ORDER_FILES = [
    (1, "a", JAN, HEADER + "9,overwritten before it was read"),
    (2, "a", JAN, HEADER + '1,A,2024-01-02,2,1.5,"x, ""y""",s\nn/a,B,,0'),
    (3, "a", FEB, HEADER + "8,overwritten after it was read"),
    (4, "b", MAR, "Qty #,Order Id\n7,1\n,2\n"),
]
# _seq, obs_time, sensor_id, station, measured, quality and _landed_at
READINGS = [
    (1, JAN, 1, "A", 1.0, 0, JAN),
    (2, JAN, 1, "A", 2.0, 0, FEB),
    (3, JAN, 1, "A", 1.0, 0, MAR),
    (4, JAN, 1, "a", 4.0, 1, FEB),
    (5, None, None, "", None, None, FEB),
    (6, None, None, "", None, None, MAR),
    (7, JAN, 1, "a", 4.0, 1, MAR),
    (8, JAN, 1, "B", 8.0, 3, MAR),
]


@pytest.fixture
def folder(tmp_path, data_root):
    def write_table(table_name, columns, rows):
        schema = pq.read_schema(data_root / "sf0.001" / f"{table_name}.parquet")
        schema = pa.schema(field.with_nullable(True) for field in schema)
        records = [dict(zip(columns.split(), row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), tmp_path / f"{table_name}.parquet"
        )

    write_table("order_files", "file_id file_path landed_at file_text", ORDER_FILES)
    write_table(
        "readings",
        "_seq obs_time sensor_id station measured quality _landed_at",
        READINGS,
    )
    inspections = [
        (1, 1, datetime(2024, 1, 17), False),
        (2, None, FEB, False),
        (3, 1, JAN, None),
    ]
    write_table(
        "inspections", "inspection_id sensor_id local_clock passed", inspections
    )
    snapshots = [(1, "m", JAN.date()), (1, "M", FEB.date()), (1, "m", MAR.date())]
    write_table("sensor_snapshots", "sensor_id model _exported_on", snapshots)
    write_table(
        "sensor_changes",
        "change_id gain",
        [(n // 2, Decimal(n // 2)) for n in range(1, 8)],
    )
    lines = [
        (1, JAN, '{"alarm-id": 1, "severity": 2}'),
        (2, FEB, '{"alarm-id": 1}'),
        (3, MAR, "{"),
    ]
    write_table("alarm_lines", "line_id landed_at line_text", lines)
    requests = [(1, JAN, datetime(2024, 1, 12, 6), 2 * 24 * 60)]
    write_table(
        "backfill_requests", "request_id start_at end_at step_minutes", requests
    )
    drifted_csv = "kwh;meter_id;Tariff\n3,5;007;day;extra\n\n1.5;2\n"
    write_table("meter_files", "file_id file_text", [(1, drifted_csv), (2, "")])
    feed_columns = [
        (1, 1, "a - b"),
        (2, 1, "Price/Unit %"),
        (3, 1, "priceunit"),
        (4, 2, " #"),
    ]
    write_table(
        "feed_columns",
        "column_id feed_id raw_name",
        [*feed_columns, (5, 2, "priceunit")],
    )
    return str(tmp_path)


def get_meta_folder(df):
    """Return the metadata directory of the table that a job's result is read from."""
    file = Path(df.inputFiles()[0].removeprefix("file://"))
    return next(
        parent / "_meta" for parent in file.parents if (parent / "_meta").exists()
    )


def test_orders_are_stored_once_with_schema_checkpoint_and_audit_timestamp(
    spark, folder
):
    stored_df = orders.ingest_csv_orders(spark, folder)
    assert_rows_equal(
        stored_df,
        [
            (1, "A", date(2024, 1, 2), 2, 1.5, 'x, "y"', "s", 1),
            (None, "B", None, 0, None, None, None, 1),
            (2, None, None, None, None, None, None, 3),
        ],
    )
    meta_dir = get_meta_folder(stored_df)
    assert (meta_dir / "schema").exists() and (
        meta_dir / "checkpoint" / "commits" / "1"
    ).exists()
    assert (
        spark.read.parquet(str(meta_dir.parent))
        .filter("etl_createat IS NOT NULL")
        .count()
        == 3
    )


def test_transform_filters_order_lines_and_adds_total_and_age(spark, folder):
    lines_df = orders.ingest_with_transform(spark, folder)
    first_run_at, last_run_at = (
        datetime(2024, month, 1, tzinfo=timezone.utc) for month in (2, 5)
    )
    assert_rows_equal(
        lines_df.select("Order_Id", "Qty", "etl_createat", "Line_Total", "days_since"),
        [(1, 2, first_run_at, 3.0, 30), (1, 7, last_run_at, None, None)],
    )


def test_stores_first_reading_per_key_partitioned_by_day(spark, folder):
    stored_df = readings.ingest_readings_composite_key(spark, folder)
    assert_rows_equal(
        stored_df.select("_seq", "run_no"), [(1, 1), (4, 2), (5, 2), (8, 3)]
    )
    assert (get_meta_folder(stored_df).parent / "obs_day=2024-01-10").exists()


def test_merge_inserts_only_unmatched_rows(spark, folder):
    merged_df = readings.merge_insert_only(spark, folder).select("_seq", "inserted")
    assert_rows_equal(
        merged_df,
        [(1, False), (2, False), (4, False), (5, False), (6, True), (8, True)],
    )


def test_routes_readings_by_quality_of_first_arrival(spark, folder):
    routed_df = reading_handlers.ingest_with_batch_handler(spark, folder).select(
        "_seq", "destination"
    )
    assert_rows_equal(
        routed_df, [(1, "target"), (4, "estimates"), (5, "review"), (8, "review")]
    )


def test_redelivered_value_does_not_overwrite_correction(spark, folder):
    stored_df = reading_handlers.upsert_reading_corrections(spark, folder)
    assert_rows_equal(
        stored_df.select(
            "_seq", "measured", "n_versions", "inserted_run", "updated_run"
        ),
        [(2, 2.0, 2, 1, 2), (4, 4.0, 1, 2, 2), (5, None, 1, 2, 2), (8, 8.0, 1, 3, 3)],
    )


def test_redelivery_does_not_restore_recalled_readings(spark, folder):
    stored_df = reading_handlers.recall_stored_readings(spark, folder)
    assert_rows_equal(
        stored_df.select("_seq", "quality", "run_no"),
        [(1, 2, 1), (5, None, 1), (8, 3, 3)],
    )


def test_alarm_deduplication_keeps_first_record(spark, folder):
    stored_df = alarms.ingest_json_alarms(spark, folder)
    assert_rows_equal(stored_df.select("alarm_id", "severity", "run_no"), [(1, 2, 1)])


def test_last_chunk_is_clipped_to_request_end(spark, folder):
    chunks_df = backfills.split_time_ranges(spark, folder).select(
        "chunk_start", "chunk_end"
    )
    boundary = datetime(2024, 1, 12)
    assert_rows_equal(
        chunks_df, [(JAN, boundary), (boundary, datetime(2024, 1, 12, 6))]
    )


def test_parses_each_file_using_its_own_header(spark, folder):
    records_df = orders.scan_delimited_records(spark, folder)
    assert_rows_equal(
        records_df.select("file_id", "Order_Id", "Qty", "Note"),
        [
            (1, 9, None, None),
            (2, 1, 2, 'x, "y"'),
            (2, None, 0, None),
            (3, 8, None, None),
            (4, 1, 7, None),
            (4, 2, None, None),
        ],
    )


def test_csv_fields_are_parsed_or_rescued(spark, folder):
    records_df = meters.rescue_csv_values(spark, folder)
    assert_rows_equal(
        records_df.select("meter_id", "kwh", "tariff", "rescued"),
        [(7, None, None, ["Tariff=day", "_c3=extra", "kwh=3,5"]), (2, 1.5, None, [])],
    )


def test_column_name_collisions_are_detected_per_feed(spark, folder):
    names_df = catalog.clean_column_names(spark, folder)
    assert_rows_equal(
        names_df.select("column_id", "clean_name", "renamed", "problem"),
        [
            (1, "a___b", True, None),
            (2, "PriceUnit", True, "collision"),
            (3, "priceunit", False, "collision"),
            (4, "", True, "empty"),
            (5, "priceunit", False, None),
        ],
    )


def test_deduplication_breaks_timestamp_ties_by_latest_arrival(spark, folder):
    latest_df = reading_reports.dedup_latest_per_sensor(spark, folder)
    assert_rows_equal(
        latest_df.select("station", "_seq"), [("A", 3), ("a", 7), ("", 6), ("B", 8)]
    )


def test_window_is_reextracted_until_watermark_is_committed(spark, folder):
    extracted_df = extracts.extract_since_watermark(spark, folder).select(
        "run_no", "_seq", "last_load"
    )
    runs = [
        (1, [1], datetime(1970, 1, 1)),
        (4, [2, 4, 5], datetime(2024, 1, 20)),
        (5, [3, 6, 7, 8], datetime(2024, 3, 1)),
    ]
    assert_rows_equal(
        extracted_df,
        [(run_no, seq, watermark) for run_no, seqs, watermark in runs for seq in seqs],
    )


def test_backfill_reports_empty_chunks_and_skips_null_timestamps(spark, folder):
    chunks_df = backfills.backfill_in_chunks(spark, folder)
    assert chunks_df.count() == 98
    assert_rows_equal(
        chunks_df.filter("n_rows > 0"),
        [(74, datetime(2024, 1, 6), datetime(2024, 1, 11), 6, 1, JAN, JAN)],
    )
