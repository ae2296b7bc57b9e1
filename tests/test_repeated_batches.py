"""Handler idempotency tests: replaying a processed batch leaves all output tables unchanged."""

from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from quayside import Table, UpdatableTable, ingest
from quayside.jobs import meters, orders, reading_handlers
from quayside.jobs.archive import read_archive, land_files, land_rows
from tests.compare import assert_rows_equal, collect_rows


def _validating_feed(source, target, rejected, repeats):
    stations_df = rejected.spark.sql("SELECT 'VS-0117' AS station")
    return reading_handlers.validating_feed(
        source, target, stations_df, rejected, repeats
    )


@pytest.mark.parametrize(
    ("make_feed", "table_name", "side_kinds"),
    [
        (reading_handlers.routing_feed, "readings", [UpdatableTable, UpdatableTable]),
        (reading_handlers.corrections_feed, "readings", []),
        (reading_handlers.daily_totals_feed, "readings", []),
        (_validating_feed, "readings", [Table, Table]),
        (reading_handlers.audited_feed, "readings", [Table]),
        (reading_handlers.station_status_feed, "readings", [Table]),
        (orders.order_versions_feed, "order_files", []),
        (meters.meter_records_feed, "meter_files", []),
    ],
)
def test_batch_replay_is_idempotent(
    spark, data_root, landing, target, make_feed, table_name, side_kinds
):
    side_tables = [
        table_cls(spark, f"{target} {i}") for i, table_cls in enumerate(side_kinds)
    ]
    feed = make_feed(str(landing), target, *side_tables)
    write_to_landing = land_files if table_name == "meter_files" else land_rows
    write_to_landing(
        read_archive(spark, str(data_root / "sf0.001"), table_name), feed.source
    )

    def process_then_fail(*args):
        feed.handler(*args)
        raise RuntimeError("power cut")

    with pytest.raises(StreamingQueryException, match="power cut"):
        ingest(
            spark, replace(feed, handler=process_then_fail), labels={"run_no": 1}
        ).wait()
    snapshots = {
        table: collect_rows(table.read()) for table in [feed.table(spark), *side_tables]
    }

    assert ingest(spark, feed, labels={"run_no": 1}).wait().batch_ids == [0]
    for table, rows in snapshots.items():
        assert rows
        assert_rows_equal(table.read(), rows)
