"""Jobs that publish the sensor network's tables as SQL views."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.jobs.archive import (
    MARCH,
    get_archive_path,
    read_archive,
    split_into_runs,
    land_files,
    make_unique_view_name,
)
from quayside.jobs.orders import ORDER_SCHEMA
from quayside.jobs.readings import MISSING_VALUE_SENTINEL
from quayside.serving.audit import lossless_types, serving_columns, text_overflow
from quayside.serving.views import ServingView
from quayside.sinks.table import Table
from quayside.storage import new_scratch_path

SERVED_TABLES = ["inspections", "readings", "sensor_snapshots"]

# Inspection columns and SQL types required by billing.
BILLING_SCHEMA = {
    "inspection_id": "bigint",
    "passed": "boolean",
    "fee": "float",
    "crew": "int",
    "local_clock": "date",
    "report": "varchar(8000)",
    "station": "varchar(7)",
}


def publish_typed_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish an inspections view with derived serving types and return its rows.

    Reporting tools support few types, so unsupported ones are cast to strings of at most 1000
    characters and timestamps are truncated to milliseconds. No data is copied.
    """
    view = ServingView(spark, get_archive_path(data_dir, "inspections"), overflow="cut")
    view_name = make_unique_view_name("served_inspections")
    view.publish(view_name, temporary=True)
    return spark.table(view_name)


def publish_view_schema_override(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish an inspections view, then replace it with one that uses the billing schema.

    The derived schema would expose IDs and fees as strings. Returns the rows of the new view;
    the underlying table is not modified.
    """
    view = ServingView(spark, get_archive_path(data_dir, "inspections"), overflow="cut")
    view_name = make_unique_view_name("billed_inspections")
    view.publish(view_name, temporary=True)
    view.schema = BILLING_SCHEMA
    view.publish(view_name, temporary=True)
    return spark.table(view_name)


def publish_view_over_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a view over the order CSV directory and query it before and after March data lands.

    This lets analysts query files that have not been ingested yet. Returns order totals per station
    for both stages, queried through the same view without republishing it.
    """
    landing_dir = new_scratch_path(spark, "order-files")
    report_table = Table(spark, new_scratch_path(spark, "reports"))
    files = read_archive(spark, data_dir, "order_files")
    view_name = make_unique_view_name("landed_orders")
    for stage, run_df in split_into_runs(files, "landed_at", [MARCH]):
        land_files(run_df, landing_dir)
        if stage == 1:
            view = ServingView(spark, landing_dir, "csv", stored_schema=ORDER_SCHEMA)
            view.keep_stored_types().publish(view_name, temporary=True)
        report = spark.sql(
            """
            SELECT :stage AS stage, Station AS station, count(*) AS n_records,
                   count(DISTINCT `Order Id`) AS n_orders, sum(`Qty #`) AS total_qty,
                   max(`ship-date`) AS last_ship_date
            FROM IDENTIFIER(:name)
            GROUP BY Station
            """,
            args={"stage": stage, "name": view_name},
        )
        report_table.append(report)
    return report_table.read()


def station_report(spark: SparkSession, readings_table: str) -> DataFrame:
    """Publish a readings table with its stored types and aggregate it by station in SQL."""
    view_name = make_unique_view_name("raw_readings")
    ServingView(spark, readings_table).keep_stored_types().publish(
        view_name, temporary=True
    )
    return spark.sql(
        """
        SELECT station, count(*) AS n_readings, count(DISTINCT sensor_id) AS n_sensors,
               sum(measured) FILTER (WHERE abs(measured) < double('inf') AND measured != :no_value)
                   AS total_measured,
               max(obs_time) AS last_obs
        FROM IDENTIFIER(:name)
        GROUP BY station
        """,
        args={"no_value": MISSING_VALUE_SENTINEL, "name": view_name},
    )


def derive_serving_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the derived SQL serving type for each column of the served tables.

    Columns flagged ``is_fallback`` would be cast to strings and may need an explicit type.
    """
    return _for_each_served_table(spark, data_dir, serving_columns)


def serving_overflow_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much the 1000-character limit would truncate the served tables' string columns.

    Oversized values are either truncated or fail the query, so run this before publishing a view.
    """
    return _for_each_served_table(spark, data_dir, text_overflow)


def suggest_serving_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a lossless SQL type for each column of the served tables.

    The result can be used to override a view's derived schema.
    """
    return _for_each_served_table(spark, data_dir, lossless_types)


def _for_each_served_table(
    spark: SparkSession, data_dir: str, audit_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    audit_results = [
        audit_fn(read_archive(spark, data_dir, table_name)).select(
            F.lit(table_name).alias("table_name"), "*"
        )
        for table_name in SERVED_TABLES
    ]
    return reduce(DataFrame.union, audit_results)
