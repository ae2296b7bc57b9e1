"""Alarm jobs for JSON Lines data with nested values, malformed records and schema drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.jobs.archive import read_archive, make_job_paths, replay
from quayside.operators.columns import AUDIT_COLUMN, clean_columns
from quayside.operators.sizes import repartition_small_scan
from quayside.sources.inference import profile_json_fields
from quayside.sources.json_lines import read_objects, rescue_lines
from quayside.sources.schema import RESCUE_COLUMN
from quayside.streaming.feed import Feed, KeyMemory

ALARM_SCHEMA = (
    "`alarm-id` bigint, station string, `raised at` timestamp_ntz, severity int, "
    "device struct<model: string, firmware: string>, samples array<double>, message string"
)


def alarms_feed(source: str, target: str) -> Feed:
    """Define a feed that loads one row per alarm, preserving nested values."""
    return Feed(source, target, ["alarm-id"], data_format="json", schema=ALARM_SCHEMA)


def alarm_samples_feed(source: str, target: str) -> Feed:
    """Define a feed over numbered lines that explodes the samples of each alarm's first line."""
    return Feed(
        source,
        target,
        keys=["alarm-id"],
        data_format="parquet",
        order_by=["landed_at", "line_id"],
        key_memory=KeyMemory.TABLE,
        prepare=_parse_alarms_with_id,
        transform=_flatten_samples,
    )


def ingest_json_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the alarm files into a raw table, skipping malformed lines.

    Returns one row per alarm from the first run that contained it, with ``device`` and ``samples``
    still nested. A value of the wrong type becomes null without affecting other fields.
    """
    feed = alarms_feed(*make_job_paths(spark, "alarms"))
    table = replay(
        feed,
        read_archive(spark, data_dir, "alarm_lines"),
        "landed_at",
        _land_json_lines,
    )
    return table.read().drop(RESCUE_COLUMN, AUDIT_COLUMN)


def ingest_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the alarm files as plain text and deduplicate the lines.

    Nothing is parsed, so the table retains malformed lines that a JSON load would skip. Returns
    each distinct line with the first run that contained it.
    """
    feed = Feed(
        *make_job_paths(spark, "alarm-text"),
        data_format="text",
        schema="line_text string",
    )
    table = replay(
        feed, read_archive(spark, data_dir, "alarm_lines"), "landed_at", _land_lines
    )
    return table.read().select("line_text", "run_no")


def ingest_explode_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load new alarms as one row per sample, skipping duplicate alarms.

    Deduplication runs before the explode, so identical samples within an alarm are all kept. An
    alarm with no samples produces one row with null sample columns.
    """
    feed = alarm_samples_feed(*make_job_paths(spark, "alarm-samples"))
    table = replay(feed, read_archive(spark, data_dir, "alarm_lines"), "landed_at")
    return table.read().drop(AUDIT_COLUMN)


def infer_json_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the top-level alarm fields, with their types and when each first appeared.

    Every line is scanned, so fields sent by only a few devices are also detected.
    """
    lines = repartition_small_scan(
        read_archive(spark, data_dir, "alarm_lines").select("landed_at", "line_text")
    )
    return profile_json_fields(
        lines, "line_text", F.min("landed_at").alias("first_landed_at")
    )


def rescue_json_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the alarm schema, rescuing unknown fields, type mismatches and malformed lines.

    Returns one row per line, with a ``status`` indicating whether it was clean, partially rescued
    or malformed.
    """
    lines = repartition_small_scan(
        read_archive(spark, data_dir, "alarm_lines").select("line_id", "line_text")
    )
    typed_cols = ["alarm_id", "raised_at", "severity"]
    return clean_columns(rescue_lines(lines, ALARM_SCHEMA)).select(
        "line_id", "status", *typed_cols, "rescued_names", RESCUE_COLUMN, "raw_line"
    )


def _land_lines(lines: DataFrame, folder: str) -> None:
    lines.select("line_text").write.mode("append").text(folder)


def _land_json_lines(lines: DataFrame, folder: str) -> None:
    # Replace line breaks with tabs to keep each record on one line. JSON treats them the same.
    _land_lines(
        lines.withColumn("line_text", F.translate("line_text", "\r\n", "\t\t")), folder
    )


def _parse_alarms_with_id(lines: DataFrame) -> DataFrame:
    alarms = read_objects(lines, ALARM_SCHEMA).filter("`alarm-id` IS NOT NULL")
    return alarms.select(
        "landed_at", "line_id", "alarm-id", "station", "device", "samples"
    )


def _flatten_samples(alarms: DataFrame) -> DataFrame:
    return alarms.select(
        "alarm-id",
        F.posexplode_outer("samples").alias("sample_index", "sample_value"),
        "station",
        F.col("device.model").alias("device_model"),
        AUDIT_COLUMN,
    )
