"""Power meter jobs: ingest semicolon-delimited files with schema drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, IntegerType, LongType, StringType

from quayside.functions.names import METADATA_PREFIX, clean_name
from quayside.functions.quoting import column
from quayside.functions.times import timestamp_ntz_literal
from quayside.jobs.archive import (
    FEBRUARY,
    read_archive,
    land_files,
    extract_file_id,
    make_job_paths,
    replay,
)
from quayside.monitoring.columns import compute_column_profile
from quayside.monitoring.drift import detect_header_drift, suggest_renames
from quayside.operators.promotion import Promotion
from quayside.operators.sizes import repartition_small_scan
from quayside.sources.delimited import bind, split_records
from quayside.sources.inference import infer_delimited_schema, detect_schema_drift
from quayside.sources.landing import DelimitedFiles
from quayside.sources.schema import RESCUE_COLUMN, PinnedSchema, source_name
from quayside.storage import new_scratch_path
from quayside.streaming.feed import Feed, KeyMemory
from quayside.streaming.handlers import append_once
from quayside.streaming.ingest import ingest
from quayside.streaming.migration import widen_feed

DELIMITER = ";"
METER_SCHEMA = "meter_id bigint, read_on date, kwh double, pulses int, tariff string"
METER_COLUMNS = ["meter_id", "read_on", "kwh", "pulses", "tariff"]
# Types supported by the billing system, narrowest first.
METER_TYPES = (IntegerType(), LongType(), DoubleType(), DateType())
_METER_FILES = DelimitedFiles(DELIMITER, candidate_types=METER_TYPES)

# Schema migration for the changes that the data providers made in February.
PROMOTIONS = [
    Promotion(
        "kwh", DoubleType(), ["energy_kwh"], lambda text: F.translate(text, ",", ".")
    ),
    Promotion("pulses", LongType()),
    Promotion("tariff", StringType(), ["Tariff"]),
    Promotion("firmware", StringType()),
]


def meters_feed(source: str, target: str) -> Feed:
    """Build a feed deduplicated by meter and day that rescues values not matching the schema."""
    return Feed(
        source,
        target,
        ["meter_id", "read_on"],
        delimiter=DELIMITER,
        schema=METER_SCHEMA,
    )


def meter_records_feed(source: str, target: str) -> Feed:
    """Build a feed that keeps all records, including duplicates, and supports schema widening."""
    return Feed(
        source,
        target,
        data_format=DelimitedFiles(DELIMITER, path_column="_file"),
        schema=METER_SCHEMA,
        key_memory=KeyMemory.NONE,
        handler=append_once,
        updatable=True,
    )


def ingest_drifting_meter_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest meter files into a fixed-schema table, capturing drift in the rescue column.

    Consumers see a stable schema even when providers reorder, rename or add columns. Returns one
    record per meter and day, from the first run that contained it.
    """
    feed = meters_feed(*make_job_paths(spark, "meters"))
    stored = replay(
        feed, read_archive(spark, data_dir, "meter_files"), "landed_at", land_files
    ).read()
    return stored.select(*METER_COLUMNS, RESCUE_COLUMN, "run_no")


def ingest_inferred_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest meter files without an explicit schema or key, and profile the default key columns.

    Use this to explore an unknown feed. The schema is inferred from the first files and then
    pinned. Returns each key column with its type and its non-null and distinct counts.
    """
    feed = Feed(*make_job_paths(spark, "meters-inferred"), data_format=_METER_FILES)
    return _replay_and_profile(spark, data_dir, feed)


def ingest_evolving_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest meter files with schema evolution, adding a column for each new header name.

    New fields can be queried immediately, without a migration. A column's type is inferred from the
    first run that contains it. Returns the same profile as :func:`ingest_inferred_schema`.
    """
    paths = make_job_paths(spark, "meters-evolving")
    feed = Feed(*paths, data_format=_METER_FILES, add_new_columns=True)
    return _replay_and_profile(spark, data_dir, feed)


def infer_and_pin_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pin the schema inferred from January's files and measure schema drift across all files.

    This shows when a pinned schema needs a migration. Returns each header name with its pinned
    type, the type inferred from all files, and the count of values not matching the pinned schema.
    """
    files = read_archive(spark, data_dir, "meter_files").select(
        "landed_at", "file_text"
    )
    records = split_records(repartition_small_scan(files), DELIMITER, keep_empty=True)
    pinned_schema = PinnedSchema(spark, new_scratch_path(spark, "meter-schema"))
    january_records = records.filter(
        F.col("landed_at") < timestamp_ntz_literal(FEBRUARY)
    )
    pinned_schema.save(infer_delimited_schema(january_records, METER_TYPES))
    return detect_schema_drift(records, pinned_schema.get(), METER_TYPES)


def rescue_csv_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all records with the expected schema, rescuing mismatched values as ``name=text``.

    Each non-empty field appears in its typed column or in ``rescued``, so no data is lost to drift.
    """
    parsed = bind(_records(spark, data_dir), METER_SCHEMA, misfits="rescued")
    entries = F.transform(
        "rescued", lambda field: F.concat_ws("=", field["name"], field["text"])
    )
    return parsed.withColumn("rescued", F.sort_array(entries))


def promote_rescued_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all records with the expected schema, then promote rescued values to typed columns.

    The migration reads only the table, since the source files may no longer exist. Returns the
    migrated records, each with its file ID and the number of values left in the rescue column.
    """
    feed = meter_records_feed(*make_job_paths(spark, "meter-records"))
    land_files(read_archive(spark, data_dir, "meter_files"), feed.source)
    table = ingest(spark, feed).wait().table
    widen_feed(spark, feed, PROMOTIONS)
    rescued_keys = F.map_keys(F.from_json(RESCUE_COLUMN, "map<string,string>"))
    return table.read().select(
        extract_file_id(F.col("_file")).alias("file_id"),
        *METER_COLUMNS,
        "firmware",
        F.zeroifnull(F.array_size(rescued_keys)).alias("n_still_rescued"),
    )


def header_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each file's header and per-record field counts against the expected layout.

    Use this to find files to report to their provider before loading. Returns one row per file.
    """
    files = read_archive(spark, data_dir, "meter_files").select("file_id", "file_text")
    return detect_header_drift(repartition_small_scan(files), METER_COLUMNS, DELIMITER)


def match_renamed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest which new header names are renamed columns, based on value similarity.

    A name flagged as a rename is a candidate for an alias in ``PROMOTIONS``. Returns one row
    per new name, with the most similar expected column.
    """
    return suggest_renames(_records(spark, data_dir), METER_COLUMNS)


def _replay_and_profile(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    table = replay(
        feed, read_archive(spark, data_dir, "meter_files"), "landed_at", land_files
    )
    pinned_schema = feed.pinned_schema(spark).get() or []
    key_fields = [
        field for field in pinned_schema if not field.name.startswith(METADATA_PREFIX)
    ]
    stored = table.read() if key_fields else spark.range(0)
    profile = compute_column_profile(
        stored, {source_name(f): column(clean_name(f.name)) for f in key_fields}
    )
    return profile.withColumnsRenamed(
        {"label": "source_name", "data_type": "stored_type"}
    )


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    files = read_archive(spark, data_dir, "meter_files").select("file_id", "file_text")
    return split_records(repartition_small_scan(files), DELIMITER)
