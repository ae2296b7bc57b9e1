"""Ingest sensor readings: the largest feed, with skew, late data and many duplicates.

Deduplication keeps the first record to arrive.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.keys import all_not_null
from quayside.jobs.archive import (
    MARCH,
    read_archive,
    split_into_runs,
    with_single_batch,
    make_job_paths,
    replay,
    replay_runs,
)
from quayside.operators.joins import lookup_join
from quayside.operators.timeline import as_of_join
from quayside.sinks.table import Table
from quayside.storage import materialize, new_scratch_path
from quayside.streaming.feed import Feed, KeyMemory
from quayside.streaming.ingest import ingest

READING_SCHEMA = (
    "_seq bigint, obs_time timestamp_ntz, sensor_id bigint, station string, measured double, "
    "quality int, remark string, _file string, _landed_at timestamp_ntz"
)
KEY = ["obs_time", "sensor_id", "station"]
# obs_day is derived from the key, so adding it does not change the result. It enables partition
# pruning: a batch is compared only with the days it contains, regardless of the table's size.
DAY_KEY_COLUMNS = [*KEY, "obs_day"]
VALUE_COLUMNS = ["measured", "quality", "remark"]
ARRIVAL_ORDER = ["_landed_at", "_seq"]

# What a sensor sends when it has no value.
MISSING_VALUE_SENTINEL = -9999
LATENESS_THRESHOLD = timedelta(hours=24)


def usable_value() -> Column:
    """Return the measured value, or null if it is NaN, infinite or the missing-value sentinel."""
    measured = F.col("measured")
    return F.when(
        (F.abs(measured) < float("inf")) & (measured != MISSING_VALUE_SENTINEL),
        measured,
    )


def is_late() -> Column:
    return F.col("_landed_at") - F.col("obs_time") > F.lit(LATENESS_THRESHOLD)


def normalize_station() -> Column:
    """Trim the station code and convert its ASCII letters to uppercase."""
    return F.translate(F.trim("station"), ascii_lowercase, ascii_uppercase)


def with_day(readings: DataFrame) -> DataFrame:
    return readings.withColumn("obs_day", F.col("obs_time").cast("date"))


def readings_feed(source: str, target: str) -> Feed:
    """Build a feed that keeps the first arrival per key, partitioned by observation date."""
    return Feed(
        source,
        target,
        keys=DAY_KEY_COLUMNS,
        data_format="parquet",
        schema=READING_SCHEMA,
        rescue=False,
        order_by=ARRIVAL_ORDER,
        prepare=with_day,
        partition_by=["obs_day"],
    )


def enriched_feed(source: str, target: str, stations: DataFrame) -> Feed:
    """Build a feed that adds station name, area and local time to deduplicated readings.

    Readings from unknown stations are kept.
    """
    station_lookup = stations.withColumnRenamed("station", "code").withColumn(
        "known", F.lit(True)
    )

    def enrich(rows: DataFrame) -> DataFrame:
        local_time = F.col("obs_time") + F.make_dt_interval(mins="utc_offset_min")
        return (
            lookup_join(
                rows.withColumn("code", normalize_station()), station_lookup, ["code"]
            )
            .withColumns(
                {"known": F.col("known").isNotNull(), "local_time": local_time}
            )
            .drop("code", "utc_offset_min")
        )

    return replace(
        readings_feed(source, target), transform=enrich, key_memory=KeyMemory.TABLE
    )


def calibrated_feed(source: str, target: str, changes: DataFrame) -> Feed:
    """Build a feed that multiplies deduplicated readings by the gain as of observation time."""
    gain = F.when(F.col("op") != "D", F.col("gain")).alias("gain")
    gains = changes.select("sensor_id", "changed_at", "change_id", gain)

    def calibrate(rows: DataFrame) -> DataFrame:
        rows = materialize(rows, "first-arrivals")
        return (
            as_of_join(
                rows, gains, ["sensor_id"], "obs_time", ["changed_at", "change_id"]
            )
            .select(*rows.columns, "version.change_id", "version.gain")
            .withColumn("calibrated", usable_value() * F.col("gain"))
        )

    return replace(
        readings_feed(source, target), transform=calibrate, key_memory=KeyMemory.TABLE
    )


def raw_feed(source: str, target: str) -> Feed:
    """Build a feed that keeps the first arrival of each distinct row, preserving corrections."""
    return replace(readings_feed(source, target), keys=None)


def curated_feed(raw_table: str, target: str) -> Feed:
    """Build a feed that normalizes station codes and keeps the first valid value per key.

    The raw table is append-only, so its directory can serve as this feed's landing directory.
    """
    return replace(readings_feed(raw_table, target), schema=None, prepare=_curate)


def replay_readings(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Replay the archived readings through ``feed`` and return the target table."""
    return replay(feed, read_archive(spark, data_dir, "readings"), "_landed_at").read()


def ingest_readings_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest readings into a raw table, deduplicating on time, sensor and station.

    Stations can resend readings weeks later, and each must be stored only once. Returns the first
    arrival per key with its run number. There is no lateness cutoff, and corrections never
    overwrite existing rows.
    """
    stored = replay_readings(
        spark, data_dir, readings_feed(*make_job_paths(spark, "readings"))
    )
    return stored.select(*KEY, *VALUE_COLUMNS, "_seq", "_file", "_landed_at", "run_no")


def ingest_enrich_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest readings and enrich them from the station lookup table.

    The join key is the trimmed, uppercased station code, but the original code is stored.
    Unmatched readings are kept with ``known`` set to false.
    """
    feed = enriched_feed(
        *make_job_paths(spark, "enriched"), read_archive(spark, data_dir, "stations")
    )
    added_columns = ["known", "station_name", "area", "local_time"]
    return replay_readings(spark, data_dir, feed).select(
        "_seq", *KEY, "measured", *added_columns
    )


def ingest_calibrate_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest readings and calibrate them with an as-of join against the sensor gain history.

    Late readings therefore use the gain at observation time, not the current gain. Returns each
    first arrival with the change in effect. The gain is null before a sensor's first change and
    after a delete.
    """
    changes = read_archive(spark, data_dir, "sensor_changes")
    feed = calibrated_feed(*make_job_paths(spark, "calibrated"), changes)
    stored = replay_readings(spark, data_dir, feed)
    return stored.select(
        "_seq", "sensor_id", "obs_time", "change_id", "gain", "calibrated"
    )


def ingest_partitioned_and_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest into daily partitions, compact them after the second run, and summarize each day.

    Late readings leave small files in old partitions, which compaction merges without affecting the
    checkpoint. Returns each day's row count and the number of rows added after its first run.
    """
    feed = readings_feed(*make_job_paths(spark, "daily"))
    table = feed.table(spark)
    for run_no in replay_runs(
        feed, read_archive(spark, data_dir, "readings"), "_landed_at"
    ):
        if run_no == 2:
            table.compact()

    stored = table.read()
    sensor_counts = stored.groupBy("obs_day").agg(
        F.count_distinct("sensor_id").alias("n_sensors")
    )
    run_stats = (
        stored.groupBy("obs_day", "run_no")
        .count()
        .groupBy("obs_day")
        .agg(
            F.sum("count").alias("n_rows"),
            F.min("run_no").alias("first_run"),
            F.max("run_no").alias("last_run"),
            (F.sum("count") - F.min_by("count", "run_no")).alias("n_added_later"),
        )
    )
    return lookup_join(run_stats, sensor_counts, ["obs_day"], null_safe=True).select(
        "obs_day", "n_rows", "n_sensors", "first_run", "last_run", "n_added_later"
    )


def ingest_raw_to_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chain two loads with separate checkpoints: landing to raw, and raw to curated.

    The raw table keeps every distinct row, so the cleaning rules can change without refetching the
    source data. Returns the curated table, which holds the first valid value per key.
    """
    raw = raw_feed(*make_job_paths(spark, "raw"))
    curated = curated_feed(raw.target, new_scratch_path(spark, "curated"))
    for _ in replay_runs(raw, read_archive(spark, data_dir, "readings"), "_landed_at"):
        ingest(spark, with_single_batch(curated)).wait()
    return (
        curated.table(spark)
        .read()
        .select(*KEY, "measured", "quality", "_seq", "run_no")
    )


def merge_insert_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an insert-only merge of readings from March onward into a table of earlier readings.

    As in SQL MERGE, neither side is deduplicated and null keys never match.
    """
    readings = read_archive(spark, data_dir, "readings")
    (_, initial_batch), (_, batch) = split_into_runs(readings, "_landed_at", [MARCH])
    table = Table(spark, new_scratch_path(spark, "merged"))
    table.append(initial_batch.withColumn("inserted", F.lit(False)))
    batch = batch.withColumn("inserted", F.lit(True))
    table.create(batch.schema)
    table.insert_new(batch, KEY, null_safe=False)
    return table.read().select("_seq", *KEY, "measured", "quality", "inserted")


def _curate(rows: DataFrame) -> DataFrame:
    rows = with_day(rows).withColumn("station", normalize_station())
    return rows.filter(
        all_not_null(KEY) & (F.col("station") != "") & usable_value().isNotNull()
    )
