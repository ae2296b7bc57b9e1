"""Reports on duplicates, keys, arrival lag and volume in the readings feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.keys import all_not_null
from quayside.jobs.archive import APRIL, JANUARY, MARCH, read_archive, split_into_runs
from quayside.jobs.readings import ARRIVAL_ORDER, KEY, VALUE_COLUMNS, is_late
from quayside.monitoring.arrivals import LatenessModel, compute_lag_quantiles
from quayside.monitoring.keys import estimate_key_growth, find_minimal_keys
from quayside.monitoring.volume import score_daily_volume
from quayside.operators.dedup import (
    resolve_dedup_keys,
    deduplicate,
    find_conflicting_duplicates,
)
from quayside.operators.key_summary import PersistedBloomFilter
from quayside.storage import new_scratch_path

PLACEMENT_KEY = ["sensor_id", "station"]


def dedup_latest_per_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading for each sensor and station.

    This is the network's last known state. Ties on observation time are broken by latest arrival,
    and all values come from that one row, including nulls.
    """
    columns = [*PLACEMENT_KEY, "obs_time", *VALUE_COLUMNS, "_seq", "_landed_at"]
    readings = read_archive(spark, data_dir, "readings").select(*columns)
    return deduplicate(
        readings, PLACEMENT_KEY, ["obs_time", *ARRIVAL_ORDER], keep="last"
    )


def dedup_whole_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate on all business columns, counting each row's occurrences and source files.

    This shows how much of the feed consists of exact duplicates. Metadata columns are ignored, and
    a corrected reading is not a duplicate of the original.
    """
    readings = read_archive(spark, data_dir, "readings")
    business_columns = resolve_dedup_keys(readings.columns)
    duplicate_counts = readings.groupBy(*business_columns).agg(
        F.min("_seq").alias("min_seq"),
        F.count("*").alias("n_copies"),
        F.count_distinct("_file").alias("n_files"),
    )
    return duplicate_counts.select("min_seq", *business_columns, "n_copies", "n_files")


def dropped_corrections_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the corrections that keep-first deduplication silently drops, alongside the retained row.

    Use this to decide whether the feed needs upserts. Exact duplicates are excluded.
    """
    return find_conflicting_duplicates(
        read_archive(spark, data_dir, "readings"), KEY, ARRIVAL_ORDER, VALUE_COLUMNS
    ).select(
        "_seq",
        F.col("kept._seq").alias("kept_seq"),
        *KEY,
        F.col("kept.measured").alias("kept_measured"),
        F.col("measured").alias("dropped_measured"),
        "changed_columns",
    )


def find_unregistered_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sensor and station pairs that have readings but appear in no sensor registry snapshot.

    Both sides are reduced to one row per join key before the anti join to avoid skew.
    """
    observed_keys = (
        read_archive(spark, data_dir, "readings")
        .groupBy(*PLACEMENT_KEY)
        .agg(
            F.count("*").alias("n_rows"),
            F.min("_landed_at").alias("first_landed_at"),
            F.max("_landed_at").alias("last_landed_at"),
        )
    )
    registered_keys = (
        read_archive(spark, data_dir, "sensor_snapshots")
        .select(*PLACEMENT_KEY)
        .distinct()
    )
    return observed_keys.join(registered_keys, PLACEMENT_KEY, "left_anti")


def discover_minimal_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minimal column sets whose cardinality is at least 90% of the distinct row count.

    These are the feed's candidate keys. Corrections share a key with the original reading, so full
    uniqueness is not required. Counts are exact.
    """
    readings = read_archive(spark, data_dir, "readings")
    return find_minimal_keys(readings, resolve_dedup_keys(readings.columns)).select(
        F.array_join("key_columns", ",").alias("key_columns"),
        F.size("key_columns").alias("n_columns"),
        "n_distinct",
        "n_distinct_rows",
    )


def estimate_dedup_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate deduplication state growth for the declared and default keys.

    Use this to size the key ledger or state store in advance. Returns cumulative totals by arrival
    date. Row counts are exact, and key counts are accurate to about 1%.
    """
    readings = read_archive(spark, data_dir, "readings")
    candidate_keys = {"declared": KEY, "default": resolve_dedup_keys(readings.columns)}
    key_growth = estimate_key_growth(
        readings, F.col("_landed_at").cast("date"), candidate_keys
    )
    return key_growth.withColumnRenamed("day", "landed_day")


def prefilter_seen_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check readings landed from March onward against a Bloom filter of earlier keys.

    Rows where ``maybe_seen`` is false are guaranteed to be new and can skip the table lookup.
    """
    readings = read_archive(spark, data_dir, "readings")
    (_, stored_df), (_, batch_df) = split_into_runs(readings, "_landed_at", [MARCH])
    bloom_filter = PersistedBloomFilter(spark, new_scratch_path(spark, "key-summary"))
    bloom_filter.build(stored_df, KEY)
    return bloom_filter.screen(batch_df.select("_seq", *KEY))


def estimate_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate arrival lag per station to help choose an extract's lookback window.

    Returns each station's p50, p95 and p99 lag in seconds.
    """
    quantiles = {"lag_p50": 0.5, "lag_p95": 0.95, "lag_p99": 0.99}
    readings = read_archive(spark, data_dir, "readings")
    return compute_lag_quantiles(
        readings, ["station"], "obs_time", "_landed_at", quantiles
    )


def learn_delivery_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each station's daily volume trend on January and February, and score March for anomalies.

    A large deviation from the trend suggests a missing or duplicated delivery. Returns one row per
    station and day, including days with no data.
    """
    scores = score_daily_volume(
        read_archive(spark, data_dir, "readings").filter("station IS NOT NULL"),
        by=["station"],
        day=F.col("_landed_at").cast("date"),
        first_day=JANUARY.date(),
        n_fitted=(MARCH - JANUARY).days,
        n_scored=(APRIL - MARCH).days,
    )
    return scores.withColumnRenamed("day", "landed_day")


def learn_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a lateness model by station and quality on readings before March, and score the rest.

    A high predicted late rate means a load window may still be incomplete. Returns each holdout
    reading's probability of arriving more than a day late, alongside the actual label.
    """
    readings = read_archive(spark, data_dir, "readings").filter(all_not_null(KEY))
    # Observation time is part of the key, so duplicates cannot leak across the train/holdout split.
    train_df, holdout_df = (
        deduplicate(
            split_df.select(*KEY, *ARRIVAL_ORDER, "quality"), KEY, ARRIVAL_ORDER
        )
        for _, split_df in split_into_runs(readings, "obs_time", [MARCH])
    )
    model = LatenessModel.fit(train_df, "station", "quality", is_late())
    return model.predict(holdout_df).select(
        "_seq", is_late().alias("is_late"), "p_late"
    )
