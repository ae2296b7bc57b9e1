"""Jobs that ingest readings through batch handlers to route, upsert, aggregate or audit them."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.keys import all_not_null, pack_columns
from quayside.jobs.archive import (
    MARCH,
    read_archive,
    split_into_runs,
    with_single_batch,
    land_rows,
    make_job_paths,
)
from quayside.jobs.readings import (
    ARRIVAL_ORDER,
    DAY_KEY_COLUMNS,
    KEY,
    VALUE_COLUMNS,
    is_late,
    raw_feed,
    readings_feed,
    replay_readings,
    normalize_station,
    usable_value,
)
from quayside.operators.dedup import deduplicate
from quayside.operators.joins import lookup_join
from quayside.operators.timeline import as_of_join
from quayside.sinks.table import Table, UpdatableTable
from quayside.sources.schema import as_schema
from quayside.storage import META_FOLDER, cached, materialize, subpath, new_scratch_path
from quayside.streaming.batches import get_idempotency_token
from quayside.streaming.feed import Feed, KeyMemory
from quayside.streaming.handlers import FileLedger, Quarantine, Upsert, append_once
from quayside.streaming.ingest import ingest

STALENESS_THRESHOLD = timedelta(hours=72)
# Lookback window for recalling a sensor's readings after a failed inspection.
RECALL_PERIOD = timedelta(days=7)

_LINEAGE_COLUMNS = ["_seq", "run_no"]
# Per-column aggregate functions for merging a group's partial aggregates.
_DAILY_AGGREGATIONS = {
    "n_readings": F.sum,
    "n_usable": F.sum,
    "min_measured": F.min,
    "max_measured": F.max,
    "sum_measured": F.sum,
    "last_run": F.max,
}
_STATUS_AGGREGATIONS = {
    "n_rows": F.sum,
    "n_files": F.sum,
    "n_late": F.sum,
    "last_landed_at": F.max,
    "newest_obs": F.max,
}
_STATUS_SCHEMA = (
    "station string, n_rows bigint, n_files bigint, n_late bigint, last_landed_at timestamp_ntz, "
    "newest_obs timestamp_ntz"
)
_LEDGER_SCHEMA = (
    "run_no int, _file string, n_rows bigint, n_inserted bigint, n_already_stored bigint, "
    "n_repeated bigint, n_null_key bigint"
)


def routing_feed(source: str, target: str, estimates: Table, review: Table) -> Feed:
    """Build a feed that routes the first arrival of each reading by quality.

    Good readings go to ``target``, estimated ones to ``estimates`` and the rest to ``review``.
    """

    def route_by_quality(
        batch_df: DataFrame, target_table: Table, batch_id: int
    ) -> None:
        append_once(batch_df.filter("quality = 0"), target_table, batch_id)
        append_once(batch_df.filter("quality = 1"), estimates, batch_id)
        append_once(
            batch_df.filter("quality IS NULL OR quality NOT IN (0, 1)"),
            review,
            batch_id,
        )

    return replace(
        readings_feed(source, target), handler=route_by_quality, updatable=True
    )


def corrections_feed(source: str, target: str) -> Feed:
    """Build a feed that upserts each reading's latest version, ignoring exact resends of old ones."""
    return replace(
        raw_feed(source, target),
        transform=_to_versions,
        handler=Upsert(DAY_KEY_COLUMNS, _merge_versions),
        updatable=True,
    )


def daily_totals_feed(source: str, target: str) -> Feed:
    """Build a feed of daily station totals that counts each reading once, even if it is late."""
    return replace(
        readings_feed(source, target),
        transform=lambda rows: _merge_daily_totals(_to_daily_totals(rows)),
        handler=Upsert(["station", "obs_day"], _merge_daily_totals),
        updatable=True,
    )


def validating_feed(
    source: str,
    target: str,
    stations: DataFrame,
    rejected_table: Table,
    duplicates_table: Table,
) -> Feed:
    """Build a feed that stores each reading's first valid arrival and sends the rest to side tables."""
    station_lookup = stations.select("station", F.lit(True).alias("registered"))
    rejection_reason = (
        F.when(~all_not_null(KEY), "null_key")
        .when(F.col("registered").isNull(), "unknown_station")
        .when(F.col("obs_time") > F.col("_landed_at"), "future_time")
        .when(usable_value().isNull(), "bad_value")
    )

    def validate(rows: DataFrame) -> DataFrame:
        return (
            lookup_join(rows, station_lookup, ["station"])
            .withColumn("reason", rejection_reason)
            .drop("registered")
        )

    handler = Quarantine(
        validate,
        DAY_KEY_COLUMNS,
        ARRIVAL_ORDER,
        _LINEAGE_COLUMNS,
        rejected_table,
        duplicates_table,
    )
    return replace(
        readings_feed(source, target), key_memory=KeyMemory.NONE, handler=handler
    )


def audited_feed(source: str, target: str, ledger: Table) -> Feed:
    """Build a feed that stores first arrivals and writes a ledger entry per run and file."""
    handler = FileLedger(DAY_KEY_COLUMNS, ARRIVAL_ORDER, ["run_no", "_file"], ledger)
    return replace(
        readings_feed(source, target), key_memory=KeyMemory.NONE, handler=handler
    )


def station_status_feed(source: str, target: str, known_files: Table) -> Feed:
    """Build a feed that tracks volume, freshness and late arrivals per station.

    A file may span several batches, so ``known_files`` tracks the files already counted.
    """
    file_keys = ["station", "_file"]
    upsert = Upsert(
        ["station"], lambda rows: _aggregate(rows, ["station"], _STATUS_AGGREGATIONS)
    )

    def update_status(batch_df: DataFrame, status_table: Table, batch_id: int) -> None:
        known_files.create(as_schema("station string, _file string"))
        with cached(
            _aggregate(_to_station_status(batch_df), file_keys, _STATUS_AGGREGATIONS)
        ) as file_stats:
            new_files = deduplicate(
                file_stats.select(*file_keys), file_keys, seen=known_files.read()
            )
            status_updates = file_stats.unionByName(
                new_files.withColumn("n_files", F.lit(1)), True
            )
            # Write the status first: a retried batch skips the upsert but still records the new files.
            upsert(status_updates.drop("_file"), status_table, batch_id)
            known_files.append(new_files)

    return replace(
        readings_feed(source, target),
        key_memory=KeyMemory.NONE,
        handler=update_status,
        target_schema=_STATUS_SCHEMA,
        partition_by=(),
        updatable=True,
    )


def recall_feed(source: str, readings_table: str) -> Feed:
    """Build a feed that recalls a sensor's stored readings from the week before a failed inspection.

    Within that window, estimated and bad readings are deleted and the rest are marked as suspect.
    """
    return Feed(
        source,
        readings_table,
        keys=["inspection_id"],
        data_format="parquet",
        rescue=False,
        key_memory=KeyMemory.NONE,
        handler=_apply_recalls,
        progress=subpath(readings_table, META_FOLDER, "recalls"),
    )


def ingest_with_batch_handler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each reading's first arrival to one of three tables and return their union.

    Reports can then query only good values, while estimates and values needing review remain
    available. Each key reaches the handler once, so it never appears in more than one table.
    """
    estimates = UpdatableTable(spark, new_scratch_path(spark, "estimates"))
    review = UpdatableTable(spark, new_scratch_path(spark, "review"))
    feed = routing_feed(*make_job_paths(spark, "routed"), estimates, review)
    target_df = replay_readings(spark, data_dir, feed)
    estimates_df, review_df = (
        table.read_or_empty(target_df.schema) for table in (estimates, review)
    )
    return (
        target_df.withColumn("destination", F.lit("target"))
        .unionByName(estimates_df.withColumn("destination", F.lit("estimates")))
        .unionByName(review_df.withColumn("destination", F.lit("review")))
        .select("_seq", *KEY, "measured", "quality", "destination", "run_no")
    )


def upsert_reading_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert corrections, tracking each reading's version count and its insert and update runs.

    Exact duplicates are dropped before the upsert, so the sequence A, B, A results in B.
    """
    stored_df = replay_readings(
        spark, data_dir, corrections_feed(*make_job_paths(spark, "corrected"))
    )
    return stored_df.select(
        *KEY, *VALUE_COLUMNS, "_seq", "n_versions", "inserted_run", "updated_run"
    )


def incremental_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update daily totals per station as readings arrive.

    Each run aggregates only its new readings, so history is never recomputed. Returns counts and
    the min, max and mean usable value per station and observation date.
    """
    totals = replay_readings(
        spark, data_dir, daily_totals_feed(*make_job_paths(spark, "totals"))
    )
    totals = totals.withColumn("sum_measured", F.try_divide("sum_measured", "n_usable"))
    return totals.withColumnRenamed("sum_measured", "mean_measured")


def ingest_validate_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate readings during ingestion and return the outcome of every row.

    Validation runs before deduplication, so an invalid row does not block its later correction.
    ``outcome`` is ``stored``, ``duplicate``, or the reason the row was quarantined.
    """
    target_table, quarantine = _replay_validated(spark, data_dir)
    stored_df = target_table.read().select(
        *_LINEAGE_COLUMNS, F.lit("stored").alias("reason")
    )
    duplicates_df = quarantine.repeats.read_or_empty(stored_df.schema)
    rejected_df = quarantine.rejected.read_or_empty(stored_df.schema)
    return (
        stored_df.unionByName(duplicates_df.withColumn("reason", F.lit("duplicate")))
        .unionByName(rejected_df.select(*stored_df.columns))
        .withColumnRenamed("reason", "outcome")
    )


def release_quarantined_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the station codes of quarantined readings and store those that pass revalidation.

    Many rows are rejected only because their code is padded or lowercase. Returns the number of
    stored readings per station and how many of those were released from quarantine.
    """
    target_table, quarantine = _replay_validated(spark, data_dir)
    quarantine.release(
        target_table, lambda rows: rows.withColumn("station", normalize_station())
    )
    rejected_df = quarantine.rejected.read_or_empty(
        as_schema("_seq bigint, reason string")
    )
    return (
        target_table.read()
        .join(rejected_df.select("_seq", "reason"), "_seq", "left")
        .groupBy("station")
        .agg(F.count("*").alias("n_stored"), F.count("reason").alias("n_released"))
    )


def ingest_file_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest readings and record row counts per run and file in an audit ledger.

    The ledger explains why a file added fewer rows than it contained. Returns the number of rows
    inserted, duplicated within the run, or already stored, for each run and file.
    """
    ledger = Table(spark, new_scratch_path(spark, "ledger"))
    ledger.create(as_schema(_LEDGER_SCHEMA))
    replay_readings(
        spark, data_dir, audited_feed(*make_job_paths(spark, "audited"), ledger)
    )
    return ledger.read()


def stream_station_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track data freshness per station and flag stale stations.

    Counts include duplicates. A station is flagged ``is_silent`` if its last arrival is more than
    three days older than the latest arrival across all stations.
    """
    known_files = Table(spark, new_scratch_path(spark, "known-files"))
    feed = station_status_feed(*make_job_paths(spark, "status"), known_files)
    status_df = replay_readings(spark, data_dir, feed)
    staleness = status_df.agg(F.max("last_landed_at")).scalar() - F.col(
        "last_landed_at"
    )
    return status_df.withColumn("is_silent", staleness > F.lit(STALENESS_THRESHOLD))


def recall_stored_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest readings landed before March, apply failed-inspection recalls, then ingest the rest.

    The target is created as a plain table and updated in place. The feed keeps a key ledger, so a
    resend cannot restore a deleted reading or clear its suspect flag. Returns the final table.
    """
    feed = with_single_batch(readings_feed(*make_job_paths(spark, "recalled")))
    feed = replace(feed, key_memory=KeyMemory.LEDGER)
    inspections_feed = recall_feed(new_scratch_path(spark, "inspections"), feed.target)
    (_, initial_df), (_, remaining_df) = split_into_runs(
        read_archive(spark, data_dir, "readings"), "_landed_at", [MARCH]
    )
    runs = [
        (feed, initial_df),
        (inspections_feed, read_archive(spark, data_dir, "inspections")),
        (feed, remaining_df),
    ]
    for run_no, (run_feed, run_df) in enumerate(runs, start=1):
        land_rows(run_df, run_feed.source)
        ingest(spark, run_feed, labels={"run_no": run_no}).wait()
    return (
        feed.table(spark).read().select("_seq", *KEY, "measured", "quality", "run_no")
    )


def _apply_recalls(inspections: DataFrame, readings: Table, batch_id: int) -> None:
    failed_df = inspections.filter(
        ~F.col("passed") & all_not_null(["sensor_id", "local_clock"])
    )
    window_start = (F.col("local_clock") - F.lit(RECALL_PERIOD)).alias("start")
    recall_windows = failed_df.select(
        "sensor_id", window_start, F.col("local_clock").alias("end")
    ).distinct()
    window_dates = F.sequence(F.col("start").cast("date"), F.col("end").cast("date"))

    def recall_readings(stored_df: DataFrame) -> DataFrame:
        # All windows have the same length, so the last one to start before a reading also ends last.
        rows = as_of_join(
            materialize(stored_df, "doubted"),
            recall_windows,
            ["sensor_id"],
            "obs_time",
            ["start"],
        )
        is_recalled = (F.col("obs_time") < F.col("version.end")).eqNullSafe(True)
        rows = rows.filter(
            ~(is_recalled & F.col("quality").isin(1, 3)).eqNullSafe(True)
        )
        rows = rows.withColumn(
            "quality", F.when(is_recalled, 2).otherwise(F.col("quality"))
        )
        return rows.select(*stored_df.columns)

    affected_keys = recall_windows.select(
        "sensor_id", F.explode(window_dates).alias("obs_day")
    )
    readings.revise(
        affected_keys, recall_readings, get_idempotency_token(inspections, batch_id)
    )


def _replay_validated(spark: SparkSession, data_dir: str) -> tuple[Table, Quarantine]:
    rejected_table = Table(spark, new_scratch_path(spark, "quarantine"))
    duplicates_table = Table(spark, new_scratch_path(spark, "repeats"))
    stations = read_archive(spark, data_dir, "stations")
    feed = validating_feed(
        *make_job_paths(spark, "validated"), stations, rejected_table, duplicates_table
    )
    replay_readings(spark, data_dir, feed)
    return feed.table(spark), feed.handler


def _aggregate(
    rows: DataFrame, group_columns: list[str], aggregations: dict
) -> DataFrame:
    return rows.groupBy(*group_columns).agg(
        *(agg_fn(name).alias(name) for name, agg_fn in aggregations.items())
    )


def _to_versions(rows: DataFrame) -> DataFrame:
    version_columns = {
        "n_versions": F.lit(1).cast("bigint"),
        "inserted_run": F.col("run_no"),
    }
    return rows.withColumns(version_columns).withColumnRenamed("run_no", "updated_run")


def _merge_versions(versions: DataFrame) -> DataFrame:
    update_columns = versions.drop(
        *DAY_KEY_COLUMNS, *ARRIVAL_ORDER, "n_versions", "inserted_run"
    ).columns
    return (
        versions.groupBy(*DAY_KEY_COLUMNS)
        .agg(
            F.max(pack_columns([*ARRIVAL_ORDER, *update_columns])).alias("latest"),
            F.sum("n_versions").alias("n_versions"),
            F.min("inserted_run").alias("inserted_run"),
        )
        .select(*DAY_KEY_COLUMNS, "latest.*", "n_versions", "inserted_run")
    )


def _to_daily_totals(rows: DataFrame) -> DataFrame:
    value = usable_value()
    return rows.select(
        "station",
        F.col("obs_time").cast("date").alias("obs_day"),
        F.lit(1).alias("n_readings"),
        value.isNotNull().cast("int").alias("n_usable"),
        *(
            value.alias(name)
            for name in ("min_measured", "max_measured", "sum_measured")
        ),
        F.col("run_no").alias("last_run"),
    )


def _merge_daily_totals(totals: DataFrame) -> DataFrame:
    return _aggregate(totals, ["station", "obs_day"], _DAILY_AGGREGATIONS)


def _to_station_status(rows: DataFrame) -> DataFrame:
    return rows.select(
        "station",
        "_file",
        F.lit(1).alias("n_rows"),
        F.lit(0).alias("n_files"),
        F.when(is_late(), 1).otherwise(0).alias("n_late"),
        F.col("_landed_at").alias("last_landed_at"),
        F.when(F.col("obs_time") <= F.col("_landed_at"), F.col("obs_time")).alias(
            "newest_obs"
        ),
    )
