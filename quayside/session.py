"""Spark session helpers. The library works in any session and restores any config it changes."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from quayside.settings import SHUFFLE_PARTITIONS
from quayside.storage import qualify_path

_SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Spark regenerates plan descriptions after every stage, even with the UI disabled.
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    # Every batch runs the same plans, which generate more classes than the default cache of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of each column dominates plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_LISTING_THRESHOLD_KEY = "spark.sql.sources.parallelPartitionDiscovery.threshold"
_FS_CHECKPOINT_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
_STATE_STORE_SETTINGS = {
    # The default state store keeps every key on the heap and copies them all for each batch.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_BATCH_ROWS_PER_STORE = 50_000

_lock = threading.Lock()
_ref_counts: Counter[tuple[SparkSession, str]] = Counter()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("quayside")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def build_stateful_session(spark: SparkSession, rows_per_batch: int) -> SparkSession:
    """Clone ``spark`` for stateful streaming with a disk-backed state store.

    Every micro-batch commits every state partition, so their number is sized to ``rows_per_batch``.
    """
    session = spark.newSession()
    for key, value in (
        _STATE_STORE_SETTINGS | spark.conf.getAll
    ).items() - session.conf.getAll.items():
        # An existing session may include cluster-level configs that cannot be set at runtime.
        with suppress(AnalysisException):
            session.conf.set(key, value)
    n_stores = min(
        rows_per_batch // _BATCH_ROWS_PER_STORE + 1, SHUFFLE_PARTITIONS.get(spark)
    )
    session.conf.set(SHUFFLE_PARTITIONS.key, n_stores)
    return session


@contextmanager
def batched_listing(spark: SparkSession) -> Iterator[None]:
    """Limit parallel file listing to one task per core instead of one task per path."""
    n_tasks = max(spark.sparkContext.defaultParallelism, 8)
    with unless_set(spark, {_LISTING_PARALLELISM_KEY: str(n_tasks)}):
        yield


@contextmanager
def parsing_splits(spark: SparkSession) -> Iterator[None]:
    """Tune input splits for parsing and keep them stable as executors are added or removed."""
    settings = {
        "spark.sql.files.minPartitionNum": str(spark.sparkContext.defaultParallelism),
        # Parsing raises the per-byte cost, so the relative file open cost is below Spark's default.
        "spark.sql.files.openCostInBytes": str(256 << 10),
    }
    with unless_set(spark, settings):
        yield


@contextmanager
def short_stream_settings(
    spark: SparkSession,
    checkpoint: str,
    is_partitioned: bool,
    folders: Sequence[str] = (),
) -> Iterator[None]:
    """Temporarily apply settings that reduce streaming startup overhead.

    A stream started in this context keeps a copy of them. ``folders`` are its input directories.
    """
    # Otherwise a cached batch, however small, is written as one file per shuffle partition.
    settings = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}
    # For a small batch, opening a file in each of many partitions takes longer than writing rows.
    if is_partitioned:
        settings["spark.sql.adaptive.coalescePartitions.minPartitionSize"] = "64k"
    # Artifact isolation gives each stream its own class loader, forcing codegen on every run.
    if spark.sql("LIST JARS").isEmpty():
        settings["spark.sql.artifact.isolation.enabled"] = "false"
    # On a local filesystem, the default manager spawns several processes per checkpoint file.
    if qualify_path(spark, checkpoint).startswith("file:"):
        settings["spark.sql.streaming.checkpointFileManagerClass"] = (
            _FS_CHECKPOINT_MANAGER
        )
        # Listing 1,000 local directories on the driver is also faster than launching a job.
        settings[_LISTING_THRESHOLD_KEY] = "1000"
    # After listing its source, a stream looks up each file again for its batch and on restart. A
    # listing job returns about 0.5 KB per file and only pays off when lookups are remote requests.
    if folders and all(
        qualify_path(spark, folder).startswith("file:") for folder in folders
    ):
        settings[_LISTING_THRESHOLD_KEY] = str(2**31 - 1)
    with batched_listing(spark), parsing_splits(spark), unless_set(spark, settings):
        yield


@contextmanager
def unless_set(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply settings the caller has not set, and unset them when the last thread using them exits."""
    with _lock:
        managed_keys = [
            k
            for k in settings
            if _ref_counts[spark, k] or spark.conf.get(k, None) is None
        ]
        for key in managed_keys:
            _ref_counts[spark, key] += 1
            spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        with _lock:
            for key in managed_keys:
                _ref_counts[spark, key] -= 1
                if _ref_counts[spark, key] == 0:
                    del _ref_counts[spark, key]
                    spark.conf.unset(key)
