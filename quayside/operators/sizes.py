"""Estimate DataFrame sizes from Spark's file-based plan statistics, without running a job."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Minimum file split size that Spark assigns to a scan task.
_MIN_SPLIT_BYTES = 4 << 20


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, as shown by ``df.explain("cost")``."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def can_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is within the session's broadcast threshold."""
    conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_bytes(df) <= conf.autoBroadcastJoinThreshold()


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan that is too small to use every core, ahead of expensive per-row work.

    Even a megabyte of compressed text takes seconds to parse. Larger scans are returned unchanged.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    is_small = estimate_size_bytes(df) < n_cores * _MIN_SPLIT_BYTES // 2
    return df.repartition(n_cores) if is_small else df
