"""Size thresholds used to choose an execution strategy.

Each is a Spark config, so it can be tuned per cluster without code changes. None of them affects
results.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer Spark session config with a default value."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# A key with at least this many rows is treated as skewed and spread across multiple tasks.
HOT_KEY_ROWS = Setting("spark.quayside.hotKeyRows", 50_000)

# Maximum number of keys a batch may broadcast to prefilter a large table. They are sent as a Bloom
# filter, whose size in bytes also never exceeds this value.
BROADCAST_KEYS = Setting("spark.quayside.broadcastKeys", 64_000_000)

# Maximum Bloom filter size in bytes, regardless of key count. Each use in a plan is rebroadcast,
# which takes several times that memory. A batch with more keys than this uses a shuffle join.
FILTER_BYTES = Setting("spark.quayside.filterBytes", 4 << 20)

# Up to this size, a full table scan or rewrite is cheaper than pruning.
# Keys with a regular pattern compress to one byte per row, so this can be millions of rows.
SMALL_TABLE_BYTES = Setting("spark.quayside.smallTableBytes", 8 << 20)

# Delimited files up to this size are read whole; larger files are split across tasks.
WHOLE_FILE_BYTES = Setting("spark.quayside.wholeFileBytes", 16 << 20)

SHUFFLE_PARTITIONS = Setting("spark.sql.shuffle.partitions", 200)
