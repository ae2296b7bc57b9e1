"""Feed maintenance between loads: schema widening and small-file compaction."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession

from quayside.operators.promotion import (
    Promotion,
    promote_rescued_columns,
    widen_schema,
)
from quayside.streaming.batches import KeyLedger
from quayside.streaming.feed import Feed


def widen_feed(
    spark: SparkSession, feed: Feed, promotions: Sequence[Promotion]
) -> None:
    """Promote rescued values to columns in a feed's tables and pin the widened schema.

    Source files are not reread and the checkpoint is preserved. Run this between loads, and rerun
    it if it is interrupted.
    """
    pinned_schema = feed.pinned_schema(spark)
    schema = pinned_schema.get()
    if schema is None:
        raise ValueError(f"{feed.target} is not the target of a feed that has run")
    for table in (feed.table(spark), feed.set_aside(spark)):
        if table.schema():
            table.rewrite(lambda df: promote_rescued_columns(df, promotions))
    pinned_schema.save(widen_schema(schema, promotions))


def compact_feed(spark: SparkSession, feed: Feed) -> int:
    """Compact a feed's target and auxiliary tables and return the number of small files found."""
    tables = feed.table(spark), KeyLedger(spark, feed).table, feed.set_aside(spark)
    return sum(table.compact() for table in tables if table.schema())
