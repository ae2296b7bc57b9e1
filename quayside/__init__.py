"""Incremental ingestion and publishing on stock Apache Spark."""

from quayside.operators.columns import clean_columns, stamp
from quayside.operators.dedup import deduplicate
from quayside.operators.promotion import Promotion
from quayside.plans.backfill import Backfill
from quayside.plans.chunks import Period, split_ranges
from quayside.serving.views import ServingView
from quayside.sinks.table import Table, UpdatableTable
from quayside.sources.landing import DelimitedFiles, JsonLines, SparkFiles
from quayside.streaming.feed import Feed, KeyMemory
from quayside.streaming.ingest import IngestRun, ingest
from quayside.streaming.many_feeds import ingest_feeds
from quayside.streaming.migration import compact_feed, widen_feed

__all__ = [
    "Backfill",
    "DelimitedFiles",
    "Feed",
    "IngestRun",
    "JsonLines",
    "KeyMemory",
    "Period",
    "Promotion",
    "ServingView",
    "SparkFiles",
    "Table",
    "UpdatableTable",
    "clean_columns",
    "compact_feed",
    "deduplicate",
    "ingest",
    "ingest_feeds",
    "split_ranges",
    "stamp",
    "widen_feed",
]
