"""Run all configured feeds from a single entry point."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from quayside.sinks.table import Table
from quayside.streaming.feed import Feed
from quayside.streaming.ingest import ingest

log = logging.getLogger(__name__)


class FeedReport(NamedTuple):
    """Status and row counts for a single feed run. All counts are 0 if the run failed."""

    feed: str
    status: str
    rows_read: int = 0
    rows_inserted: int = 0
    rows_stored: int = 0
    error: str | None = None


def ingest_feeds(
    spark: SparkSession,
    feeds: Mapping[str, Feed],
    max_workers: int = 4,
    labels: Mapping[str, object] | None = None,
) -> list[FeedReport]:
    """Run each feed to completion and return its report. A failed feed does not stop the others.

    Up to ``max_workers`` tables are loaded concurrently. Feeds that share a target run sequentially
    in the given order. ``labels`` are stored with every feed's rows, as in :func:`quayside.ingest`.
    """
    names_by_target: dict[str, list[str]] = {}
    for name, feed in feeds.items():
        names_by_target.setdefault(feed.target.rstrip("/"), []).append(name)

    def run_sequentially(names: list[str]) -> list[FeedReport]:
        return [_run_feed(spark, name, feeds[name], labels or {}) for name in names]

    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_sequentially), names)
            for names in names_by_target.values()
        ]
    reports = {report.feed: report for future in futures for report in future.result()}
    return [reports[name] for name in feeds]


def _run_feed(
    spark: SparkSession, name: str, feed: Feed, labels: Mapping[str, object]
) -> FeedReport:
    try:
        count_before = _count_rows(feed.table(spark))
        run = ingest(spark, feed, labels=labels, count_rows=True).wait()
        count_after = _count_rows(run.table)
    except Exception as error:
        log.error("Feed %s failed: %s", name, error)
        return FeedReport(name, "failed", error=str(error))
    return FeedReport(
        name, "ok", run.rows_read, count_after - count_before, count_after
    )


def _count_rows(table: Table) -> int:
    return 0 if table.schema() is None else table.read().count()
