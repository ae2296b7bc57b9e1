"""Tests for ingestion that tracks progress per delivery rather than per file."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from quayside import Feed, ingest
from quayside.sources.deliveries import DeliveryLog
from quayside.sources.landing import SparkFiles
from tests.compare import assert_rows_equal


@pytest.fixture
def feed(tmp_path, target):
    return Feed(
        str(tmp_path / "the [landing] ø"), target, schema="k bigint", by_delivery=True
    )


def deliver(spark, feed, keys_by_path):
    with DeliveryLog(spark, feed.source).receiving() as delivery_dir:
        for relative_path, key in keys_by_path.items():
            Path(delivery_dir, relative_path).parent.mkdir(exist_ok=True)
            Path(delivery_dir, relative_path).write_text(f"k\n{key}\n")


def load(spark, feed):
    return ingest(spark, feed, count_rows=True).wait()


def test_skips_incomplete_delivery_and_retries_failed_load(spark, feed):
    def fail_batch(batch_df, table, batch_id):
        raise OSError("the load broke off")

    with pytest.raises(OSError), DeliveryLog(
        spark, feed.source
    ).receiving() as delivery_dir:
        Path(delivery_dir, "a.csv").write_text("k\n0\n")
        raise OSError("the copy broke off")
    assert load(spark, feed).query is None
    deliver(spark, feed, {"a.csv": 1})
    with pytest.raises(StreamingQueryException, match="the load broke off"):
        load(spark, replace(feed, handler=fail_batch))
    deliver(spark, feed, {"a.csv": 2})
    assert_rows_equal(load(spark, feed).table.read().select("k"), [(1,), (2,)])


def test_discovers_partition_columns_across_pending_deliveries(spark, feed):
    deliver(spark, feed, {"site=a/1.csv": 1})
    load(spark, feed)
    deliver(spark, feed, {"line=7/1.csv": 1})
    deliver(spark, feed, {"site=a/1.csv": 1, "site=b/1.csv": 1})
    stored_df = load(spark, feed).table.read().select("k", "site", "line")
    assert_rows_equal(stored_df, [(1, "a", None), (1, "b", None), (1, None, 7)])


@pytest.mark.parametrize("data_format", ["json", "parquet", SparkFiles("orc")])
def test_loads_non_csv_deliveries(spark, landing, target, data_format):
    feed = Feed(str(landing), target, data_format=data_format, by_delivery=True)
    with DeliveryLog(spark, feed.source).receiving() as delivery_dir:
        spark.range(3).write.save(
            delivery_dir, getattr(data_format, "name", data_format), "append"
        )
    deliver(spark, feed, {})
    assert_rows_equal(load(spark, feed).table.read().select("id"), [(0,), (1,), (2,)])


@pytest.mark.parametrize(
    "per_file",
    [
        {"max_files_per_batch": 5},
        {"max_bytes_per_batch": 5},
        {"key_memory": "state"},
        {"options": {"latestFirst": "true"}},
    ],
)
def test_rejects_options_that_require_per_file_streaming(feed, per_file):
    with pytest.raises(ValueError, match="by_delivery rules out"):
        replace(feed, **per_file).check()
