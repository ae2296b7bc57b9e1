"""Tests that common inputs are ingested without data loss, corruption or duplication."""

import gzip
import json
import shutil
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from quayside import Feed, KeyMemory, SparkFiles, compact_feed, ingest, ingest_feeds
from quayside.functions import json_values
from quayside.jobs import reading_handlers
from quayside.jobs.archive import read_archive, land_rows
from quayside.settings import WHOLE_FILE_BYTES
from quayside.sources.exact_text import READ_OPTIONS, WRITE_OPTIONS
from quayside.sources.json_lines import read_objects
from quayside.streaming.batches import KeyLedger
from tests.compare import assert_rows_equal, collect_rows
from tests.test_ingest import load


@pytest.fixture
def feed(landing, target):
    return Feed(str(landing), target, ["k"])


def test_inferred_schema_accepts_larger_ids_in_later_files(spark, feed):
    load(spark, feed, {"a": "k,at,ok\n1,2024-01-01 10:00:00,true"})
    large_id_lines = "".join(
        f"\n{3_000_000_000 + n},2024-03-10T02:30:00,FALSE" for n in range(100)
    )
    target_df = load(spark, feed, {"b": "k,at,ok" + large_id_lines})
    counts_df = target_df.groupBy("at", "ok").agg(F.count_distinct("k"))
    first_ts = datetime(2024, 1, 1, 10)
    later_ts = datetime(2024, 3, 10, 2, 30)
    assert_rows_equal(counts_df, [(first_ts, True, 1), (later_ts, False, 100)])


def test_ids_exceeding_64_bits_remain_distinct(spark, feed):
    ids = [str(10**20 + i) for i in range(3)]
    assert_rows_equal(
        load(spark, feed, {"a": "\n".join(["k", *ids])}).select("k"), list(zip(ids))
    )


@pytest.mark.parametrize("require_key", [False, True])
def test_quarantines_rows_when_key_cast_fails(spark, feed, require_key):
    feed = replace(feed, column_types={"k": "bigint"}, require_key=require_key)
    target_df = load(spark, feed, {"a": "k,v\n1,a\nx,b\ny,c\n,d"})
    assert_rows_equal(target_df.select("k"), [(1,)] if require_key else [(1,), (None,)])
    expected = [("b", '{"k":"x"}'), ("c", '{"k":"y"}')] + [("d", None)] * require_key
    assert_rows_equal(feed.set_aside(spark).read().select("v", "_rescued"), expected)


def test_reads_json_string_over_twenty_million_characters(spark):
    line = F.concat(
        F.lit('{"v": "'), F.repeat(F.lit("x"), F.col("id").cast("int")), F.lit('"}')
    )
    lines_df = spark.range(20_000_100, 20_000_101, 1, 1).select(line.alias("line_text"))
    assert_rows_equal(
        read_objects(lines_df, "v string").select(F.length("v")), [(20_000_100,)]
    )


def test_long_json_lines_parse_like_short_lines_and_raise_over_size_limit(
    spark, monkeypatch
):
    # The malformed lines are synthetic test data.
    texts = [
        '{"v": [1, 1.50]}',
        '{"v": NaN}',
        "{'v': 1}",
        '{"v": 1} x',
        '{"v"',
        '{"v":1,"v":2}',
    ]
    lines_df = spark.range(1).select(F.explode(F.lit(texts)).alias("line_text"))
    expected = collect_rows(read_objects(lines_df, "v string"))
    monkeypatch.setattr(json_values, "_SHORT_LINE_BYTES", 0)
    assert_rows_equal(read_objects(lines_df, "v string"), expected)
    monkeypatch.setattr(json_values, "_MAX_LINE_BYTES", 5)
    with pytest.raises(PySparkException, match="more than 5 bytes"):
        read_objects(lines_df, "v string").collect()


@pytest.mark.parametrize(
    "encoding", ["utf-8-sig", "ISO-8859-1", "windows-1252", "UTF-16"]
)
def test_encoding_applies_to_small_large_and_compressed_files(
    spark, feed, landing, encoding
):
    value = "å€ਅĀ\r\n水".encode(encoding, "replace").decode(encoding)
    small_csv, large_csv, gzip_csv = (
        f'k,ø\n{k},"{value}"\n' + "\n" * 99 * (k == 1) for k in range(3)
    )
    (landing / "small").write_bytes(small_csv.encode(encoding))
    (landing / "large").write_bytes(large_csv.encode(encoding))
    (landing / "packed.gz").write_bytes(gzip.compress(gzip_csv.encode(encoding)))
    session = spark.newSession()
    session.conf.set(WHOLE_FILE_BYTES.key, 90)
    feed = replace(feed, schema="k int, `ø` string", options={"encoding": encoding})
    target_df = load(session, feed)
    assert_rows_equal(
        target_df.select("k", "ø", "_rescued"), [(k, value, None) for k in range(3)]
    )


@pytest.mark.parametrize(
    ("changes", "message"),
    [
        ({"options": {"quote": "'"}}, "SparkFiles"),
        ({"options": {"encoding": "no such"}}, "encoding"),
        ({"options": {"encoding": "shift_jis"}}, "encoding"),
        ({"options": {"multiLine": "true"}, "data_format": "json"}, "SparkFiles"),
        ({"key_memory": "state", "data_format": "parquet"}, "rescue=False"),
    ],
)
def test_rejects_unsupported_options(spark, feed, changes, message):
    with pytest.raises(ValueError, match=message):
        ingest(spark, replace(feed, schema="k int", **changes))
    assert not Path(feed.target).exists()


def test_passes_delimiter_and_options_to_native_csv_reader(spark, feed):
    feed = replace(
        feed, data_format=SparkFiles("csv"), delimiter=";", options={"quote": "'"}
    )
    assert_rows_equal(
        load(spark, feed, {"a": "k;v\n1;'a;b'"}).select("k", "v"), [(1, "a;b")]
    )


@pytest.mark.parametrize(
    ("data_format", "text"),
    [("csv", "k\n1"), ("json", '{"k": 1}'), (SparkFiles("csv"), "k\n1")],
)
def test_default_key_includes_discovered_partition_columns(
    spark, landing, target, data_format, text
):
    feed = Feed(str(landing / "not=a column"), target, data_format=data_format)
    load(spark, feed, {"day=2024-01-01/a": text, "day=2024-01-02/a=b": text})
    target_df = load(spark, feed, {"day=soon/the unit=m%2Fs +%25/a": text, "a": text})
    dated_rows = [(1, date(2024, 1, 1), None), (1, date(2024, 1, 2), None)]
    undated_rows = [(1, None, "m/s +%"), (1, None, None)]
    assert_rows_equal(
        target_df.select("k", "day", "the_unit"), dated_rows + undated_rows
    )
    if "_rescued" in target_df.columns:
        assert_rows_equal(target_df.select("_rescued").dropna(), [('{"day":"soon"}',)])


@pytest.mark.parametrize("memory", [KeyMemory.TABLE, KeyMemory.LEDGER])
def test_empty_partition_key_is_deduplicated_and_preserved(spark, feed, memory):
    feed = replace(feed, data_format="json", partition_by=["k"], key_memory=memory)
    for name in "ab":
        target_df = load(spark, feed, {name: '{"k": ""}\n{"k": null}\n{"k": "007"}'})
    for df in (target_df, spark.read.parquet(feed.target)):
        assert_rows_equal(df.select("k"), [("",), (None,), ("007",)])


@pytest.mark.parametrize("name", ["parquet", "orc", "xml"])
def test_rescues_schema_drift_within_batch_of_typed_files(spark, feed, name):
    for values in [f"{-(2**63)}L k, 5 n", "'6' n, 2 k", "3 k, 'x' n, true new"]:
        writer = spark.sql(f"SELECT {values}").write.options(
            **WRITE_OPTIONS.get(name, {})
        )
        writer.save(feed.source, name, "append")
    feed = replace(feed, data_format=name, options=READ_OPTIONS.get(name, {}))
    rows = collect_rows(load(spark, replace(feed, schema="k bigint, n int")))
    actual = {k: (n, json.loads(rescued or "{}")) for k, n, rescued, _ in rows}
    assert actual == {
        -(2**63): (5, {}),
        2: (6, {}),
        3: (None, {"n": "x", "new": "true"}),
    }


def test_checkpoint_loss_does_not_double_count_daily_totals(
    spark, data_root, landing, target
):
    feed = reading_handlers.daily_totals_feed(str(landing), target)
    land_rows(
        read_archive(spark, str(data_root / "sf0.001"), "readings").limit(50),
        feed.source,
    )
    totals = collect_rows(load(spark, feed, labels={"run_no": 1}))
    shutil.rmtree(feed.progress_path("checkpoint"))
    assert_rows_equal(load(spark, feed, labels={"run_no": 2}), totals)


def test_compacts_plain_target_and_seen_key_store(spark, feed):
    feed = replace(
        feed, keys=["k", "day"], partition_by=["day"], key_memory=KeyMemory.LEDGER
    )
    for k in (1, 2):
        load(spark, feed, {str(k): f"k,day\n{k},2024-01-01"})
    assert compact_feed(spark, feed) == 4
    assert (
        KeyLedger(spark, feed)
        .table.read()
        .select(F.input_file_name())
        .distinct()
        .count()
        == 1
    )
    target_df = load(spark, feed, {"3": "k,day\n1,2024-01-01\n3,2024-01-01"})
    assert_rows_equal(target_df.select("k"), [(1,), (2,), (3,)])


def test_ingest_feeds_passes_run_number_to_each_feed(spark, data_root, landing, target):
    land_rows(
        read_archive(spark, str(data_root / "sf0.001"), "readings").limit(50),
        str(landing),
    )
    factories = reading_handlers.corrections_feed, reading_handlers.daily_totals_feed
    feeds = {
        factory.__name__: factory(str(landing), f"{target} {factory.__name__}")
        for factory in factories
    }
    reports = ingest_feeds(spark, feeds, labels={"run_no": 7})
    assert all(report.status == "ok" and report.rows_stored for report in reports)
