"""Multi-run ingestion tests: redelivery, corrections, schema drift, crashes and checkpoint loss."""

import gzip
import json
import os
import threading
from dataclasses import replace
from datetime import datetime, timezone
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from quayside import (
    Feed,
    KeyMemory,
    Promotion,
    ServingView,
    ingest,
    ingest_feeds,
    widen_feed,
)
from quayside.settings import WHOLE_FILE_BYTES
from quayside.sources.exact_text import READ_OPTIONS, WRITE_OPTIONS
from quayside.sources.landing import DelimitedFiles, SparkFiles, read_seen_files
from tests.compare import assert_rows_equal, collect_rows

PERSISTENT_KEY_STORES = [KeyMemory.TABLE, KeyMemory.LEDGER, KeyMemory.STATE]


@pytest.fixture
def feed(landing, target):
    return Feed(str(landing), target, ["k"], schema="k int, v string")


def load(spark, feed, files=None, **kwargs):
    """Write files to the landing directory, run the feed to completion and read the target."""
    for name, text in (files or {}).items():
        path = Path(feed.source, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text)
    return ingest(spark, feed, **kwargs).wait().table.read()


@pytest.mark.parametrize("memory", PERSISTENT_KEY_STORES)
def test_ignores_redelivered_keys_and_file_paths(spark, feed, memory):
    feed = replace(feed, key_memory=memory)
    load(spark, feed, {"a.csv": "k,v\n1,a\n,n\n,n"})
    target_df = load(
        spark, feed, {"day 2/b.csv": "v,k\nchanged,1\nb,2\nlater,", "a.csv": "k,v\n9,z"}
    )
    assert_rows_equal(target_df.select("k", "v"), [(1, "a"), (2, "b"), (None, "n")])


def test_defaults_infer_schema_once_and_deduplicate_on_business_columns(
    spark, landing, target
):
    feed = Feed(str(landing), target)
    assert ingest(spark, feed).wait().query is None
    assert not Path(target).exists()

    start_time = datetime.now(timezone.utc)
    load(spark, feed, {"a": "Order Id,-n,Price/Unit %,_source\n1,1,1.5,x\n1,1,1.5,y"})
    target_df = load(
        spark, feed, {"b": "Order Id,-n,Price/Unit %,new\n1,2,2,z\n1,1,1.50,z"}
    )
    assert ingest(spark, feed).wait().keys == ["Order Id", "-n", "Price/Unit %"]
    assert target_df.dtypes == [
        *[
            ("Order_Id", "bigint"),
            ("_n", "bigint"),
            ("PriceUnit", "double"),
            ("_source", "string"),
        ],
        *[("_rescued", "string"), ("etl_createat", "timestamp")],
    ]
    expected = [(1, 1, 1.5, "y", None), (1, 2, 2.0, None, '{"new":"z"}')]
    assert_rows_equal(spark.read.parquet(target).drop("etl_createat"), expected)
    first, second = sorted(
        time for (time,) in collect_rows(target_df.select("etl_createat"))
    )
    assert start_time < first < second < datetime.now(timezone.utc)


def test_explicit_schema_creates_table_before_files_arrive(spark, feed):
    load(spark, feed)
    assert spark.read.parquet(feed.target).columns == [
        "k",
        "v",
        "_rescued",
        "etl_createat",
    ]


@pytest.mark.parametrize(
    ("changes", "message"),
    [
        ({"keys": []}, "at least one column"),
        ({"keys": "k"}, "list of column names"),
        ({"keys": ["missing"]}, "not among"),
        ({"keys": None, "schema": "_only int"}, "at least one column"),
        ({"schema": "k int, `k.` int"}, "empty or collide"),
        ({"key_memory": "state", "order_by": ["v"]}, "state store"),
    ],
)
def test_rejects_invalid_feed_before_writing(spark, feed, changes, message):
    with pytest.raises(ValueError, match=message):
        ingest(spark, replace(feed, **changes))
    assert not Path(feed.target).exists()


def test_ingests_old_empty_and_compressed_files(spark, feed, landing):
    load(spark, feed, {"new.csv": "k\n1"})
    (landing / "old.csv.gz").write_bytes(gzip.compress(b"k\n2"))
    os.utime(landing / "old.csv.gz", (0, 0))
    assert_rows_equal(load(spark, feed, {"empty.csv": ""}).select("k"), [(1,), (2,)])
    seen_files_df = read_seen_files(spark, feed.progress_path("checkpoint"))
    assert_rows_equal(
        seen_files_df.select(F.substring_index("path", "/", -1), "batch_id"),
        [("new.csv", 0), ("old.csv.gz", 1), ("empty.csv", 1)],
    )


def test_reads_large_files_in_blocks_alongside_small_files(spark, landing, target):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 200)
    session.conf.set(WHOLE_FILE_BYTES.key, 100)
    text = "value;block\r\n" + "".join(f'{i};"two\r\nlines"\r\n' for i in range(50))
    files = {"a": "header", "b [1]*{x,y} 100%": text, "c": "block;value\nsmall;50"}
    feed = Feed(
        str(landing), target, data_format=DelimitedFiles(";", path_column="_file")
    )
    target_df = load(session, feed, files)
    expected = [(i, "two\r\nlines", None) for i in range(50)] + [(50, "small", None)]
    assert_rows_equal(target_df.select("value", "block", "header"), expected)
    assert target_df.select("_file").distinct().count() == 2
    assert load(session, feed, {"d": text + "51;last"}).count() == 52


@pytest.mark.parametrize("updatable", [True, False])
@pytest.mark.parametrize(
    ("data_format", "first", "second"),
    [
        ("csv", "k,n\n1,5", "k,N,n,fw-version\n1,,,resent\n2,7,x,v2"),
        ("json", '{"k": 1, "n": 5}', '{"k": 2, "N": 7, "n": "x", "fw-version": "v2"}'),
    ],
)
def test_schema_evolution_adds_new_columns(
    spark, feed, data_format, first, second, updatable
):
    options = {
        "data_format": data_format,
        "updatable": updatable,
        "add_new_columns": True,
    }
    feed = replace(feed, schema=None, **options)
    load(spark, feed, {"a": first})
    target_df = load(spark, feed, {"b": second})
    view_df = ServingView(spark, feed.target).keep_stored_types().read()
    expected = [(1, 5, None, None, None), (2, None, 7, "v2", '{"n":"x"}')]
    for df in (target_df, view_df):
        assert_rows_equal(
            df.select("k", "n", "N_2", "fw_version", "_rescued"), expected
        )
    assert feed.pinned_schema(spark).get().names == ["k", "n", "N_2", "fw-version"]


@pytest.mark.parametrize("memory", [KeyMemory.TABLE, KeyMemory.LEDGER])
def test_default_key_includes_new_columns(spark, feed, memory):
    feed = replace(feed, keys=None, add_new_columns=True, key_memory=memory)
    load(spark, feed, {"a": "k,v\n1,a"})
    load(spark, feed, {"b": "k,v,w\n1,a,\n1,a,new"})
    target_df = load(spark, feed, {"c": "k,v,w\n1,a,new"})
    assert_rows_equal(
        target_df.select("k", "v", "w"), [(1, "a", None), (1, "a", "new")]
    )


def test_infers_json_schema_and_rescues_schema_drift(spark, landing, target):
    feed = Feed(str(landing), target, ["the-id"], "json")
    # The truncated line is synthetic test data.
    load(
        spark, feed, {"a": '{"the-id": 1, "value": {"x y": [1.5]}}\n{"the-id": 2, "val'}
    )
    target_df = load(spark, feed, {"b": '{"the-id": 3, "value": "gone", "new": [1]}'})
    expected = [(1, {"x y": [1.5]}, None), (3, None, '{"new":[1],"value":"gone"}')]
    assert_rows_equal(target_df.drop("etl_createat"), expected)


def test_infers_writable_schema_for_irregular_json(spark, landing, target):
    records = [
        {
            "a": 1,
            "A": "x",
            "empty": {},
            "mixed": 1,
            "n": [{"v": 1}],
            "twins": {"t": 1, "T": 2},
        },
        {
            "a": 2,
            "list": [],
            "mixed": [True],
            "n": [{"v": 0.5, "a`b": None}],
            "null": None,
        },
    ]
    feed = Feed(str(landing), target, data_format="json")
    target_df = load(spark, feed, {"f": "\n".join(map(json.dumps, records))}).drop(
        "etl_createat"
    )
    assert target_df.columns == "A a_2 empty list mixed n null twins _rescued".split()
    assert_rows_equal(
        target_df,
        [
            ("x", 1, "{}", None, "1", [(None, 1.0)], None, '{"T":2,"t":1}', None),
            (None, 2, None, [], "[true]", [(None, 0.5)], None, None, None),
        ],
    )


@pytest.mark.parametrize("name", ["csv", "json", "xml", "orc", "parquet"])
def test_values_round_trip_in_every_format(spark, landing, target, name):
    texts = [
        None,
        "",
        " ",
        " a ",
        'q"<&>,\\',
        "x\ny",
        "x\r\ny\r",
        "\t",
        "水😀",
        "NULL",
        "#",
    ]
    source_df = spark.range(1).select(
        F.posexplode(F.lit(texts)).alias("k", "v"),
        F.expr("TIMESTAMP_NTZ '2024-03-10 02:30:00.000001' AS at"),
        F.expr("TIMESTAMP '2024-11-03 06:30:00.000001Z' AS instant"),
        F.expr("CAST(-0.0001 AS decimal(8,4)) AS gain"),
    )
    source_df.write.save(str(landing), name, "append", **WRITE_OPTIONS.get(name, {}))
    data_format = SparkFiles("csv") if name == "csv" else name
    options = READ_OPTIONS.get(name, {})
    feed = Feed(
        str(landing),
        target,
        ["k"],
        data_format,
        schema=source_df.schema,
        options=options,
    )
    assert_rows_equal(
        load(spark, feed).select(*source_df.columns), collect_rows(source_df)
    )


def test_transform_receives_source_column_names_and_ingestion_timestamp(spark, feed):
    def transform(df):
        return df.filter("`the v` != 'skip'").withColumn(
            "load-year", F.year("etl_createat")
        )

    feed = replace(
        feed, keys=["the k"], schema="`the k` int, `the v` string", transform=transform
    )
    load(spark, feed, {"a": "the k,the v\n1,skip\n2,b"}, clock=datetime(2001, 6, 1))
    target_df = load(
        spark, feed, {"b": "the k,the v\n1,again\n3,c"}, clock=datetime(2002, 6, 1)
    )
    assert_rows_equal(
        target_df.select("the_k", "the_v", "load_year"),
        [(2, "b", 2001), (3, "c", 2002)],
    )


@pytest.mark.parametrize(
    ("memory", "second_batch"),
    [
        (None, [2]),
        (KeyMemory.STATE, [2]),
        (KeyMemory.BATCH, [1, 2]),
        (KeyMemory.NONE, [1, 2, 2]),
    ],
)
def test_batch_handler_replaces_default_table_write(spark, feed, memory, second_batch):
    calls = []

    def handler(batch_df, table, batch_id):
        calls.append(
            (
                batch_id,
                sorted(row.k for row in batch_df.collect()),
                table.read().count(),
            )
        )

    feed = replace(feed, handler=handler, key_memory=memory)
    load(spark, feed, {"a": "k\n1"})
    load(spark, feed, {"b": "k\n1\n2\n2"})
    assert calls == [(0, [1], 0), (1, second_batch, 0)]


def test_state_is_committed_when_handler_does_not_consume_batch(spark, feed):
    feed = replace(feed, key_memory=KeyMemory.STATE)
    load(spark, replace(feed, handler=lambda *_: None), {"a": "k\n1"})
    assert_rows_equal(load(spark, feed, {"b": "k\n1\n2"}).select("k"), [(2,)])


@pytest.mark.parametrize(
    ("memory", "null_safe", "n_null_rows"),
    [*((memory, True, 1) for memory in PERSISTENT_KEY_STORES), (None, False, 2)],
)
def test_crash_after_write_does_not_duplicate_matching_keys(
    spark, feed, memory, null_safe, n_null_rows
):
    def append_then_fail(batch_df, table, batch_id):
        table.append(batch_df)
        raise RuntimeError("power cut")

    feed = replace(feed, key_memory=memory, null_safe=null_safe)
    with pytest.raises(StreamingQueryException, match="power cut"):
        load(spark, replace(feed, handler=append_then_fail), {"a": "k,v\n1,a\n,n"})
    restarted_run = ingest(spark, feed).wait()
    assert restarted_run.batch_ids == [0]
    assert_rows_equal(
        restarted_run.table.read().select("k"), [(1,)] + [(None,)] * n_null_rows
    )


def test_backlog_processing_respects_max_files_per_batch(large_spark, feed, landing):
    for i in range(5):
        (landing / str(i)).write_text(f"k\n{i}\n{i + 1}")
    run = ingest(
        large_spark, replace(feed, max_files_per_batch=2), count_rows=True
    ).wait()
    assert (run.batch_ids, run.rows_read) == ([0, 1, 2], 10)
    assert_rows_equal(run.table.read().select("k"), [(i,) for i in range(6)])


def test_ingest_does_not_modify_session_config(spark, feed):
    original_conf = spark.conf.getAll
    load(spark, replace(feed, partition_by=["v"]), {"a": "k,v\n1,a"})
    assert spark.conf.getAll == original_conf


def test_ingest_starts_non_blocking_query_in_caller_session(spark, feed, landing):
    release_handler = threading.Event()
    (landing / "a").write_text("k\n1")
    run = ingest(spark, replace(feed, handler=lambda *_: release_handler.wait(60)))
    active_query_ids = [query.id for query in spark.streams.active]
    (landing / "too late").write_text("k\n2")
    release_handler.set()
    assert run.query.id in active_query_ids
    assert run.wait().batch_ids == [0]


def test_feeds_load_shared_table_sequentially_and_isolate_failures(
    spark, feed, landing, tmp_path
):
    feeds = {"broken": replace(feed, keys=[])}
    for name, text in {"first": "k\n1\n1\n2", "second": "k\n2\n3"}.items():
        (landing / name).write_text(text)
        feeds[name] = replace(
            feed, options={"pathGlobFilter": name}, progress=str(tmp_path / name)
        )
    assert ingest_feeds(spark, feeds) == [
        ("broken", "failed", 0, 0, 0, "a key needs at least one column"),
        ("first", "ok", 3, 2, 2, None),
        ("second", "ok", 2, 1, 3, None),
    ]


def test_widen_feed_backfills_rows_and_applies_schema_to_new_files(spark, feed):
    feed = replace(feed, schema="k int, n int", updatable=True)
    load(
        spark, feed, {"a": "k,n,fw version,N\n1,3000000000,007,\n2,5,,6\n3,,,7\n4,x,,8"}
    )
    promotions = [
        Promotion("n", LongType(), aliases=["N"]),
        Promotion("fw version", StringType()),
    ]
    for _ in range(2):
        widen_feed(spark, feed, promotions)
    target_df = load(spark, feed, {"b": "k,n,fw version\n5,4000000000,08"})
    assert_rows_equal(
        target_df.select("k", "n", "fw_version", "_rescued"),
        [
            (1, 3_000_000_000, "007", None),
            (2, 5, None, '{"N":"6"}'),
            (3, 7, None, None),
            (4, None, None, '{"N":"8","n":"x"}'),
            (5, 4_000_000_000, "08", None),
        ],
    )
