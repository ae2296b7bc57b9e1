"""Supply order jobs for CSV files that may be resent, modified or overwritten."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.quoting import column
from quayside.functions.times import EPOCH, timestamp_ntz_literal, add_micros
from quayside.jobs.archive import (
    RUN_TIMES,
    read_archive,
    split_into_runs,
    land_files,
    make_job_paths,
    replay,
)
from quayside.operators.columns import AUDIT_COLUMN, clean_columns
from quayside.operators.dedup import deduplicate
from quayside.operators.joins import split_by_match
from quayside.operators.sizes import repartition_small_scan
from quayside.sinks.files import put_files, write_files
from quayside.sources.delimited import (
    FIELDS,
    RECORDS_COLUMN,
    bind,
    read_records,
    split_files,
    split_records,
)
from quayside.sources.landing import read_seen_files
from quayside.streaming.feed import Feed, KeyMemory
from quayside.streaming.handlers import ReplaceOlder
from quayside.streaming.ingest import ingest

ORDER_SCHEMA = (
    "`Order Id` bigint, Station string, `ship-date` date, `Qty #` int, `Price/Unit %` double, "
    "`Note.` string, _source string"
)
ORDER_COLUMNS = ["Order_Id", "Station", "ship_date", "Qty", "PriceUnit", "Note"]
VERSION_ORDER = ["landed_at", "file_id"]

_VERSION_SCHEMA = (
    "file_path string, landed_at timestamp_ntz, file_id bigint, is_record boolean, "
    "Order_Id bigint, Station string, ship_date date, Qty int, PriceUnit double, Note string, "
    f"_source string, {AUDIT_COLUMN} timestamp"
)


def orders_feed(source: str, target: str) -> Feed:
    """Build an insert-only feed that deduplicates on order ID."""
    return Feed(source, target, keys=["Order Id"], schema=ORDER_SCHEMA)


def order_lines_feed(source: str, target: str) -> Feed:
    """Build a feed of distinct positive-quantity order lines with their total and age at load."""
    return Feed(
        source,
        target,
        schema=ORDER_SCHEMA,
        transform=_price_lines,
        key_memory=KeyMemory.TABLE,
    )


def order_versions_feed(source: str, target: str) -> Feed:
    """Build a feed that streams whole file versions and keeps the latest one's records per path.

    A version with no records is stored as a tombstone row with ``is_record`` set to false, so it
    still supersedes an older version that arrives out of order.
    """
    return Feed(
        source,
        target,
        keys=["file_path"],
        data_format="parquet",
        rescue=False,
        key_memory=KeyMemory.NONE,
        handler=ReplaceOlder(["file_path"], VERSION_ORDER, _parse_version_records),
        target_schema=_VERSION_SCHEMA,
        updatable=True,
    )


def ingest_csv_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest order files into a raw table, reading each path once and deduplicating on order ID.

    Depots resend orders, sometimes with changes, and the raw table must keep the first version
    received. Returns that table, including the run that inserted each order. Records with a missing
    or invalid ID are treated as a single order.
    """
    feed = orders_feed(*make_job_paths(spark, "orders"))
    for run_no, run_df in split_into_runs(
        read_archive(spark, data_dir, "order_files"), "landed_at"
    ):
        put_files(_get_latest_versions(run_df), feed.source)
        ingest(spark, feed, labels={"run_no": run_no}).wait()
    return feed.table(spark).read().select(*ORDER_COLUMNS, "_source", "run_no")


def ingest_with_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest order lines through a transform that filters them and derives totals and ages.

    An order may have several lines, so only identical lines count as duplicates. Returns each
    distinct line with a positive quantity, along with its total and its age in days at load time.
    """
    feed = order_lines_feed(*make_job_paths(spark, "order-lines"))
    files = read_archive(spark, data_dir, "order_files")
    table = replay(feed, files, "landed_at", land_files, RUN_TIMES)
    return table.read().select(*ORDER_COLUMNS, AUDIT_COLUMN, "Line_Total", "days_since")


def replace_overwritten_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest order records, replacing a file's rows whenever the file is overwritten.

    Use this when senders correct files in place. Returns all records from the latest version of
    each path, including duplicates. A version with no records clears the rows for its path.
    """
    feed = order_versions_feed(*make_job_paths(spark, "order-versions"))
    table = replay(feed, read_archive(spark, data_dir, "order_files"), "landed_at")
    return (
        table.read().filter("is_record").select("file_path", "file_id", *ORDER_COLUMNS)
    )


def scan_delimited_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all order files into typed records tagged with their source file ID.

    Records are not deduplicated. A field that is empty, missing or cannot be cast becomes null
    without affecting the rest of the record.
    """
    files = read_archive(spark, data_dir, "order_files").select("file_id", "file_text")
    return clean_columns(read_records(repartition_small_scan(files), ORDER_SCHEMA))


def scan_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the run that ingested each path, the file version it read and the record count.

    The stream emits each file's name and digest, which are matched against the landed files to
    identify the version. Spark reads no rows from empty files, so they appear only in the checkpoint.
    """
    source, target = make_job_paths(spark, "order-scan")
    feed = Feed(
        source, target, keys=["name"], data_format="binaryFile", prepare=_count_records
    )
    manifests, run_no_by_batch = [], []
    for run_no, run_df in split_into_runs(
        read_archive(spark, data_dir, "order_files"), "landed_at"
    ):
        manifest = write_files(_get_latest_versions(run_df), source)
        manifests.append(manifest.withColumn("run_no", F.lit(run_no)))
        run_no_by_batch += [run_no for _ in ingest(spark, feed).wait().batch_ids]

    seen_files = read_seen_files(spark, feed.progress_path("checkpoint")).select(
        F.substring_index("path", "/", -1).alias("name"),
        F.lit(run_no_by_batch).cast("array<int>")[F.col("batch_id")].alias("run_no"),
    )
    return (
        seen_files.join(feed.table(spark).read(), "name", "left")
        .withColumn("digest", F.coalesce("digest", F.sha2(F.lit(""), 256)))
        .join(reduce(DataFrame.union, manifests), ["name", "run_no", "digest"])
        .select(
            "file_path",
            "run_no",
            "file_id",
            F.zeroifnull("n_records").alias("n_records"),
        )
    )


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each path, ready to write, with the sender's modification time.

    Only version metadata is deduplicated, which avoids shuffling the contents of files that were
    never overwritten. Source paths can be arbitrary text, so each file is named by its path's hash.
    """
    version_ids = versions.select("file_path", *VERSION_ORDER)
    latest_ids = deduplicate(version_ids, ["file_path"], VERSION_ORDER, keep="last")
    superseded_ids = version_ids.join(latest_ids, "file_id", "left_anti")
    return split_by_match(versions, superseded_ids, ["file_id"])[1].select(
        F.concat(F.sha2("file_path", 256), F.lit(".csv")).alias("name"),
        F.col("file_text").alias("content"),
        F.sha2("file_text", 256).alias("digest"),
        "modified_at",
        "file_path",
        "file_id",
    )


def _price_lines(lines: DataFrame) -> DataFrame:
    load_date = add_micros(
        timestamp_ntz_literal(EPOCH), F.unix_micros(AUDIT_COLUMN)
    ).cast("date")
    derived_columns = {
        "Line Total": column("Qty #") * column("Price/Unit %"),
        "days-since": F.datediff(load_date, column("ship-date")),
    }
    return lines.filter(column("Qty #") > 0).withColumns(derived_columns)


def _parse_version_records(versions: DataFrame) -> DataFrame:
    files = versions.select("file_path", *VERSION_ORDER, "file_text", AUDIT_COLUMN)
    records = split_records(repartition_small_scan(files), keep_empty=True)
    records = records.withColumn("is_record", F.col(FIELDS).isNotNull())
    return clean_columns(bind(records, ORDER_SCHEMA))


def _count_records(files: DataFrame) -> DataFrame:
    decoded_files = files.select(
        F.substring_index("path", "/", -1).alias("name"),
        F.sha2("content", 256).alias("digest"),
        F.col("content").cast("string").alias("file_text"),
    )
    n_records = F.size(RECORDS_COLUMN).cast("bigint").alias("n_records")
    return split_files(decoded_files).select("name", "digest", n_records)
