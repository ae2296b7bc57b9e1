"""Incrementally ingest new files and write rows with previously unseen keys."""

from __future__ import annotations

import logging
import threading
from collections.abc import Mapping
from contextlib import ExitStack
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import DataType, DoubleType, StringType, StructType

from quayside.functions.keys import all_not_null
from quayside.functions.names import clean_name
from quayside.functions.quoting import column, quote_identifiers
from quayside.operators.columns import AUDIT_COLUMN, clean_columns, stamp
from quayside.operators.dedup import resolve_dedup_keys, deduplicate
from quayside.operators.joins import should_prefilter
from quayside.session import batched_listing, short_stream_settings
from quayside.sources.deliveries import DeliveryLog
from quayside.sources.folders import with_partition_columns
from quayside.sources.landing import DelimitedFiles, JsonLines
from quayside.sources.schema import (
    RESCUE_COLUMN,
    as_schema,
    create_empty_df,
    schema_from_source,
    source_name,
    with_new_columns,
)
from quayside.storage import cached, exists, make_directory
from quayside.streaming.batches import KeyLedger, get_idempotency_token
from quayside.streaming.feed import Feed, KeyMemory

log = logging.getLogger(__name__)


def ingest(
    spark: SparkSession,
    feed: Feed,
    *,
    clock: datetime | None = None,
    labels: Mapping[str, object] | None = None,
    count_rows: bool = False,
    replay: bool = False,
) -> IngestRun:
    """Start ingesting the files that previous runs of ``feed`` have not processed.

    The run resumes from the checkpoint, retries any incomplete batch, and stops once the backlog
    is processed. Late rows are never dropped. This function returns as soon as the backlog is
    listed; files that arrive afterwards are picked up by the next run.

    Args:
        clock: The audit timestamp for this run's rows. Defaults to each batch's processing time.
        labels: Constant columns to add to this run's rows, such as a scheduler's run ID.
        count_rows: Whether to populate ``rows_read``, which scans the new files a second time.
        replay: Allows a feed to start after checkpoint loss, even though its handler would
            reprocess rows.
    """
    run = IngestRun(spark, feed, clock, labels or {}, count_rows)
    run.start(replay)
    return run


class IngestRun:
    """A single run of a feed.

    Attributes:
        table: The target table.
        keys: The resolved key columns, by source name.
        query: The streaming query, or ``None`` if the feed is awaiting its schema or first delivery.
        batch_ids: The IDs of the batches written by this run.
        rows_read: The number of input rows in those batches, if counted.
    """

    def __init__(
        self,
        spark: SparkSession,
        feed: Feed,
        clock: datetime | None,
        labels: Mapping[str, object],
        count_rows: bool,
    ) -> None:
        feed.check()
        self.table = feed.table(spark)
        self.keys = (
            [] if feed.keys is None else resolve_dedup_keys(feed.keys, feed.keys)
        )
        self.query: StreamingQuery | None = None
        self.batch_ids: list[int] = []
        self.rows_read = 0
        self._spark = spark
        self._feed = feed
        self._clock = clock
        self._labels = labels
        self._count_rows = count_rows
        self._format = feed.landing_format()
        self._deliveries = DeliveryLog(spark, feed.source) if feed.by_delivery else None
        self._pinned = feed.pinned_schema(spark)
        self._schema = StructType()
        self._has_listed = threading.Event()

    def start(self, replay: bool = False) -> None:
        """Start the run, validating the feed against its schema before writing anything."""
        feed = self._feed
        saved_schema = self._pinned.get()
        if not replay:
            self._refuse_to_repeat()
        if self._deliveries and not self._deliveries.has_any():
            log.warning("No delivery is recorded in %s yet", feed.source)
            return
        with batched_listing(self._spark):
            if not (file_schema := saved_schema or self._first_schema()):
                log.info("Nothing in %s shows a schema yet", feed.source)
                return
            self._schema = file_schema
            for folder in self._folders_to_load():
                self._schema = with_partition_columns(
                    self._schema, self._reader(), folder
                )

        stream_df, raw_schema = self._open_stream()
        if not (saved_schema and self.keys and self.table.schema()):
            self._set_up(self._source_rows(create_empty_df(self._spark, raw_schema)))
        if not saved_schema:
            self._pinned.save(self._schema)
        elif self._schema != saved_schema:
            self._widen(raw_schema)
        if self._memory is KeyMemory.STATE:
            df = self._format.stream_rows(
                self._stream_reader(), feed.source, self._schema
            )
            stream_df = (feed.prepare(df) if feed.prepare else df).dropDuplicates(
                self.keys
            )
        self._launch(stream_df)

    def wait(self) -> IngestRun:
        """Block until the backlog is processed, raising the error of any failed batch."""
        if self.query is not None:
            self.query.awaitTermination()
        return self

    @property
    def _memory(self) -> KeyMemory:
        feed = self._feed
        if feed.key_memory is not None:
            return KeyMemory(feed.key_memory)
        overwritten_keys = {AUDIT_COLUMN, *self._labels} & set(self.keys)
        stores_every_key = not (feed.transform or feed.handler or overwritten_keys)
        return (
            KeyMemory.TABLE if stores_every_key and feed.null_safe else KeyMemory.LEDGER
        )

    @property
    def _stored_keys(self) -> list[str]:
        return [clean_name(key) for key in self.keys]

    @property
    def _ledger(self) -> KeyLedger:
        return KeyLedger(self._spark, self._feed, self.keys)

    def _reader(self) -> DataFrameReader:
        return self._spark.read.options(**self._feed.reader_options())

    def _stream_reader(self) -> DataStreamReader:
        return self._spark.readStream.options(**self._feed.reader_options())

    def _folders_to_load(self) -> list[str]:
        if self._deliveries:
            return self._deliveries.waiting(self._feed.progress_path("checkpoint"))
        return [self._feed.source]

    def _open_stream(self) -> tuple[DataFrame, StructType]:
        """Return the source stream and the schema of its file data before parsing."""
        if self._deliveries:
            empty_df = self._format.read(self._reader(), [], self._schema)
            return self._deliveries.stream(), empty_df.schema
        stream_df = self._format.stream(
            self._stream_reader(), self._feed.source, self._schema
        )
        return stream_df, stream_df.schema

    def _refuse_to_repeat(self) -> None:
        """Raise if a handler would reprocess rows because no checkpoint or persisted keys remain."""
        feed, spark = self._feed, self._spark
        if not feed.handler or self._memory in (KeyMemory.TABLE, KeyMemory.LEDGER):
            return
        has_checkpoint = exists(spark, feed.progress_path("checkpoint/metadata"))
        if not has_checkpoint and exists(spark, feed.lasting_path("has-run")):
            raise RuntimeError(
                f"the progress of {feed.source} is lost; only replay=True starts it"
            )

    def _first_schema(self) -> StructType:
        feed = self._feed
        if feed.schema:
            return as_schema(feed.schema)
        inferred = self._format.infer_schema(self._reader(), feed.source)
        overrides = {
            name: DataType.fromDDL(ddl) for name, ddl in feed.column_types.items()
        }
        if isinstance(self._format, (DelimitedFiles, JsonLines)):
            # IDs wider than 64 bits would lose precision and collide if read as doubles.
            double_key_fields = [
                f
                for f in inferred
                if f.name in self.keys and f.dataType == DoubleType()
            ]
            overrides = {
                source_name(field): StringType() for field in double_key_fields
            } | overrides
        if not (inferred and overrides):
            return inferred
        return schema_from_source(
            {source_name(f): f.dataType for f in inferred} | overrides
        )

    def _set_up(self, sample_df: DataFrame) -> None:
        """Resolve the key columns from ``sample_df`` and create the target if it does not exist."""
        feed = self._feed
        self.keys = resolve_dedup_keys(sample_df.columns, feed.keys)
        if feed.keys is None:
            log.info("No key is declared for %s; using %s", feed.target, self.keys)
        if renamed := {
            raw: name for raw in sample_df.columns if (name := clean_name(raw)) != raw
        }:
            log.info(
                "Columns of %s are stored under other names: %s", feed.source, renamed
            )
        if self.table.schema() is None:
            self.table.create(
                as_schema(feed.target_schema or self._stored_rows(sample_df).schema)
            )

    def _launch(self, stream_df: DataFrame) -> None:
        checkpoint = self._feed.progress_path("checkpoint")
        writer = stream_df.writeStream.foreachBatch(self._load).trigger(
            availableNow=True
        )
        folders = [self._feed.source, self._feed.target]
        with short_stream_settings(
            self._spark, checkpoint, bool(self.table.partition_by), folders
        ):
            self.query = writer.start(checkpointLocation=checkpoint)
            make_directory(self._spark, self._feed.lasting_path("has-run"))
            while self.query.isActive and not self._has_listed.is_set():
                self._has_listed.wait(timeout=0.02)

    def _load(self, raw_df: DataFrame, batch_id: int) -> None:
        self._has_listed.set()
        if self._deliveries:
            reader = raw_df.sparkSession.read.options(**self._feed.reader_options())
            raw_df = self._format.read(
                reader, self._deliveries.folders(raw_df), self._schema
            )
            if raw_df.isEmpty():
                return
        if self._feed.add_new_columns:
            self._add_new_columns(raw_df)
        dedup_mode = self._memory
        batch_df = (
            raw_df if dedup_mode is KeyMemory.STATE else self._source_rows(raw_df)
        )
        seen_keys = self._remembered_keys(batch_df)
        has_invalid_key = self._has_unusable_key(batch_df)
        with ExitStack() as stack:
            uses_prefilter = seen_keys is not None and should_prefilter(
                seen_keys, batch_df
            )
            if (
                dedup_mode is KeyMemory.STATE
                or uses_prefilter
                or has_invalid_key is not None
            ):
                batch_df = stack.enter_context(cached(batch_df))
            # State is committed only when a partition is fully consumed, which a handler may not do.
            if dedup_mode is KeyMemory.STATE or self._count_rows:
                self.rows_read += batch_df.count()
            if has_invalid_key is not None:
                self._set_aside(batch_df.filter(has_invalid_key), batch_id)
            if self._feed.require_key:
                batch_df = batch_df.filter(all_not_null(self.keys))
            if dedup_mode not in (KeyMemory.STATE, KeyMemory.NONE):
                batch_df = deduplicate(
                    batch_df, self.keys, self._feed.order_by, seen=seen_keys
                )
            # Do not cache rows deduplicated against the target: writing to the target would
            # invalidate the cache, and recomputing it would drop every row as a duplicate.
            if dedup_mode in (KeyMemory.LEDGER, KeyMemory.BATCH):
                batch_df = stack.enter_context(cached(batch_df))
            if dedup_mode is KeyMemory.LEDGER:
                stack.enter_context(self._ledger.recording(batch_df))
            self._store(self._stored_rows(batch_df), batch_id)
        self.batch_ids.append(batch_id)

    def _has_unusable_key(self, batch_df: DataFrame) -> Column | None:
        """Return a predicate for the rows to quarantine, or ``None`` if no row can qualify."""
        if self._feed.require_key:
            return ~all_not_null(self.keys)
        key_fields = [
            f
            for f in self._schema
            if f.name in self.keys and f.dataType != StringType()
        ]
        if not key_fields or RESCUE_COLUMN not in batch_df.columns:
            return None
        null_key_names = [
            F.when(column(f.name).isNull(), source_name(f)) for f in key_fields
        ]
        return F.arrays_overlap(
            F.json_object_keys(RESCUE_COLUMN), F.array(null_key_names)
        )

    def _set_aside(self, df: DataFrame, batch_id: int) -> None:
        """Quarantine rows that would otherwise be dropped as duplicates of the null key."""
        if n_rows := df.count():
            table = self._feed.set_aside(self._spark)
            df = clean_columns(self._stamped(df))
            log.warning(
                "Setting aside %d rows without a usable key in %s", n_rows, table.path
            )
            table.create(df.schema)
            table.add_columns(df.schema)
            table.append(df.to(table.schema()), get_idempotency_token(df, batch_id))

    def _add_new_columns(self, raw_df: DataFrame) -> None:
        merged_schema = with_new_columns(
            self._schema, self._format.batch_schema(raw_df)
        )
        if merged_schema != self._schema:
            self._schema = merged_schema
            self._widen(raw_df.schema)

    def _widen(self, raw_schema: StructType) -> None:
        """Evolve the table before the pinned schema, so a retry completes an interrupted update."""
        log.info("The columns of %s are now %s", self._feed.source, self._schema.names)
        sample_df = self._source_rows(create_empty_df(self._spark, raw_schema))
        self.keys = resolve_dedup_keys(sample_df.columns, self._feed.keys)
        if self._feed.target_schema is None:
            self.table.add_columns(self._stored_rows(sample_df).schema)
        self._pinned.save(self._schema)

    def _source_rows(self, raw_df: DataFrame) -> DataFrame:
        df = self._format.parse(raw_df, self._schema)
        return self._feed.prepare(df) if self._feed.prepare else df

    def _remembered_keys(self, batch_df: DataFrame) -> DataFrame | None:
        """Return the previously seen keys to deduplicate against, using source column names."""
        if self._memory is KeyMemory.LEDGER:
            return self._ledger.known(batch_df)
        if self._memory is KeyMemory.TABLE:
            keys_df = (
                self.table.read()
                .select(*quote_identifiers(self._stored_keys))
                .toDF(*self.keys)
            )
            return (
                keys_df
                if self._feed.null_safe
                else keys_df.filter(all_not_null(self.keys))
            )
        return None

    def _stamped(self, df: DataFrame) -> DataFrame:
        df = stamp(df, self._clock or datetime.now(timezone.utc))
        return df.withColumns(
            {name: F.lit(value) for name, value in self._labels.items()}
        )

    def _stored_rows(self, df: DataFrame) -> DataFrame:
        """Add the audit timestamp and labels, apply the transform, and normalize column names."""
        df = self._stamped(df)
        return clean_columns(self._feed.transform(df) if self._feed.transform else df)

    def _store(self, df: DataFrame, batch_id: int) -> None:
        if self._feed.handler:
            self._feed.handler(df, self.table, batch_id)
        elif self._memory is KeyMemory.TABLE:
            self.table.append(df)
        else:
            self.table.insert_new(df, self._stored_keys, null_safe=self._feed.null_safe)
