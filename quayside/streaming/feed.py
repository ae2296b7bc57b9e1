"""Configuration for loading a landing directory into a table."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from enum import StrEnum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quayside.functions.encodings import Encoding
from quayside.sinks.table import Table, UpdatableTable
from quayside.sources.landing import (
    LANDING_OPTIONS,
    DelimitedFiles,
    JsonLines,
    LandingFormat,
    SparkFiles,
    TypedFileFormat,
)
from quayside.sources.schema import PinnedSchema
from quayside.storage import META_FOLDER, subpath

Transform = Callable[[DataFrame], DataFrame]
BatchHandler = Callable[[DataFrame, Table, int], None]

# Spark's file selection options for streaming sources, lowercased. They apply to every format.
_FILE_OPTIONS = {
    "cleansource",
    "filenameonly",
    "ignorecorruptfiles",
    "ignoremissingfiles",
    "latestfirst",
    "maxbytespertrigger",
    "maxfileage",
    "maxfilespertrigger",
    "pathglobfilter",
    "recursivefilelookup",
    "sourcearchivedir",
}
# The subset that also applies when not using a file stream source.
_LISTING_OPTIONS = {"ignorecorruptfiles", "ignoremissingfiles", "pathglobfilter"}


class KeyMemory(StrEnum):
    """Where a feed tracks previously seen keys for deduplication.

    ``TABLE``
        In the target table. No extra state is stored, and losing the checkpoint adds no duplicates.
        A transform must not modify the key columns, and a handler must write the target last.
    ``LEDGER``
        In a key table under the target, which survives checkpoint loss. It also tracks keys whose
        rows were dropped by a transform, or written elsewhere or deleted by a handler.
    ``STATE``
        In Spark's state store, which avoids scanning stored keys. An arbitrary row is kept per key,
        and all rows for a key are shuffled to one task. Use it only if there are no hot keys, and
        with Spark's RocksDB provider if the keys do not fit in memory.
    ``BATCH``
        Not tracked. Rows are deduplicated within each batch only, so a handler sees corrections.
    ``NONE``
        No deduplication. Every row reaches the handler or the insert.
    """

    TABLE = "table"
    LEDGER = "ledger"
    STATE = "state"
    BATCH = "batch"
    NONE = "none"


@dataclass(frozen=True)
class Feed:
    """Configuration for an incremental load, run by :func:`quayside.ingest`.

    Each batch goes through ``prepare``, deduplication, audit timestamping, ``transform`` and
    column name normalization, and is then inserted or passed to ``handler``.

    Attributes:
        source: The landing directory.
        target: The path of the target table, which is created if it does not exist.
        keys: Deduplication key columns, by source name. Defaults to all non-metadata columns.
        data_format: ``"csv"``, ``"json"``, another Spark format, or a ``LandingFormat``.
        delimiter: The field delimiter for ``"csv"`` files.
        schema: The source schema, inferred by default. It is pinned on the first run.
        column_types: Type overrides by column name, applied when the schema is inferred.
        rescue: Whether to keep values that do not match the schema in ``_rescued``, for csv, json,
            parquet, orc and xml. Rows with a rescued key value are also quarantined in
            :meth:`set_aside`.
        require_key: Whether to quarantine rows with any null key column instead of storing them.
        add_new_columns: Whether to add new columns to the pinned schema and the table instead of
            rescuing them. Requires an extra pass over each batch.
        options: Additional Spark reader options, such as ``pathGlobFilter``. The only parsing
            option for ``"csv"`` and ``"json"`` is ``encoding``; ``SparkFiles`` supports them all.
        order_by: Columns that rank duplicates within a batch. The row with the smallest values is
            kept.
        key_memory: Where seen keys are tracked. Defaults to ``TABLE`` when sufficient, otherwise
            ``LEDGER``.
        null_safe: Whether to use null-safe equality when comparing keys with the target.
        prepare: Applied to each batch before deduplication, so it can derive key columns.
        transform: Applied to each batch; it sees source column names and the audit timestamp.
        handler: Replaces the insert; called with the batch, the target and the batch ID. Failed
            batches are retried, so the handler must be idempotent.
        target_schema: The schema of a new target, if the handler writes something other than the
            batch.
        partition_by: Partition columns for a new target, by target name. If they are part of the
            key, a batch is compared only with the stored keys in its own partitions.
        updatable: Whether to create the target as an ``UpdatableTable``, which suits upserts.
        progress: The directory for the schema and checkpoint. Defaults to ``_meta`` in the target.
            Feeds that share a target each need their own.
        max_files_per_batch: Splits the backlog into batches of at most this many files.
        max_bytes_per_batch: Limits batches by total file size, unless a file count limit is set.
            The oldest files are read first, and the earlier batch wins for duplicate keys.
        by_delivery: Whether to track progress per delivery instead of per file, which suits very
            large file counts. Each delivery is one batch, regardless of size. Only files published
            through ``fetch_and_publish`` or ``Deliveries.receiving`` are read.
    """

    source: str
    target: str
    keys: Sequence[str] | None = None
    data_format: str | LandingFormat = "csv"
    delimiter: str = ","
    schema: StructType | str | None = None
    column_types: Mapping[str, str] = field(default_factory=dict)
    rescue: bool = True
    require_key: bool = False
    add_new_columns: bool = False
    options: Mapping[str, str] = field(default_factory=dict)
    order_by: Sequence[str] = ()
    key_memory: KeyMemory | str | None = None
    null_safe: bool = True
    prepare: Transform | None = None
    transform: Transform | None = None
    handler: BatchHandler | None = None
    target_schema: StructType | str | None = None
    partition_by: Sequence[str] = ()
    updatable: bool = False
    progress: str | None = None
    max_files_per_batch: int | None = None
    max_bytes_per_batch: int | None = 16 << 30
    by_delivery: bool = False

    def check(self) -> None:
        """Raise ``ValueError`` if any options are incompatible."""
        needs_batches = self.order_by or self.add_new_columns or self.require_key
        if self.key_memory == KeyMemory.STATE and needs_batches:
            raise ValueError(
                "the state store rules out order_by, add_new_columns and require_key"
            )
        file_format = self.landing_format()
        if self.add_new_columns and isinstance(file_format, SparkFiles):
            raise ValueError("Spark's own readers find no new columns")
        if self.key_memory == KeyMemory.STATE and isinstance(
            file_format, TypedFileFormat
        ):
            raise ValueError(
                f"with the state store, {file_format.name} files need rescue=False"
            )
        if isinstance(file_format, (DelimitedFiles, JsonLines)):
            supported = _FILE_OPTIONS | (
                {"encoding"} if isinstance(self.data_format, str) else set()
            )
            if unsupported := sorted(self._options().keys() - supported):
                raise ValueError(
                    f"the options {unsupported} need Spark's own reader, SparkFiles"
                )
        if self.by_delivery:
            has_custom_byte_limit = self.max_bytes_per_batch not in (
                None,
                Feed.max_bytes_per_batch,
            )
            if (
                has_custom_byte_limit
                or self.max_files_per_batch
                or self.key_memory == KeyMemory.STATE
            ):
                raise ValueError(
                    "by_delivery rules out limits on a batch and the state store"
                )
            if file_stream_options := sorted(
                self._options().keys() & (_FILE_OPTIONS - _LISTING_OPTIONS)
            ):
                raise ValueError(
                    f"by_delivery rules out the options {file_stream_options}"
                )

    def table(self, spark: SparkSession) -> Table:
        """Return the target table."""
        return (UpdatableTable if self.updatable else Table)(
            spark, self.target, self.partition_by
        )

    def set_aside(self, spark: SparkSession) -> Table:
        """Return the quarantine table of full rows with invalid keys. It is created on first write."""
        return UpdatableTable(spark, self.lasting_path("set-aside"))

    def pinned_schema(self, spark: SparkSession) -> PinnedSchema:
        return PinnedSchema(spark, self.progress_path("schema"))

    def progress_path(self, name: str) -> str:
        return subpath(self.progress or subpath(self.target, META_FOLDER), name)

    def lasting_path(self, name: str) -> str:
        """Return a feed-specific path under the target that survives checkpoint loss."""
        if self.progress is None:
            return subpath(self.target, META_FOLDER, name)
        source_glob = subpath(self.source, self._options().get("pathglobfilter", "*"))
        digest = hashlib.sha256(source_glob.encode()).hexdigest()[:16]
        return subpath(self.target, META_FOLDER, "feeds", digest, name)

    def landing_format(self) -> LandingFormat:
        if not isinstance(self.data_format, str):
            return self.data_format
        name = self.data_format.lower()
        options = self._options()
        if name in ("csv", "json"):
            encoding = Encoding(options.get("encoding", "utf-8"))
            if name == "json":
                return JsonLines(self.rescue, encoding)
            return DelimitedFiles(self.delimiter, self.rescue, encoding=encoding)
        if name in ("parquet", "orc", "xml") and self.rescue:
            return TypedFileFormat(
                name, {k: v for k, v in options.items() if k not in _FILE_OPTIONS}
            )
        return SparkFiles(self.data_format)

    def reader_options(self) -> dict[str, str]:
        defaults = dict(LANDING_OPTIONS)
        if self.data_format == SparkFiles("csv"):
            defaults |= {"delimiter": self.delimiter, "header": "true"}
        if self.max_files_per_batch is not None:
            defaults["maxFilesPerTrigger"] = str(self.max_files_per_batch)
        elif (
            self.max_bytes_per_batch is not None
            and "maxfilespertrigger" not in self._options()
        ):
            defaults["maxBytesPerTrigger"] = str(self.max_bytes_per_batch)
        return {key.lower(): value for key, value in defaults.items()} | self._options()

    def _options(self) -> dict[str, str]:
        return {key.lower(): value for key, value in self.options.items()}
