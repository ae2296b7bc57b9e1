"""File-based tables that support plain appends and versioned partition overwrites."""

from __future__ import annotations

import json
import secrets
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, replace
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from quayside.functions.quoting import (
    column,
    quote_identifier,
    quote_identifiers,
    literal,
    type_sql,
)
from quayside.operators.dedup import deduplicate
from quayside.operators.joins import semi_join, split_with_prefilter, anti_join
from quayside.operators.sizes import estimate_size_bytes
from quayside.session import batched_listing
from quayside.sinks.versions import (
    NULL_PARTITION,
    VERSIONS_TYPE,
    WRITE_ID_COLUMN,
    TableVersions,
    is_current_sql,
    partition_sql,
)
from quayside.sources.landing import BINARY_FILE_SCHEMA, SparkFiles
from quayside.sources.schema import as_schema, create_empty_df
from quayside.storage import META_FOLDER, Journal, exists, subpath

TableTransform = Callable[[DataFrame], DataFrame]

# Up to this many partitions, each task can write a reasonably sized file to each without a shuffle.
_SMALL_PARTITION_COUNT = 8


class Table:
    """A path-based table. Directories written by other tools can also be opened.

    Input must have the table's columns, and concurrent writers are not supported. While the table
    is append-only, any engine can read the directory, but may see a partially written append.

    All other changes are atomic and never delete files. After the first such change, only
    :meth:`read` and published views return the current rows. Changes accept an optional idempotency
    ``token``: reusing the latest token is a no-op, so a retried batch is applied only once.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        data_format: str = "parquet",
    ) -> None:
        self.spark = spark
        self.path = path
        self.partition_by = list(partition_by)
        self.data_format = data_format
        # Partition column names as they appear in directory paths.
        self._folders = list(partition_by)
        self._journal = Journal(spark, subpath(path, META_FOLDER, "table"))

    def schema(self) -> StructType | None:
        """Return the stored schema, or ``None`` if the table does not exist."""
        if metadata := self._record():
            return StructType.fromJson(metadata["schema"])
        return self._schema_of_files() if exists(self.spark, self.path) else None

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not already exist."""
        if self.schema() is None:
            self._begin(schema)
            if self._versions().first == 0:
                self._write_schema_file(schema, self.path)

    def add_columns(self, target_schema: StructType) -> None:
        """Add any missing columns from ``target_schema``. They are null in existing rows."""
        schema = self._existing_schema()
        if new_fields := [
            field for field in target_schema if field.name not in schema.names
        ]:
            self._save(StructType([*schema, *new_fields]), is_widened=True)

    def read(self) -> DataFrame:
        """Return the table's current rows."""
        schema = self._existing_schema()
        return self._scan(self.data_format, schema, schema.names).to(schema)

    def read_or_empty(self, schema: StructType) -> DataFrame:
        """Read the table, or return an empty DataFrame with ``schema`` if it does not exist."""
        return (
            create_empty_df(self.spark, schema)
            if self.schema() is None
            else self.read()
        )

    def source_sql(self) -> str:
        """Build a Spark SQL relation that resolves to the table's current rows at query time."""
        metadata = self._record()
        format_sql = quote_identifier(self.data_format)
        if metadata is None:
            return f"{format_sql}.{quote_identifier(self.path)}"
        schema = self._existing_schema()
        versions = self._versions()
        data_dir = subpath(self.path, versions.folder)
        # SQL cannot pass the reader a schema, so it needs a file; older files lack added columns.
        if metadata.get("is_widened") or not exists(
            self.spark, subpath(data_dir, f"{WRITE_ID_COLUMN}=0")
        ):
            self._write_schema_file(schema, subpath(data_dir, f"{WRITE_ID_COLUMN}=0"))
        options = "WITH (mergeSchema = true)" if metadata.get("is_widened") else ""
        casts = {
            f.name: f"CAST({quote_identifier(f.name)} AS {type_sql(f.dataType)})"
            for f in schema
        }
        select_list = ", ".join(
            f"{expr} AS {quote_identifier(name)}" for name, expr in casts.items()
        )
        partition = partition_sql(casts[name] for name in self.partition_by)
        union_sql = " UNION ALL ".join(
            f"SELECT {select_list} FROM {format_sql}.{quote_identifier(folder)} {options} "
            f"WHERE {is_current_sql('(SELECT now FROM pointers)', partition, write_id)}"
            for folder, write_id in [(data_dir, WRITE_ID_COLUMN)]
            + [(self.path, "0")] * (versions.first == 0)
        )
        latest = (
            f"from_json(max_by(value, _metadata.file_name), 'versions {VERSIONS_TYPE}')"
        )
        error_message = literal(
            f"the schema of {self.path} has changed; publish its view again"
        )
        return f"""(
            WITH pointers AS (
                SELECT if(now.layout = {versions.layout}, now, raise_error({error_message})) AS now
                FROM (SELECT {latest}.versions AS now FROM text.{quote_identifier(self._journal.folder)})
            )
            {union_sql}
        )"""

    def append(self, df: DataFrame, token: str | None = None) -> None:
        """Append rows, creating the table if it does not exist."""
        df = self._gathered(df)
        if token is None and self._versions() == TableVersions():
            self._write(df, self.path)
        else:
            self._commit(df, (), token)

    @contextmanager
    def appending(self, df: DataFrame) -> Iterator[None]:
        """Stage ``df`` on entry and commit the append only if the block exits without an error."""
        commit = self._prepare(self._gathered(df), (), None)
        yield
        commit()

    def insert_new(
        self,
        df: DataFrame,
        keys: Sequence[str],
        *,
        null_safe: bool = True,
        among: Column | None = None,
    ) -> None:
        """Insert rows whose key is not already in the table; never update or delete.

        This is idempotent, except that with ``null_safe=False`` null keys never match, so those
        rows are inserted again. If only existing rows that satisfy a predicate can match, pass it
        as ``among`` to avoid scanning the rest.
        """
        df = self._conform(df)
        existing_df = self.read() if among is None else self.read().filter(among)
        self.append(anti_join(df, existing_df, keys, null_safe=null_safe))

    def insert_first(
        self, df: DataFrame, keys: Sequence[str] | None, order_by: Sequence[str] = ()
    ) -> None:
        """Insert the first row by ``order_by`` for each key that is not already in the table."""
        df = self._conform(df)
        self.append(deduplicate(df, keys, order_by, seen=self.read()))

    def revise(
        self, keys: DataFrame, transform: TableTransform, token: str | None = None
    ) -> None:
        """Apply ``transform`` to existing rows that match ``keys`` on all of its columns.

        Only partitions that may contain matches are rewritten, so partition large tables.
        In large partitions, rows excluded by the prefilter are copied without a shuffle.
        """
        existing_df = self.read()
        join_keys = keys.columns
        partitions = None
        if self.partition_by:
            affected_df = (
                keys
                if set(self.partition_by) <= set(join_keys)
                else semi_join(existing_df, keys, join_keys)
            )
            partitions = [
                name
                for (name,) in affected_df.select(self._partition).distinct().collect()
            ]
            existing_df = existing_df.filter(self._is_in(partitions))
        matched_df, unmatched_df, passthrough_df = split_with_prefilter(
            existing_df, keys, join_keys
        )
        # The join shuffles by key, so without a rebalance each task would write to every partition.
        df = self._gathered(
            unmatched_df.unionByName(self._conform(transform(matched_df)))
        )
        self._commit(passthrough_df.unionByName(df), partitions, token)

    def merge(
        self,
        df: DataFrame,
        keys: Sequence[str],
        combine: TableTransform,
        token: str | None = None,
    ) -> None:
        """Upsert by applying ``combine`` to the union of ``df`` and the matching existing rows."""
        df = self._conform(df)
        keys_df = df.select(*quote_identifiers(keys))
        self.revise(
            keys_df, lambda existing_df: combine(existing_df.unionByName(df)), token
        )

    def replace(self, keys: DataFrame, df: DataFrame, token: str | None = None) -> None:
        """Delete existing rows that match ``keys`` on all of its columns, and insert ``df``."""
        df = self._conform(df)
        self.revise(keys, lambda _: df, token)

    def replace_partitions(
        self, partition_values: Iterable[int], df: DataFrame
    ) -> None:
        """Overwrite the given integer partitions with ``df``, even those it has no rows for."""
        partitions = list(map(str, partition_values))
        prepare = (
            self._gathered
            if len(partitions) > _SMALL_PARTITION_COUNT
            else self._conform
        )
        self._commit(prepare(df), partitions, None)

    def rewrite(self, transform: TableTransform, token: str | None = None) -> None:
        """Overwrite the table with the result of ``transform``, which may change the schema."""
        self._commit(transform(self.read()), None, token)

    def compact(self, small_file_bytes: int = 16 << 20) -> int:
        """Compact multi-file partitions whose average file size is below ``small_file_bytes``.

        Returns the number of files replaced.
        """
        fragmented = (
            self._files()
            .groupBy(self._partition.alias("name"))
            .agg(F.count("*").alias("n_files"), F.avg("length").alias("mean"))
            .filter(f"n_files > 1 AND mean < {small_file_bytes}")
            .collect()
        )
        if partitions := [row.name for row in fragmented]:
            df = self.read().filter(self._is_in(partitions))
            self._commit(
                df.hint("rebalance", *map(column, self.partition_by)), partitions, None
            )
        return sum(row.n_files for row in fragmented)

    def superseded_files(self) -> DataFrame:
        """Return ``path`` and ``length`` of files eligible for cleanup. Call only between loads."""
        return self._files(current=False).select("path", "length")

    @property
    def _partition(self) -> Column:
        return F.expr(partition_sql(quote_identifiers(self.partition_by)))

    def _is_in(self, partitions: Sequence[str]) -> Column:
        in_list = ", ".join(map(literal, partitions)) or "NULL"
        return F.expr(
            f"({partition_sql(quote_identifiers(self.partition_by))}) IN ({in_list})"
        )

    def _files(self, current: bool = True) -> DataFrame:
        """List the ``path``, ``length`` and partition of each data file without reading it."""
        columns = ["path", "length"]
        self._existing_schema()
        files = self._scan(
            "binaryFile",
            as_schema(BINARY_FILE_SCHEMA),
            [*columns, *self._folders],
            current,
        )
        return files.toDF(*columns, *self.partition_by).filter(
            f"NOT contains(path, '/{WRITE_ID_COLUMN}=0/')"
        )

    def _scan(
        self,
        data_format: str,
        file_schema: StructType,
        columns: Sequence[str],
        current: bool = True,
    ) -> DataFrame:
        """Read ``columns`` from the current files, or from all other files if not ``current``."""
        table_schema = self._existing_schema()
        versions = self._versions()
        partition_fields = zip(
            self._folders, (table_schema[name].dataType for name in self.partition_by)
        )
        schema = StructType(
            [field for field in file_schema if field.name not in self._folders]
            + [StructField(name, data_type) for name, data_type in partition_fields]
        )
        versions_sql = (
            f"from_json({literal(json.dumps(asdict(versions)))}, '{VERSIONS_TYPE}')"
        )

        def scan_folder(folder: str, schema: StructType, write_id: str) -> DataFrame:
            with batched_listing(self.spark):
                df = self.spark.read.load(folder, data_format, schema)
            # With no files, no partition columns are discovered, and binaryFile cannot add them.
            if data_format == "binaryFile" and estimate_size_bytes(df) == 0:
                df = create_empty_df(self.spark, schema)
            is_current = is_current_sql(
                versions_sql, partition_sql(quote_identifiers(self._folders)), write_id
            )
            return df.filter(is_current if current else f"NOT ({is_current})").select(
                *quote_identifiers(columns)
            )

        dfs = (
            [scan_folder(self.path, schema, "0")]
            if versions.first == 0 or not current
            else []
        )
        if versions.last > 0:
            versioned_schema = StructType(
                [*schema, StructField(WRITE_ID_COLUMN, LongType())]
            )
            dfs.append(
                scan_folder(
                    subpath(self.path, versions.folder),
                    versioned_schema,
                    WRITE_ID_COLUMN,
                )
            )
        if not dfs:
            return create_empty_df(self.spark, schema).select(
                *quote_identifiers(columns)
            )
        return reduce(DataFrame.union, dfs)

    def _commit(
        self,
        df: DataFrame,
        replaced_partitions: Iterable[str] | None,
        token: str | None,
    ) -> None:
        if token is None or token != self._versions().token:
            self._prepare(df, replaced_partitions, token)()

    def _prepare(
        self,
        df: DataFrame,
        replaced_partitions: Iterable[str] | None,
        token: str | None,
    ) -> Callable[[], None]:
        """Stage ``df`` in a new directory and return a callback that commits the write."""
        base_versions = versions = self._versions()
        if df.schema.simpleString() != self._existing_schema().simpleString():
            versions = replace(versions, layout=versions.layout + 1)
        candidates = (
            (n, subpath(self.path, versions.folder, f"{WRITE_ID_COLUMN}={n}"))
            for n in count(versions.last + 1)
        )
        write_id, folder = next(
            pair for pair in candidates if not exists(self.spark, pair[1])
        )
        self._write(df, folder)

        def commit() -> None:
            if self._versions() != base_versions:
                raise OSError(f"another writer changed {self.path} at the same time")
            self._save(
                df.schema,
                versions=asdict(versions.after(write_id, replaced_partitions, token)),
            )

        return commit

    def _existing_schema(self) -> StructType:
        schema = self.schema()
        if schema is None:
            raise FileNotFoundError(f"there is no table at {self.path}")
        return schema

    def _record(self) -> dict | None:
        if metadata := self._journal.latest():
            self.partition_by, self._folders = (
                metadata["partition_by"],
                metadata["folders"],
            )
        return metadata

    def _versions(self) -> TableVersions:
        saved = (self._record() or {}).get("versions", {})
        return TableVersions(
            **{**saved, "abandoned": tuple(saved.get("abandoned", ()))}
        )

    def _schema_of_files(self) -> StructType | None:
        """Infer the schema of an externally written directory and adopt its partitioning."""
        files = SparkFiles(self.data_format)
        schema = files.infer_schema(self.spark.read, self.path)
        if not schema:
            return None
        recursive_reader = self.spark.read.option("recursiveFileLookup", True)
        data_cols = files.infer_schema(recursive_reader, self.path).names
        self.partition_by = self._folders = [
            name for name in schema.names if name not in data_cols
        ]
        return schema

    def _begin(
        self, schema: StructType, versions: TableVersions = TableVersions()
    ) -> None:
        # Partition paths cannot distinguish "" from null, so strings are also kept in the files.
        is_string = {
            name: schema[name].dataType == StringType() for name in self.partition_by
        }
        self._folders = [
            f"{name}_folder" if is_string[name] else name for name in self.partition_by
        ]
        self._save(schema, versions=asdict(versions))

    def _save(self, schema: StructType, **updates: object) -> None:
        """Write ``schema`` and ``updates`` to the journal, preserving all other metadata."""
        partitioning = {"partition_by": self.partition_by, "folders": self._folders}
        metadata = self._record() or {
            **partitioning,
            "versions": asdict(TableVersions()),
        }
        self._journal.append(
            {**metadata, "schema": schema.toNullable().jsonValue(), **updates}
        )

    def _conform(self, df: DataFrame) -> DataFrame:
        """Align ``df`` to the table's column order and types. A new table adopts its schema."""
        schema = self.schema()
        if schema is None:
            self._begin(df.schema)
            return df
        if mismatched := set(df.columns) ^ set(schema.names):
            raise ValueError(
                f"rows and the table at {self.path} differ in {sorted(mismatched)}"
            )
        return df.to(schema)

    def _gathered(self, df: DataFrame) -> DataFrame:
        """Conform and rebalance ``df``: one task per small partition, several per skewed one."""
        df = self._conform(df)
        if not self.partition_by:
            return df
        return df.hint("rebalance", *map(column, self.partition_by))

    def _write(self, df: DataFrame, folder: str) -> None:
        for name, folder_col in zip(self.partition_by, self._folders, strict=True):
            if folder_col != name:
                df = df.withColumn(folder_col, column(name))
            elif df.schema[name].dataType == StringType():
                error = F.raise_error(
                    f"the folders of {self.path} cannot hold an empty {name}"
                )
                validated_col = F.when(column(name) == "", error).otherwise(
                    column(name)
                )
                df = df.withColumn(name, validated_col)
        self._save_files(df, folder, self._folders)

    def _write_schema_file(self, schema: StructType, folder: str) -> None:
        """Write a file with no rows so that other readers can infer the schema."""
        file_schema = StructType(
            [field for field in schema if field.name not in self._folders]
        )
        partition = [f"{name}={NULL_PARTITION}" for name in self._folders]
        self._save_files(
            create_empty_df(self.spark, file_schema), subpath(folder, *partition), []
        )

    def _save_files(self, df: DataFrame, folder: str, partition_by: list[str]) -> None:
        # With the default attempt ID, a write would also commit files left behind by a failed job.
        writer = df.write.option(
            "mapreduce.job.application.attempt.id", secrets.randbits(31)
        )
        writer.save(folder, self.data_format, "append", partition_by or None)


class UpdatableTable(Table):
    """A table that is versioned from creation, so reading its path never returns stale rows."""

    def _begin(
        self, schema: StructType, versions: TableVersions = TableVersions(first=1)
    ) -> None:
        super()._begin(schema, versions)
