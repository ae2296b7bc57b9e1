"""Streaming sources for landing folders. Each format defines schema inference and reading."""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import DataType, StructField, StructType

from quayside.functions.conversion import NESTED_TYPES
from quayside.functions.encodings import Encoding
from quayside.session import parsing_splits
from quayside.settings import WHOLE_FILE_BYTES
from quayside.sources.delimited import (
    PATH_COLUMN,
    POSITION_COLUMN,
    bind,
    bind_and_rescue,
    split_records,
)
from quayside.sources.folders import (
    fill_partition_values,
    get_partition_fields,
    with_file_path,
)
from quayside.sources.inference import (
    CANDIDATE_TYPES,
    infer_delimited_schema,
    infer_json_lines_schema,
)
from quayside.sources.json_lines import read_objects
from quayside.sources.schema import create_empty_df, source_name, with_new_columns
from quayside.sources.split_delimited import (
    with_line_positions,
    parse_records_from_lines,
    parse_records_single_pass,
)
from quayside.sources.typed_files import bind_columns, read_by_compatible_schema
from quayside.storage import escape_glob, subpath

# Producers write to dated subfolders and preserve their own modification times. By default, Spark
# would ignore subfolders and silently skip files a week older than the newest one it has seen.
LANDING_OPTIONS: Mapping[str, str] = {
    "recursiveFileLookup": "true",
    "maxFileAge": "3650000d",
}

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp_ltz, length bigint, content binary"
)
# File extensions that Spark's text reader decompresses. Only bz2 is splittable.
_UNSPLITTABLE_PATTERN = r"(?i)\.(deflate|gz|gzip|lz4|snappy|zst|zstd)$"
_COMPRESSED_PATTERN = rf"{_UNSPLITTABLE_PATTERN}|\.bz2$"


class LandingFormat(ABC):
    """Base class that defines how a feed's files are read."""

    @abstractmethod
    def infer_schema(self, reader: DataFrameReader, folder: str) -> StructType:
        """Infer the schema of the files in ``folder``. Return an empty schema if there are none."""

    @abstractmethod
    def stream(
        self, reader: DataStreamReader, folder: str, schema: StructType
    ) -> DataFrame:
        """Stream the contents of each file once, as it arrives."""

    def read(
        self, reader: DataFrameReader, folders: list[str], schema: StructType
    ) -> DataFrame:
        """Read all files in ``folders`` as one batch.

        Delegates to :meth:`stream`, since batch and streaming readers share the same load API.
        """
        return self.stream(reader, folders, schema)

    def parse(self, batch_df: DataFrame, schema: StructType) -> DataFrame:
        """Parse a micro-batch from :meth:`stream` into rows."""
        return batch_df

    def stream_rows(
        self, reader: DataStreamReader, folder: str, schema: StructType
    ) -> DataFrame:
        """Return the parsed rows as a streaming DataFrame, for use with stateful operators."""
        return self.parse(self.stream(reader, folder, schema), schema)

    def batch_schema(self, batch_df: DataFrame) -> StructType:
        """Return the schema of a batch, including columns missing from the pinned schema."""
        return batch_df.schema


@dataclass(frozen=True)
class DelimitedFiles(LandingFormat):
    """Delimited files with a header, whose columns may appear in any order and change over time.

    Small files are read whole and compressed files line by line. Large files are split across
    tasks, which requires a second pass. All three strategies produce the same rows. UTF-16 and
    UTF-32 files are always read whole, and the load fails if one exceeds 2 GB.

    Attributes:
        candidate_types: Types to try during schema inference, in order.
        path_column: Optional output column for each row's source file path.
        position_column: Optional output column for a number that increases monotonically, with
            gaps, across a file's records.
        exponents: Whether to parse scientific notation, such as ``1E5``, as a number.
    """

    delimiter: str = ","
    rescue: bool = True
    candidate_types: Sequence[DataType] = CANDIDATE_TYPES
    path_column: str | None = None
    position_column: str | None = None
    exponents: bool = True
    encoding: Encoding = Encoding("utf-8")

    def infer_schema(self, reader: DataFrameReader, folder: str) -> StructType:
        return self.batch_schema(_read_small_files(reader.load(folder, "binaryFile")))

    def stream(
        self, reader: DataStreamReader, folder: str, schema: StructType
    ) -> DataFrame:
        return _read_small_files(reader.load(folder, "binaryFile", BINARY_FILE_SCHEMA))

    def parse(self, batch_df: DataFrame, schema: StructType) -> DataFrame:
        return self._bind(self._records(batch_df), schema)

    def stream_rows(
        self, reader: DataStreamReader, folder: str, schema: StructType
    ) -> DataFrame:
        """Stream parsed rows, reading each file whole because a stream cannot make two passes."""
        return self._bind(
            self._split(_select_path_and_value(reader.text(folder, wholetext=True))),
            schema,
        )

    def batch_schema(self, batch_df: DataFrame) -> StructType:
        with parsing_splits(batch_df.sparkSession):
            records = self._records(batch_df, keep_empty=True)
            return infer_delimited_schema(records, self.candidate_types)

    def _records(self, batch_df: DataFrame, keep_empty: bool = False) -> DataFrame:
        spark = batch_df.sparkSession
        options = {"keep_empty": keep_empty}
        record_dfs = [
            self._split(
                batch_df.filter("value IS NOT NULL").select(PATH_COLUMN, "value"),
                **options,
            )
        ]
        # Safe to collect: the result is no larger than Spark's own file listing for the batch.
        deferred_files = batch_df.filter("value IS NULL").select("path").collect()
        paths = [escape_glob(path) for (path,) in deferred_files]
        if paths and not self.encoding.has_plain_lines:
            whole_files = _select_path_and_value(spark.read.text(paths, wholetext=True))
            return record_dfs[0].unionByName(self._split(whole_files, **options))
        if unsplittable_paths := [
            path for path in paths if re.search(_UNSPLITTABLE_PATTERN, path)
        ]:
            lines = self._decoded(
                _select_path_and_value(
                    spark.read.text(unsplittable_paths, lineSep="\n")
                )
            )
            has_low_parallelism = (
                len(unsplittable_paths) < spark.sparkContext.defaultParallelism
            )
            record_dfs.append(
                parse_records_single_pass(
                    lines, self.delimiter, spread=has_low_parallelism, **options
                )
            )
        if splittable_paths := [
            path for path in paths if not re.search(_UNSPLITTABLE_PATTERN, path)
        ]:
            lines = self._decoded(
                with_line_positions(spark.read.text(splittable_paths, lineSep="\n"))
            )
            record_dfs.append(
                parse_records_from_lines(lines, self.delimiter, **options)
            )
        return reduce(DataFrame.unionByName, record_dfs)

    def _decoded(self, text_df: DataFrame) -> DataFrame:
        return text_df.withColumn("value", self.encoding.decode(F.col("value")))

    def _split(self, files: DataFrame, keep_empty: bool = False) -> DataFrame:
        decoded_df = self._decoded(files)
        return split_records(
            decoded_df, self.delimiter, "value", keep_empty=keep_empty, numbered=True
        )

    def _bind(self, records: DataFrame, schema: StructType) -> DataFrame:
        df = (bind_and_rescue if self.rescue else bind)(
            records, schema, exponents=self.exponents
        )
        if self.path_column:
            df = df.withColumn(self.path_column, F.col(PATH_COLUMN))
        if self.position_column:
            df = df.withColumn(
                self.position_column, F.col(POSITION_COLUMN).cast("bigint")
            )
        return fill_partition_values(df, schema).drop(POSITION_COLUMN)


@dataclass(frozen=True)
class JsonLines(LandingFormat):
    """Files with one JSON object per line. Large files are split across tasks."""

    rescue: bool = True
    encoding: Encoding = Encoding("utf-8")

    def __post_init__(self) -> None:
        if not self.encoding.has_plain_lines:
            raise ValueError(
                f"JSON lines in {self.encoding.name} need SparkFiles('json')"
            )

    def infer_schema(self, reader: DataFrameReader, folder: str) -> StructType:
        return self.batch_schema(self._decoded(reader.text(folder)))

    def stream(
        self, reader: DataStreamReader, folder: str, schema: StructType
    ) -> DataFrame:
        return self._decoded(with_file_path(reader.text(folder), schema))

    def parse(self, batch_df: DataFrame, schema: StructType) -> DataFrame:
        return fill_partition_values(
            read_objects(batch_df, schema, "value", rescue=self.rescue), schema
        )

    def batch_schema(self, batch_df: DataFrame) -> StructType:
        return infer_json_lines_schema(batch_df, "value")

    def _decoded(self, lines: DataFrame) -> DataFrame:
        return lines.withColumn("value", self.encoding.decode(F.col("value")))


@dataclass(frozen=True)
class TypedFileFormat(LandingFormat):
    """Parquet, ORC or XML files. New columns and type mismatches go to the rescue column.

    The stream emits only file paths. Each batch then reads the schemas of its own files.
    """

    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def infer_schema(self, reader: DataFrameReader, folder: str) -> StructType:
        return self.batch_schema(reader.load(folder, "binaryFile"))

    def stream(
        self, reader: DataStreamReader, folder: str, schema: StructType
    ) -> DataFrame:
        return reader.load(folder, "binaryFile", BINARY_FILE_SCHEMA).select(
            "modificationTime", "path"
        )

    def parse(self, batch_df: DataFrame, schema: StructType) -> DataFrame:
        spark = batch_df.sparkSession
        group_dfs = [
            with_file_path(df, schema) for df in self._groups(batch_df, schema)
        ]
        group_dfs = group_dfs or [
            create_empty_df(spark, schema).withColumn(PATH_COLUMN, F.lit(""))
        ]
        df = reduce(DataFrame.union, (bind_columns(df, schema) for df in group_dfs))
        return fill_partition_values(df, schema)

    def batch_schema(self, batch_df: DataFrame) -> StructType:
        schemas = (df.schema for df in self._groups(batch_df))
        return reduce(with_new_columns, schemas, StructType())

    def _groups(
        self, batch_df: DataFrame, pinned_schema: StructType | None = None
    ) -> list[DataFrame]:
        # Safe to collect: the result is no larger than Spark's own file listing for the batch.
        files = sorted(
            batch_df.selectExpr("unix_micros(modificationTime)", "path").collect()
        )
        paths = [escape_glob(path) for _, path in files]
        return (
            read_by_compatible_schema(
                partial(self._read, batch_df.sparkSession, pinned_schema), paths
            )
            if paths
            else []
        )

    def _read(
        self, spark: SparkSession, pinned_schema: StructType | None, paths: list[str]
    ) -> DataFrame:
        reader = spark.read.format(self.name).options(**self.options)
        df = reader.load(paths, mergeSchema=True, inferSchema=pinned_schema is None)
        if self.name != "xml" or pinned_schema is None:
            return df
        # Read XML values as strings for strict conversion later. Only nested fields need a type.
        pinned_types = {source_name(f): f.dataType for f in pinned_schema}
        nested_types = {
            name: data_type
            for name, data_type in pinned_types.items()
            if isinstance(data_type, NESTED_TYPES)
        }
        fields = [
            StructField(f.name, nested_types.get(f.name, f.dataType)) for f in df.schema
        ]
        return reader.load(paths, schema=StructType(fields)) if nested_types else df


@dataclass(frozen=True)
class SparkFiles(LandingFormat):
    """Any file format Spark can read, with support for all of its reader options.

    The reader returns only the pinned columns, so there is no rescued data or schema evolution.
    """

    name: str

    def infer_schema(self, reader: DataFrameReader, folder: str) -> StructType:
        try:
            return reader.load(folder, self.name, inferSchema=True).schema
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            return StructType()

    def stream(
        self, reader: DataStreamReader, folder: str, schema: StructType
    ) -> DataFrame:
        data_schema = StructType(
            [field for field in schema if field not in get_partition_fields(schema)]
        )
        files = reader.load(folder, self.name, data_schema)
        return fill_partition_values(with_file_path(files, schema), schema)


def read_seen_files(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Return ``path`` and ``batch_id`` for each file a stream consumed, including empty files."""
    entries = spark.read.schema("path string, batchId bigint").json(
        subpath(checkpoint, "sources"), recursiveFileLookup=True
    )
    return (
        entries.filter("path IS NOT NULL")
        .groupBy("path")
        .agg(F.min("batchId").alias("batch_id"))
    )


def _select_path_and_value(text_df: DataFrame) -> DataFrame:
    return text_df.selectExpr(f"_metadata.file_path AS {PATH_COLUMN}", "value")


def _read_small_files(files: DataFrame) -> DataFrame:
    """Read each file's contents into ``value``, leaving it null for large or compressed files."""
    is_large = F.col("_metadata.file_size") > WHOLE_FILE_BYTES.get(files.sparkSession)
    is_deferred = is_large | F.col("_metadata.file_name").rlike(_COMPRESSED_PATTERN)
    path_exprs = ["path", f"_metadata.file_path AS {PATH_COLUMN}"]
    deferred_files = files.filter(is_deferred).selectExpr(
        *path_exprs, "string(NULL) AS value"
    )
    return deferred_files.union(
        files.filter(~is_deferred).selectExpr(*path_exprs, "string(content)")
    )
