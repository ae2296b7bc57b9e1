"""Partition discovery for Hive-style landing folders, such as ``day=2024-01-31/``."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from quayside.functions.conversion import convert_sql
from quayside.functions.quoting import column, literal
from quayside.sinks.versions import NULL_PARTITION
from quayside.sources.delimited import FIELDS, HEADER_COLUMN, PATH_COLUMN
from quayside.sources.inference import profile_columns
from quayside.sources.schema import (
    RESCUE_COLUMN,
    schema_from_source,
    source_name,
    with_new_columns,
)
from quayside.storage import qualify_path

# Field metadata key for a partition column's encoded name, as it appears in file URIs.
_PARTITION_METADATA_KEY = "folder_name"


def with_partition_columns(
    schema: StructType, reader: DataFrameReader, folder: str
) -> StructType:
    """Return ``schema`` extended with the partition columns discovered under ``folder``.

    Existing columns keep their types. New columns' types are inferred from the partition values.
    """
    files = reader.load(folder, "binaryFile")
    depth = len(list(filter(None, qualify_path(files.sparkSession, folder).split("/"))))
    base_path_pattern = rf"\A(?:[^/]*+/++){{{depth}}}"
    relative_path_sql = (
        f"regexp_replace(_metadata.file_path, {literal(base_path_pattern)}, '')"
    )
    partition_pattern = "([^/=]+)=([^/]*)/"
    partitioned_files = files.filter(
        F.col("_metadata.file_path").rlike(f"{base_path_pattern}.*=.*/")
    )
    if partitioned_files.isEmpty():
        return schema
    partitions = partitioned_files.selectExpr(
        f"regexp_extract_all({relative_path_sql}, '{partition_pattern}', 1) AS {HEADER_COLUMN}",
        f"transform(regexp_extract_all({relative_path_sql}, '{partition_pattern}', 2), v -> {_unescape_partition_sql('v')}) AS {FIELDS}",
    )
    profiles = (
        profile_columns(partitions)
        .select("position", "column_name", "column_type")
        .collect()
    )
    profiles_by_name = {
        unquote(unquote(row.column_name)): row for row in sorted(profiles)
    }
    types = {
        name: DataType.fromDDL(row.column_type)
        for name, row in profiles_by_name.items()
    }

    def add_partition_metadata(field: StructField) -> StructField:
        if source_name(field) not in profiles_by_name:
            return field
        metadata = {
            **field.metadata,
            _PARTITION_METADATA_KEY: profiles_by_name[source_name(field)].column_name,
        }
        return StructField(field.name, field.dataType, metadata=metadata)

    return StructType(
        list(
            map(
                add_partition_metadata,
                with_new_columns(schema, schema_from_source(types)),
            )
        )
    )


def get_partition_fields(schema: StructType) -> list[StructField]:
    return [field for field in schema if _PARTITION_METADATA_KEY in field.metadata]


def with_file_path(files: DataFrame, schema: StructType) -> DataFrame:
    """Add ``PATH_COLUMN`` to a file source DataFrame if ``schema`` has partition columns."""
    return (
        files.withColumn(PATH_COLUMN, F.col("_metadata.file_path"))
        if get_partition_fields(schema)
        else files
    )


def fill_partition_values(df: DataFrame, schema: StructType) -> DataFrame:
    """Populate the partition columns present in each row's ``PATH_COLUMN``, then drop the path.

    Unconvertible values become null and are saved to the rescue column, if there is one.
    """
    for field in get_partition_fields(schema):
        partition_prefix = literal(f"/{field.metadata[_PARTITION_METADATA_KEY]}=")
        has_partition = F.expr(f"contains({PATH_COLUMN}, {partition_prefix})")
        raw_value_sql = _unescape_partition_sql(
            f"substring_index(substring_index({PATH_COLUMN}, {partition_prefix}, -1), '/', 1)"
        )
        existing_value = column(field.name) if field.name in df.columns else None
        value = F.when(
            has_partition, F.expr(convert_sql(raw_value_sql, field.dataType))
        ).otherwise(existing_value)
        df = df.withColumn(field.name, value)
        if RESCUE_COLUMN in df.columns:
            invalid_value = F.when(
                has_partition & column(field.name).isNull(), F.expr(raw_value_sql)
            )
            df = df.withColumn(
                RESCUE_COLUMN, _append_rescued_value(source_name(field), invalid_value)
            )
    return df.drop(PATH_COLUMN)


def _unescape_partition_sql(value_sql: str) -> str:
    """Build SQL that decodes a partition value: URI encoding first, then folder name escaping."""
    for _ in range(2):
        value_sql = (
            f"coalesce(try_url_decode(replace({value_sql}, '+', '%2B')), {value_sql})"
        )
    return f"nullif(replace({value_sql}, '{NULL_PARTITION}'), '')"


def _append_rescued_value(name: str, raw_value: Column) -> Column:
    rescued = F.col(RESCUE_COLUMN)
    entry = F.to_json(F.create_map(F.lit(name), raw_value))
    json_prefix = F.concat(F.left(rescued, F.length(rescued) - 1), F.lit(","))
    merged_json = F.coalesce(F.concat(json_prefix, F.substr(entry, F.lit(2))), entry)
    return F.when(raw_value.isNull(), rescued).otherwise(merged_json)
