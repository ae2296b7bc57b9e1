"""Manage feed schemas, which are declared or inferred once and then pinned to prevent drift."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from quayside.functions.names import make_names_unique
from quayside.storage import Journal

# Holds a JSON object of the values that do not match the pinned schema, or null if there are none.
RESCUE_COLUMN = "_rescued"

_SOURCE_NAME_KEY = "source_name"


def as_schema(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(0)
        .filter("false")
        .select(F.lit(None).cast(schema).alias("r"))
        .select("r.*")
    )


def schema_from_source(
    source_types: Mapping[str, DataType], existing_names: Sequence[str] = ()
) -> StructType:
    """Build a schema from source columns, avoiding name collisions with ``existing_names``.

    A table cannot contain both ``tariff`` and ``Tariff``. On a collision, the later name gets a
    numeric suffix and its source name is stored in the field metadata.
    """
    reserved = [RESCUE_COLUMN, *existing_names]
    unique_names = make_names_unique([*reserved, *source_types])[len(reserved) :]
    return StructType(
        [
            StructField(
                name,
                data_type,
                metadata=(
                    {} if name == original_name else {_SOURCE_NAME_KEY: original_name}
                ),
            )
            for name, (original_name, data_type) in zip(
                unique_names, source_types.items()
            )
        ]
    )


def source_name(field: StructField) -> str:
    """Return the field's exact name in the source data."""
    return field.metadata.get(_SOURCE_NAME_KEY, field.name)


def with_new_columns(pinned: StructType, found: StructType) -> StructType:
    """Return ``pinned`` with any new fields from ``found`` appended. Pinned types are unchanged."""
    known_names = set(map(source_name, pinned))
    new_columns = {
        source_name(field): field.dataType
        for field in found
        if source_name(field) not in known_names
    }
    return StructType([*pinned, *schema_from_source(new_columns, pinned.names)])


class PinnedSchema:
    """The persisted schema of a feed."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._journal = Journal(spark, folder)

    def get(self) -> StructType | None:
        schema_json = self._journal.latest()
        return StructType.fromJson(schema_json) if schema_json else None

    def save(self, schema: StructType) -> None:
        """Pin ``schema``. Called on a feed's first run and for explicit schema migrations."""
        self._journal.append(schema.jsonValue())
