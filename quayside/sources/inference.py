"""Infer column types from all values in a feed, using one aggregation grouped by column name."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FractionalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from quayside.functions.conversion import matches_type_sql
from quayside.functions.json_values import variant_type_sql
from quayside.sources.delimited import unpivot_records
from quayside.sources.json_lines import MEMBERS_COLUMN, parse_json_objects
from quayside.sources.schema import schema_from_source, source_name

# Types to try for delimited text, in order, before falling back to string. Integers are 64-bit
# because IDs can grow far beyond the range seen in a feed's first files.
CANDIDATE_TYPES = (
    LongType(),
    DoubleType(),
    BooleanType(),
    DateType(),
    TimestampNTZType(),
)


def profile_columns(
    records: DataFrame, candidates: Sequence[DataType] = CANDIDATE_TYPES
) -> DataFrame:
    """Profile delimited records, returning one row per header name.

    ``n_values`` counts the non-empty values and ``n_fitting`` maps each type to its match count.
    ``column_type`` is the first type that matches every value, and ``position`` is the column's
    lowest index in any header.
    """
    type_names = [candidate.simpleString() for candidate in candidates]
    match_counts = [
        F.count_if(F.expr(matches_type_sql("text", candidate)))
        for candidate in candidates
    ]
    counts_by_type = F.map_from_arrays(
        F.lit([*type_names, "string"]), F.array(*match_counts, F.count("text"))
    )
    n_values = F.col("n_values")
    matching_types = [
        F.when((n_values > 0) & (F.col("n_fitting")[t] == n_values), t)
        for t in type_names
    ]
    return (
        unpivot_records(records)
        .groupBy("column_name")
        .agg(
            F.min("position").alias("position"),
            F.count("text").alias("n_values"),
            counts_by_type.alias("n_fitting"),
        )
        .withColumn("column_type", F.coalesce(*matching_types, F.lit("string")))
    )


def infer_delimited_schema(
    records: DataFrame, candidates: Sequence[DataType] = CANDIDATE_TYPES
) -> StructType:
    """Infer a schema that covers every header name and value in ``records``."""
    profile = profile_columns(records, candidates).select(
        "position", "column_name", "column_type"
    )
    columns = sorted(profile.collect())
    return schema_from_source(
        {name: DataType.fromDDL(type_ddl) for _, name, type_ddl in columns}
    )


def detect_schema_drift(
    records: DataFrame,
    pinned_schema: StructType,
    candidates: Sequence[DataType] = CANDIDATE_TYPES,
) -> DataFrame:
    """Report the pinned type, newly inferred type and mismatch count for each header name.

    A column missing from the schema has no pinned type, and all its values count as mismatches.
    """
    column_name = F.col("column_name")
    pinned_type_cases = [
        F.when(column_name == source_name(f), f.dataType.simpleString())
        for f in pinned_schema
    ]
    declared_types = [
        f.dataType for f in pinned_schema if not isinstance(f.dataType, StringType)
    ]
    match_count = F.coalesce(F.try_element_at("n_fitting", "pinned_type"), F.lit(0))
    return (
        profile_columns(records, list(dict.fromkeys([*candidates, *declared_types])))
        .withColumn(
            "pinned_type", F.coalesce(*pinned_type_cases, F.lit(None).cast("string"))
        )
        .select(
            "column_name",
            "pinned_type",
            F.col("column_type").alias("fresh_type"),
            "n_values",
            (F.col("n_values") - match_count).alias("n_misfits"),
        )
    )


def profile_json_fields(
    lines: DataFrame, text_column: str, *aggregates: Column
) -> DataFrame:
    """Return the type, counts and ``aggregates`` for each top-level field in the valid JSON lines.

    Integers that fit in 64 bits are ``bigint`` and other numbers are ``double``. Fields with mixed
    types or only null values are ``string``.
    """
    observed_types = F.array_remove(F.collect_set("kind"), "VOID")
    inferred_type = (
        F.when(F.size(observed_types) == 0, "string")
        .when(observed_types == F.lit(["BIGINT"]), "bigint")
        .when(
            F.size(
                F.array_except(observed_types, F.lit(["BIGINT", "DECIMAL", "DOUBLE"]))
            )
            == 0,
            "double",
        )
        .when(observed_types == F.lit(["BOOLEAN"]), "boolean")
        .when(observed_types == F.lit(["OBJECT"]), "struct")
        .when(observed_types == F.lit(["ARRAY"]), "array")
        .otherwise("string")
    )
    return (
        parse_json_objects(lines, text_column)
        .select("*", F.explode(MEMBERS_COLUMN).alias("field_name", "field_value"))
        .withColumn("kind", F.expr(variant_type_sql("field_value")))
        .groupBy("field_name")
        .agg(
            inferred_type.alias("inferred_type"),
            F.count("*").alias("n_present"),
            F.count_if(F.col("kind") == "VOID").alias("n_null"),
            *aggregates,
        )
    )


def infer_json_lines_schema(lines: DataFrame, text_column: str) -> StructType:
    """Infer a schema from the valid JSON lines, including nested fields, sorted by field name."""
    fields = (
        parse_json_objects(lines, text_column)
        .select(F.explode(MEMBERS_COLUMN))
        .groupBy("key")
        .agg(F.schema_of_variant_agg("value"))
    )
    types = {
        name: _to_storable_type(
            DataType.fromDDL(type_ddl.replace("OBJECT<", "STRUCT<"))
        )
        for name, type_ddl in sorted(fields.collect())
    }
    return schema_from_source(types)


def _to_storable_type(data_type: DataType) -> DataType:
    """Map an inferred JSON type to one a table can store, falling back to a JSON string."""
    if isinstance(data_type, ArrayType):
        return ArrayType(_to_storable_type(data_type.elementType))
    if (
        isinstance(data_type, StructType)
        and len(set(map(str.lower, data_type.names))) == len(data_type) > 0
    ):
        return StructType(
            [StructField(f.name, _to_storable_type(f.dataType)) for f in data_type]
        )
    if isinstance(data_type, FractionalType):
        return DoubleType()
    return data_type if isinstance(data_type, (LongType, BooleanType)) else StringType()
