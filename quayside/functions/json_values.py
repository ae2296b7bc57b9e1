"""Parse JSON objects into maps of variants, preserving each value's original JSON type."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegralType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from quayside.functions.conversion import convert_sql, finite_or_null_sql
from quayside.functions.quoting import type_sql

# The fast parser, try_parse_json, treats strings over 20 million characters as malformed.
_SHORT_LINE_BYTES = 16 << 20
# Variants are limited to 128 MiB. Fail on oversized objects instead of skipping them as malformed.
_MAX_LINE_BYTES = 96 << 20
_JSON_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}


def parse_line(line: Column) -> Column:
    """Parse a line once for use by :func:`is_object` and :func:`get_object_fields`.

    Spark's parser ignores anything after the first value. To detect trailing content, the line is
    wrapped in the array ``[line, hash]``, and :func:`is_object` checks that the hash is at index 1.
    """
    wrapped = F.concat(F.lit("["), line, F.lit(","), F.xxhash64(line), F.lit("]"))
    n_bytes = F.octet_length(line)
    size_error = F.raise_error(f"a JSON line has more than {_MAX_LINE_BYTES} bytes")
    return (
        F.when(n_bytes <= _SHORT_LINE_BYTES, F.try_parse_json(wrapped))
        .when(
            n_bytes <= _MAX_LINE_BYTES,
            F.from_json(wrapped, "variant", _JSON_PARSER_OPTIONS),
        )
        .when(line.rlike(r"\A\s*\{"), size_error)
    )


def is_object(line: Column, parsed: Column) -> Column:
    """Return true if the line is exactly one complete JSON object, otherwise false or null."""
    hash_matches = F.try_variant_get(parsed, "$[1]", "bigint") == F.xxhash64(line)
    return line.rlike(r"\A\s*\{") & hash_matches


def get_object_fields(parsed: Column) -> Column:
    """Return the top-level fields of a parsed object as a map keyed by exact field name."""
    return F.try_variant_get(parsed, "$[0]", "map<string,variant>")


def variant_type_sql(expr: str) -> str:
    """Build SQL for the type name: VOID, BOOLEAN, BIGINT, DECIMAL, DOUBLE, STRING, ARRAY, OBJECT."""
    return (
        f"substring_index(substring_index(schema_of_variant({expr}), '<', 1), '(', 1)"
    )


def convert_variant_sql(expr: str, data_type: DataType) -> str:
    """Build SQL that casts a variant to ``data_type``, yielding null on type mismatch or overflow.

    Dates and timestamps are parsed from strings. If the target type is string, non-string values
    are kept as JSON text.
    """
    cast_expr = f"try_cast({expr} AS {type_sql(data_type)})"
    if isinstance(data_type, (DateType, TimestampType, TimestampNTZType)):
        return convert_sql(f"try_cast({expr} AS string)", data_type)
    if isinstance(data_type, IntegralType):
        allowed_types = "'BIGINT'"
    elif isinstance(data_type, NumericType):
        allowed_types = "'BIGINT', 'DECIMAL', 'DOUBLE'"
    elif isinstance(data_type, BooleanType):
        allowed_types = "'BOOLEAN'"
    else:
        return cast_expr
    return f"CASE WHEN {variant_type_sql(expr)} IN ({allowed_types}) THEN {finite_or_null_sql(cast_expr, data_type)} END"
