"""Type mappings and casts between Spark types and the serving layer's SQL types."""

from __future__ import annotations

import logging
import re
from typing import Literal

from pyspark.sql.types import (
    DataType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from quayside.functions.conversion import to_string_sql
from quayside.functions.quoting import literal, type_sql

log = logging.getLogger(__name__)

# Default SQL serving type for each stored type.
SERVING_TYPES = {
    "double": "FLOAT",
    "string": "VARCHAR(1000)",
    "int": "INT",
    "timestamp": "DATETIME2(3)",
    "datetime": "DATETIME2(3)",
    "date": "DATE",
    "time": "TIME(7)",
}
# Unmapped types are served as strings. Lowercase makes fallback columns identifiable in a schema.
FALLBACK_TYPE = "varchar(1000)"

# Lossless SQL type for each stored type. Strings are omitted because they also need a length.
EXACT_TYPES = {
    "boolean": "BIT",
    "tinyint": "SMALLINT",
    "smallint": "SMALLINT",
    "int": "INT",
    "bigint": "BIGINT",
    "float": "REAL",
    "double": "FLOAT",
    "date": "DATE",
    "timestamp": "DATETIME2(6)",
    "binary": "VARBINARY(MAX)",
}

# SQL type names that Spark lacks or interprets differently; Spark's FLOAT is only 32 bits.
_SQL_TO_SPARK_NAMES = {
    "float": "double",
    "real": "float",
    "bit": "boolean",
    "varbinary": "binary",
}
_STRING_TYPE_NAMES = ("varchar", "nvarchar")
_SIZED_TYPE_PATTERN = re.compile(r"\s*(\w+)\s*(?:\(\s*(?:(\d+)|max)\s*\))?\s*")

OverflowMode = Literal["cut", "error"]


def to_serving_type(data_type: DataType) -> str:
    return SERVING_TYPES.get(data_type.simpleString(), FALLBACK_TYPE)


def to_serving_schema(stored_schema: StructType) -> dict[str, str]:
    """Map each column to its SQL type, in order, logging a warning for each string fallback."""
    schema = {field.name: to_serving_type(field.dataType) for field in stored_schema}
    for field in stored_schema:
        if schema[field.name] == FALLBACK_TYPE:
            log.warning(
                "Serving %s (%s) as text", field.name, field.dataType.simpleString()
            )
    return schema


def to_spark_type(sql_type: str) -> DataType:
    """Return the Spark type for a SQL type. Spark type names are also accepted."""
    name, _ = _parse_sql_type(sql_type)
    if name in (*_STRING_TYPE_NAMES, "time"):
        return StringType()
    if name == "datetime2":
        return TimestampType()
    return DataType.fromDDL(_SQL_TO_SPARK_NAMES.get(name, sql_type))


def cast_sql(
    expr: str, stored_type: DataType, sql_type: str, overflow: OverflowMode = "error"
) -> str:
    """Build the SQL that casts ``expr`` to the serving type ``sql_type``.

    ``DATETIME2(p)`` is truncated to ``p`` fractional-second digits. A string longer than the ``n``
    code points of ``VARCHAR(n)`` fails at query time, or is truncated if ``overflow="cut"``.
    """
    name, size = _parse_sql_type(sql_type)
    if name == "time" and isinstance(stored_type, (TimestampType, TimestampNTZType)):
        return f"substring_index(string({expr}), ' ', -1)"
    if name == "datetime2" and size is not None and size < 6:
        micros = f"unix_micros(CAST({expr} AS timestamp_ltz))"
        return f"timestamp_micros({micros} - pmod({micros}, {10 ** (6 - size)}))"
    target_type = to_spark_type(sql_type)
    if not isinstance(target_type, StringType):
        return f"CAST({expr} AS {type_sql(target_type)})"
    string_expr = to_string_sql(expr, stored_type)
    if name not in _STRING_TYPE_NAMES or size is None:
        return string_expr
    if overflow == "cut":
        return f"left({string_expr}, {size})"
    error_message = literal(f"a value does not fit {sql_type}")
    return f"if(length({string_expr}) > {size}, raise_error({error_message}), {string_expr})"


def _parse_sql_type(sql_type: str) -> tuple[str, int | None]:
    match = _SIZED_TYPE_PATTERN.fullmatch(sql_type.lower())
    return (
        (match[1], int(match[2]) if match[2] else None) if match else (sql_type, None)
    )
