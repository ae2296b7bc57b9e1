"""SQL quoting and escaping, so that names and paths from source data are never parsed as syntax."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType


def quote_identifier(name: str) -> str:
    """Quote ``name`` as a single Spark SQL identifier, even if it contains dots or spaces."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> list[str]:
    return [quote_identifier(name) for name in names]


def literal(text: str) -> str:
    """Quote ``text`` as a Spark SQL string literal, escaped to prevent variable substitution."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def column(name: str) -> Column:
    """Return the top-level column with this exact name."""
    return F.col(quote_identifier(name))


def type_sql(data_type: DataType) -> str:
    """Format a data type as Spark SQL DDL, quoting nested field names."""
    if isinstance(data_type, StructType):
        fields = ", ".join(
            f"{quote_identifier(f.name)}: {type_sql(f.dataType)}" for f in data_type
        )
        return f"struct<{fields}>"
    if isinstance(data_type, ArrayType):
        return f"array<{type_sql(data_type.elementType)}>"
    if isinstance(data_type, MapType):
        return f"map<{type_sql(data_type.keyType)}, {type_sql(data_type.valueType)}>"
    return data_type.simpleString()
