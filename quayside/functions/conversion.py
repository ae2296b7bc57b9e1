"""Strict conversion of strings to typed values.

Spark's casts are lenient: they accept ``'2024'`` as a date and ``'1d'`` as a double. To avoid
guessing during ingestion, a string that does not match the target type's format converts to null.

The functions take and return SQL strings so that the expressions can be stored in catalog views.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    ShortType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from quayside.functions.quoting import literal

NESTED_TYPES = (ArrayType, MapType, StructType)

_INTEGER_PATTERN = r"-?[0-9]+"
_DECIMAL_PATTERN = _INTEGER_PATTERN + r"(?:\.[0-9]+)?"
_SCIENTIFIC_PATTERN = _DECIMAL_PATTERN + r"(?:[eE][-+]?[0-9]+)?"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP_PATTERN = _DATE_PATTERN + r"[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?"
_TIMEZONE_PATTERN = r"(?:Z|[-+][0-9]{2}:[0-9]{2})"

# Accepted string format for each data type.
_TYPE_PATTERNS = {
    ByteType: _INTEGER_PATTERN,
    ShortType: _INTEGER_PATTERN,
    IntegerType: _INTEGER_PATTERN,
    LongType: _INTEGER_PATTERN,
    FloatType: _SCIENTIFIC_PATTERN,
    DoubleType: _SCIENTIFIC_PATTERN,
    DecimalType: _SCIENTIFIC_PATTERN,
    BooleanType: "(?i:true|false)",
    DateType: _DATE_PATTERN,
    TimestampNTZType: _TIMESTAMP_PATTERN,
    TimestampType: f"{_TIMESTAMP_PATTERN}{_TIMEZONE_PATTERN}?",
}


def convert_sql(text: str, data_type: DataType, *, exponents: bool = True) -> str:
    """Build SQL that casts the expression ``text``, yielding null if malformed or out of range."""
    if isinstance(data_type, StringType):
        return text
    if type(data_type) not in _TYPE_PATTERNS:
        raise ValueError(f"text cannot be converted to {data_type.simpleString()}")
    cast_expr = finite_or_null_sql(
        f"try_cast({text} AS {data_type.simpleString()})", data_type
    )
    pattern = _TYPE_PATTERNS[type(data_type)]
    if pattern == _SCIENTIFIC_PATTERN and not exponents:
        pattern = _DECIMAL_PATTERN
    return f"CASE WHEN {_matches_pattern_sql(text, pattern)} THEN {cast_expr} END"


def is_parsable_type(data_type: DataType) -> bool:
    """Return whether :func:`convert_sql` supports this target type."""
    return isinstance(data_type, StringType) or type(data_type) in _TYPE_PATTERNS


def to_string_sql(expr: str, source_type: DataType) -> str:
    """Build SQL that converts ``expr`` to a string: JSON for nested types, hex for binary."""
    if isinstance(source_type, NESTED_TYPES):
        return f"to_json({expr}, map('ignoreNullFields', 'false'))"
    return f"hex({expr})" if isinstance(source_type, BinaryType) else f"string({expr})"


def finite_or_null_sql(expr: str, data_type: DataType) -> str:
    """Build SQL that replaces non-finite floating-point values, such as overflows, with null."""
    if isinstance(data_type, (FloatType, DoubleType)):
        return f"CASE WHEN abs({expr}) < double('inf') THEN {expr} END"
    return expr


def matches_type_sql(text: str, data_type: DataType) -> str:
    """Build a SQL predicate that checks whether ``text`` can be inferred as ``data_type``.

    Scientific notation is convertible but is not inferred as a double: ``1E5`` is just as likely
    to be a product code.
    """
    if isinstance(data_type, DoubleType):
        return _matches_pattern_sql(text, _DECIMAL_PATTERN)
    return f"({convert_sql(text, data_type)}) IS NOT NULL"


def _matches_pattern_sql(text: str, pattern: str) -> str:
    anchored_pattern = rf"\A{pattern}\z"
    return f"{text} RLIKE {literal(anchored_pattern)}"
