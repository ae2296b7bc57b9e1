"""Parse JSON lines into typed rows without an invalid value failing its record or the load.

The input is a DataFrame with one line per row. Other columns are passed through. Each line is
parsed once, and none of these transformations triggers a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.functions.json_values import (
    convert_variant_sql,
    is_object,
    get_object_fields,
    parse_line,
)
from quayside.functions.quoting import column, quote_identifier, literal
from quayside.sources.schema import RESCUE_COLUMN, as_schema, source_name

MEMBERS_COLUMN = "__members"


def parse_json_objects(
    lines: DataFrame, text_column: str, *, keep_unreadable: bool = False
) -> DataFrame:
    """Parse each line as one complete JSON object, with its top-level fields in ``MEMBERS_COLUMN``.

    Malformed and non-object lines are dropped, or get a null if ``keep_unreadable`` is set.
    """
    parsed = F.col(MEMBERS_COLUMN)
    singleton_or_null = F.when(
        is_object(column(text_column), parsed), F.array(get_object_fields(parsed))
    )
    # Use explode instead of a filter, because predicate pushdown would repeat the parsing.
    explode = F.explode_outer if keep_unreadable else F.explode
    lines = lines.withColumn(MEMBERS_COLUMN, parse_line(column(text_column)))
    return lines.withColumn(MEMBERS_COLUMN, explode(singleton_or_null))


def read_objects(
    lines: DataFrame,
    schema: StructType | str,
    text_column: str = "line_text",
    *,
    rescue: bool = False,
) -> DataFrame:
    """Parse each valid line into the columns of ``schema``, dropping malformed lines.

    With ``rescue``, unconvertible values and fields missing from the schema are stored as a JSON
    object in the rescue column.
    """
    schema = as_schema(schema)
    df = _bind(parse_json_objects(lines, text_column).drop(text_column), schema)
    return (_with_rescued_data(df, schema) if rescue else df).drop(MEMBERS_COLUMN)


def rescue_lines(
    lines: DataFrame, schema: StructType | str, text_column: str = "line_text"
) -> DataFrame:
    """Parse every line with ``schema``, preserving nonconforming values and malformed lines.

    In addition to the typed columns and the rescue column, each row has ``rescued_names``,
    ``status`` (``clean``, ``rescued`` or ``unreadable``) and, for malformed lines, ``raw_line``.
    """
    schema = as_schema(schema)
    df = _with_rescued_data(
        _bind(parse_json_objects(lines, text_column, keep_unreadable=True), schema),
        schema,
    )
    is_malformed = F.col(MEMBERS_COLUMN).isNull()
    status = F.when(is_malformed, "unreadable").when(
        F.size(MEMBERS_COLUMN) > 0, "rescued"
    )
    return df.withColumns(
        {
            "status": status.otherwise("clean"),
            "rescued_names": F.coalesce(
                F.sort_array(F.map_keys(MEMBERS_COLUMN)), F.array()
            ),
            "raw_line": F.when(is_malformed, column(text_column)),
        }
    ).drop(MEMBERS_COLUMN, text_column)


def _bind(df: DataFrame, schema: StructType) -> DataFrame:
    raw_exprs = [
        f"{MEMBERS_COLUMN}[{literal(source_name(f))}] AS {quote_identifier(f.name)}"
        for f in schema
    ]
    typed_columns = {
        f.name: F.expr(convert_variant_sql(quote_identifier(f.name), f.dataType))
        for f in schema
    }
    return df.selectExpr("*", *raw_exprs).withColumns(typed_columns)


def _with_rescued_data(df: DataFrame, schema: StructType) -> DataFrame:
    """Filter ``MEMBERS_COLUMN`` to values not loaded into any column, and rescue them as JSON."""
    when_clauses = " ".join(
        f"WHEN {literal(source_name(f))} THEN {quote_identifier(f.name)} IS NULL"
        for f in schema
    )
    needs_rescue = (
        f"CASE __name {when_clauses} ELSE true END AND NOT is_variant_null(__value)"
    )
    rescued_fields = F.expr(
        f"map_filter({MEMBERS_COLUMN}, (__name, __value) -> {needs_rescue})"
    )
    not_null_checks = ", ".join(
        f"{quote_identifier(field.name)} IS NOT NULL" for field in schema
    )
    all_fields_parsed = F.expr(
        f"size({MEMBERS_COLUMN}) = size(array_remove(array({not_null_checks}), false))"
    )
    rescued_fields = F.when(
        all_fields_parsed, F.expr("CAST(map() AS map<string,variant>)")
    ).otherwise(rescued_fields)
    rescued_json = F.when(F.size(MEMBERS_COLUMN) > 0, F.to_json(MEMBERS_COLUMN))
    return df.withColumn(MEMBERS_COLUMN, rescued_fields).withColumn(
        RESCUE_COLUMN, rescued_json
    )
