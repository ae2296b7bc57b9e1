"""Parse delimited files into typed rows, mapping columns by each file's header.

The input is a DataFrame with the full text of one file per row. Other columns, such as the file ID,
are passed through to the file's records. None of these transformations triggers a shuffle.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.functions.conversion import convert_sql
from quayside.functions.delimited import (
    field_at_sql,
    split_fields_sql,
    header_names_sql,
    header_index_sql,
    split_records_sql,
)
from quayside.functions.quoting import quote_identifier
from quayside.sources.schema import RESCUE_COLUMN, as_schema, source_name

PATH_COLUMN = "__path"
POSITION_COLUMN = "__position"
HEADER_COLUMN = "__header"
RECORDS_COLUMN = "__records"
FIELDS = "__fields"


def split_files(
    files: DataFrame, delimiter: str = ",", text_column: str = "file_text"
) -> DataFrame:
    """Replace each file's text with ``HEADER_COLUMN`` (names) and ``RECORDS_COLUMN`` (data)."""
    return _with_header(files, delimiter, text_column).withColumn(
        RECORDS_COLUMN, _records_after_header()
    )


def split_records(
    files: DataFrame,
    delimiter: str = ",",
    text_column: str = "file_text",
    *,
    keep_empty: bool = False,
    numbered: bool = False,
) -> DataFrame:
    """Return one row per record, with ``HEADER_COLUMN`` and ``FIELDS`` as string arrays.

    With ``keep_empty``, a file with no records produces one row with null fields. ``numbered``
    adds each record's position within its file as ``POSITION_COLUMN``.
    """
    # Exploding a plain column would make Spark infer a filter that splits each file again.
    explode = F.posexplode_outer if keep_empty else F.posexplode
    records = (
        _with_header(files, delimiter, text_column)
        .select("*", explode(_records_after_header()).alias(POSITION_COLUMN, FIELDS))
        .drop(RECORDS_COLUMN)
        .withColumn(FIELDS, F.expr(split_fields_sql(FIELDS, delimiter)))
    )
    return records if numbered else records.drop(POSITION_COLUMN)


def unpivot_records(records: DataFrame) -> DataFrame:
    """Unpivot to one row per record and header name: ``position``, ``column_name`` and ``text``."""
    return (
        records.select(
            "*", F.posexplode_outer(HEADER_COLUMN).alias("position", "column_name")
        )
        .filter("position IS NOT NULL")
        .withColumn("text", F.expr(f"nullif(get({FIELDS}, position), '')"))
        .drop(HEADER_COLUMN, FIELDS)
    )


def bind(
    records: DataFrame,
    schema: StructType | str,
    misfits: str | None = None,
    *,
    exponents: bool = True,
) -> DataFrame:
    """Apply ``schema`` to the records. Empty, missing or unconvertible values become null.

    If ``misfits`` is given, a column of that name lists the ``name`` and raw ``text`` of each
    non-empty field that was not loaded into a column. Fields beyond the header are named by
    position, following Spark's convention: ``_c5`` for the sixth.
    """
    schema = as_schema(schema)
    raw_exprs = [
        f"{field_at_sql(FIELDS, position)} AS {name}"
        for name, position in _column_positions_sql(schema).items()
    ]
    convert = partial(convert_sql, exponents=exponents)
    typed_columns = {
        f.name: F.expr(convert(quote_identifier(f.name), f.dataType)) for f in schema
    }
    df = records.selectExpr("*", *raw_exprs).withColumns(typed_columns)
    if misfits:
        df = df.withColumn(misfits, _rescued_fields(schema))
    return df.drop(HEADER_COLUMN, FIELDS)


def bind_and_rescue(
    records: DataFrame, schema: StructType | str, *, exponents: bool = True
) -> DataFrame:
    """Apply :func:`bind`, storing nonconforming fields as a JSON object in the rescue column."""
    # Build the JSON by concatenation: a header can have duplicate names, but a map cannot.
    entries_sql = (
        f"transform({RESCUE_COLUMN}, f -> btrim(to_json(map(f.name, f.text)), '{{}}'))"
    )
    rescued_json = F.expr(f"concat('{{', array_join({entries_sql}, ','), '}}')")
    df = bind(records, schema, RESCUE_COLUMN, exponents=exponents)
    return df.withColumn(RESCUE_COLUMN, F.when(F.size(RESCUE_COLUMN) > 0, rescued_json))


def read_records(
    files: DataFrame,
    schema: StructType | str,
    delimiter: str = ",",
    text_column: str = "file_text",
) -> DataFrame:
    """Parse whole files into typed records using :func:`split_records` and :func:`bind`."""
    return bind(split_records(files, delimiter, text_column), schema)


def _with_header(files: DataFrame, delimiter: str, text_column: str) -> DataFrame:
    header_sql = header_names_sql(f"get({RECORDS_COLUMN}, 0)", delimiter)
    return (
        files.withColumn(
            RECORDS_COLUMN,
            F.expr(split_records_sql(quote_identifier(text_column), delimiter)),
        )
        .withColumn(HEADER_COLUMN, F.expr(f"coalesce({header_sql}, array())"))
        .drop(text_column)
    )


def _records_after_header() -> Column:
    return F.slice(RECORDS_COLUMN, 2, F.size(RECORDS_COLUMN))


def _column_positions_sql(schema: StructType) -> dict[str, str]:
    """Map each quoted column name to a SQL expression for its position in a record."""
    return {
        quote_identifier(field.name): header_index_sql(
            HEADER_COLUMN, source_name(field), expected_index
        )
        for expected_index, field in enumerate(schema)
    }


def _rescued_fields(schema: StructType) -> Column:
    positions = _column_positions_sql(schema)
    not_null_checks = ", ".join(f"{name} IS NOT NULL" for name in positions)
    parsed_count = f"size(array_remove(array({not_null_checks}), false))"
    parsed_positions = ", ".join(
        f"if({name} IS NULL, -1, {position})" for name, position in positions.items()
    )
    unparsed_positions = (
        f"array_except(sequence(0, size({FIELDS}) - 1), array({parsed_positions}))"
    )
    entry_sql = f"named_struct('name', coalesce(get({HEADER_COLUMN}, i), '_c' || i), 'text', {FIELDS}[i])"
    return F.expr(
        f"CASE WHEN size(array_remove({FIELDS}, '')) = {parsed_count} THEN array() "
        f"ELSE transform(filter({unparsed_positions}, i -> {FIELDS}[i] != ''), i -> {entry_sql}) END"
    )
