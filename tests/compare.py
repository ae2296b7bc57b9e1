"""Helpers for comparing results regardless of row order and inspecting query plans."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable
from contextlib import redirect_stdout
from datetime import datetime, timezone
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, including the details of each operator."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_scanned_files(df: DataFrame) -> set[str]:
    """Return the files the rows are read from. Unlike ``inputFiles``, this omits pruned files."""
    return {name for (name,) in df.selectExpr("input_file_name()").collect()}


def count_shuffled_rows(df: DataFrame) -> float:
    """Execute the query and sum the row counts of the shuffle stages in its final plan."""
    df.collect()
    counts = re.findall(
        r"ShuffleQueryStage .*rowCount=([^)]+)\)", get_physical_plan(df)
    )
    return sum(map(float, counts))


def run_duckdb_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB, with each Parquet table in ``data_dir`` exposed as a view."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return connection.sql(statement).to_arrow_table()


def assert_rows_equal(actual: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, counting duplicates. Floats use a small tolerance."""
    actual_rows = sorted(map(_normalize_value, collect_rows(actual)), key=_sort_key)
    expected_rows = sorted(map(_normalize_value, expected), key=_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert row == expected_row or _is_close(
            row, expected_row
        ), f"found {row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same column names, types and rows."""
    assert _layout(actual) == _layout(
        expected
    ), f"{_layout(actual)} != {_layout(expected)}"
    assert_rows_equal(actual, collect_rows(expected))


def _layout(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, _type_name(field.type)) for field in table.schema]


def _type_name(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list of {_type_name(data_type.value_type)}"
    return (
        "instant"
        if pa.types.is_timestamp(data_type) and data_type.tz
        else str(data_type)
    )


def _normalize_value(value: object) -> object:
    if isinstance(value, dict):
        return _normalize_value(list(value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else value + 0.0
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc)
    return value


def _sort_key(row: tuple) -> tuple[str, list[float]]:
    masked_row = [0.0 if isinstance(value, float) else value for value in row]
    return repr(masked_row), [value for value in row if isinstance(value, float)]


def _is_close(one: object, other: object) -> bool:
    if isinstance(one, tuple) and isinstance(other, tuple):
        return len(one) == len(other) and all(map(_is_close, one, other))
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other
