"""Shared SQL fragments for the DuckDB reference queries."""

from __future__ import annotations

_TYPE_PATTERNS = {
    "int": "-?[0-9]+",
    "bigint": "-?[0-9]+",
    "double": r"-?[0-9]+(\.[0-9]+)?",
    "date": "[0-9]{4}-[0-9]{2}-[0-9]{2}",
}


def run_no(arrival_col: str) -> str:
    """Build SQL that assigns a row to a replay run based on its arrival time."""
    return (
        f"CASE WHEN {arrival_col} < TIMESTAMP '2024-02-01' THEN 1 "
        f"WHEN {arrival_col} < TIMESTAMP '2024-03-01' THEN 2 ELSE 3 END"
    )


def strict_cast_sql(text: str, data_type: str) -> str:
    if data_type == "string":
        return text
    matches_pattern = f"regexp_full_match({text}, '{_TYPE_PATTERNS[data_type]}')"
    return f"CASE WHEN {matches_pattern} THEN try_cast({text} AS {data_type}) END"


def field(name: str, data_type: str = "string") -> str:
    """Build SQL that extracts and casts the named field from a :func:`delimited_records_sql` row."""
    return strict_cast_sql(
        f"nullif(fields[list_position(header, '{name}')], '')", data_type
    )


def delimited_files_sql(table: str, delimiter: str) -> str:
    """Build a query for each file's ``run_no``, ``header`` and ``records`` (lists of fields)."""
    return f"""
    SELECT * EXCLUDE (lines), coalesce(lines[1], []) AS header, lines[2:] AS records
    FROM (
        SELECT file_id, file_path, landed_at, {run_no("landed_at")} AS run_no,
               [[CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
                 FOR f IN regexp_extract_all(
                     r || '{delimiter}', '((?:"[^"]*")+|[^{delimiter}]*){delimiter}', 1)]
                FOR r IN regexp_extract_all(file_text, '(?:"[^"]*"|[^"\\r\\n])+')] AS lines
        FROM {table}
    )"""


def delimited_records_sql(table: str, delimiter: str) -> str:
    files_sql = delimited_files_sql(table, delimiter)
    return f"SELECT * EXCLUDE (records), unnest(records) AS fields FROM ({files_sql})"
