"""Split delimited text into records and fields.

Spark's CSV reader maps fields by position and needs the field count up front, so it cannot handle
headers that vary between files. These expressions parse each record into an array of strings.

Records end with LF, CRLF or the end of the input, and empty lines are skipped. A double-quoted
field may contain the delimiter, line breaks and doubled quotes. There is no other escaping, and
nothing is trimmed except leading byte order marks (BOMs) and a CR at the very end of the input.

The functions take and return SQL strings so that the expressions can be stored in catalog views.
"""

from __future__ import annotations

import re

from quayside.functions.quoting import literal

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# All repeated groups are possessive to avoid a stack overflow when matching long fields.
_QUOTED_PATTERN = r'(?:"[^"]*+")*+'
_LINE_END_PATTERN = r"\r?(?:\n|\z)"
# Fast path: most records are a single unquoted line, which can be matched without parsing fields.
_UNQUOTED_LINE_PATTERN = rf'[^"\r\n]+(?={_LINE_END_PATTERN})'


def split_records_sql(text: str, delimiter: str) -> str:
    """Build SQL that splits ``text`` into an array of records, starting with the header."""
    sep, first_char = _build_delimiter_patterns(delimiter)
    field_re = rf"{_QUOTED_PATTERN}(?:[^{first_char}\r\n]++|(?!{sep}){first_char}|\r(?!\n|\z))*+"
    record_re = rf"{_UNQUOTED_LINE_PATTERN}|(?!{_LINE_END_PATTERN}){field_re}(?:{sep}{field_re})*+"
    # Strip only one BOM, matching Spark's line reader.
    body = (
        f"if(startswith({text}, {literal(BYTE_ORDER_MARK)}), substr({text}, 2), {text})"
    )
    return f"regexp_extract_all({body}, {literal(record_re)}, 0)"


def split_fields_sql(record: str, delimiter: str) -> str:
    """Build SQL that splits ``record`` into an array of unquoted fields."""
    sep, first_char = _build_delimiter_patterns(delimiter)
    field_re = rf"({_QUOTED_PATTERN}(?:[^{first_char}]++|(?!{sep}){first_char})*+){sep}"
    raw_fields = f"regexp_extract_all(concat({record}, {literal(delimiter)}), {literal(field_re)}, 1)"
    is_quoted = """sent LIKE '"%"'"""
    unquoted = """replace(substr(sent, 2, length(sent) - 2), '""', '"')"""
    return (
        f"""CASE WHEN contains({record}, '"') """
        f"THEN transform({raw_fields}, sent -> if({is_quoted}, {unquoted}, sent)) "
        f"ELSE split({record}, {literal(sep)}) END"
    )


def header_names_sql(header: str, delimiter: str) -> str:
    """Build SQL that splits the ``header`` record into an array of column names."""
    return split_fields_sql(
        f"trim(LEADING {literal(BYTE_ORDER_MARK)} FROM {header})", delimiter
    )


def ends_in_quotes_sql(text: str, delimiter: str) -> str:
    """Build SQL that checks whether the partial record ``text`` ends inside a quoted field."""
    sep, first_char = _build_delimiter_patterns(delimiter)
    closed_field_re = (
        rf'{_QUOTED_PATTERN}(?!")(?:[^{first_char}]++|(?!{sep}){first_char})*+'
    )
    closed_record_re = rf"\A{closed_field_re}(?:{sep}{closed_field_re})*+\z"
    return f"NOT {text} RLIKE {literal(closed_record_re)}"


def header_index_sql(header: str, name: str, expected_index: int) -> str:
    """Build SQL for the zero-based index of ``name`` in ``header``, or -1 if it is missing.

    ``expected_index`` is checked first to avoid a cost quadratic in the number of columns.
    """
    fallback = f"int(array_position({header}, {literal(name)})) - 1"
    return f"if(get({header}, {expected_index}) = {literal(name)}, {expected_index}, {fallback})"


def field_at_sql(fields: str, index: str) -> str:
    """Build SQL for the field at ``index``, or null if it is empty or missing."""
    return f"nullif(get({fields}, {index}), '')"


def _build_delimiter_patterns(delimiter: str) -> tuple[str, str]:
    """Return regex patterns for the full delimiter and for its first character."""
    if not delimiter or set(delimiter) & set('"\r\n'):
        raise ValueError(f"{delimiter!r} cannot separate fields")
    return re.escape(delimiter), re.escape(delimiter[0])
