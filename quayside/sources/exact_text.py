"""Reader and writer options for lossless round trips through Spark's text formats.

The defaults truncate timestamps to milliseconds, trim whitespace and read empty strings as null.
"""

from __future__ import annotations

_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

WRITE_OPTIONS = {
    # Limit file size: fields may contain line breaks, and multiline CSV is not splittable.
    "csv": {**_CSV_OPTIONS, **_TIMESTAMP_OPTIONS, "maxRecordsPerFile": "100000"},
    "json": _TIMESTAMP_OPTIONS,
    "xml": {"rowTag": "row", **_TIMESTAMP_OPTIONS},
}
READ_OPTIONS = {
    # Spark reads an unquoted empty field as nullValue. Using a sentinel that never occurs in the
    # data preserves quoted empty fields as empty strings.
    "csv": {
        **_CSV_OPTIONS,
        "multiLine": "true",
        "enforceSchema": "false",
        "nullValue": "\uffff\ufffe",
    },
    "xml": {"rowTag": "row", "ignoreSurroundingSpaces": "false"},
}
