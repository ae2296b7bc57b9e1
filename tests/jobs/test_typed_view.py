"""Validate each value in the published inspections view against the source table."""

import json
from datetime import datetime

import pytest

from quayside.jobs import publishing


def _milliseconds(time):
    return time.replace(microsecond=time.microsecond // 1000 * 1000)


def _json(value):
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


SERVED_TYPES = {
    **dict.fromkeys(["inspection_id", "sensor_id", "crew", "fee"], str),
    **dict.fromkeys(["inspected_at", "etl_createat"], _milliseconds),
    **dict.fromkeys(["passed", "tags", "gauge"], _json),
    "seal": lambda value: value.hex().upper(),
}


@pytest.mark.parametrize("job", [publishing.publish_typed_view])
def test_published_values_are_cast_to_derived_types(archive, result):
    published_by_id = {int(row["inspection_id"]): row for row in result.to_pylist()}
    assert result.num_rows == len(archive.rows("inspections"))
    for source_row in archive.rows("inspections"):
        row = published_by_id[source_row["inspection_id"]]
        assert list(row) == list(source_row)
        for name, value in source_row.items():
            if value is None:
                assert row[name] is None
            elif name == "battery":
                assert float(row[name]) == pytest.approx(value)
            elif name == "local_clock":
                assert datetime.fromisoformat(row[name]) == value
            else:
                expected = SERVED_TYPES[name](value) if name in SERVED_TYPES else value
                assert row[name] == (
                    expected[:1000] if isinstance(expected, str) else expected
                )
