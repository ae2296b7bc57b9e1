"""Validate the JSON jobs line by line against Python's standard JSON parser."""

import json
from collections import defaultdict
from contextlib import suppress
from datetime import datetime

import pytest

from quayside.jobs import alarms
from tests.compare import assert_rows_equal


def _make_int_converter(bits):
    return lambda value: (
        value if type(value) is int and -(2**bits) <= value < 2**bits else None
    )


def _time(value):
    with suppress(TypeError, ValueError):
        return datetime.fromisoformat(value)


def _convert_device(value):
    if isinstance(value, dict):
        return {"model": value.get("model"), "firmware": value.get("firmware")}


CONVERTERS = {
    "alarm-id": _make_int_converter(63),
    "station": lambda value: value,
    "raised at": _time,
    "severity": _make_int_converter(31),
    "device": _convert_device,
    "samples": lambda value: value if isinstance(value, list) else None,
    "message": lambda value: value,
}


def _parse_line(line):
    with suppress(ValueError):
        value = json.loads(line["line_text"])
        return value if isinstance(value, dict) else None


def _convert_fields(fields):
    return {name: convert(fields.get(name)) for name, convert in CONVERTERS.items()}


def _infer_type(value):
    type_names = {bool: "boolean", dict: "struct", list: "array", str: "string"}
    return type_names.get(
        type(value), "double" if _make_int_converter(63)(value) is None else "bigint"
    )


def _parse_valid_lines(archive):
    lines = sorted(
        archive.rows("alarm_lines"), key=lambda row: (row["landed_at"], row["line_id"])
    )
    return [
        (line, fields) for line in lines if (fields := _parse_line(line)) is not None
    ]


@pytest.mark.parametrize("job", [alarms.ingest_json_alarms])
def test_keeps_one_record_per_alarm_from_earliest_run(archive, result):
    candidates = defaultdict(list)
    for line, fields in _parse_valid_lines(archive):
        run_no = 1 + sum(
            line["landed_at"] >= datetime(2024, month, 1) for month in (2, 3)
        )
        candidates[_convert_fields(fields)["alarm-id"]].append(
            [*_convert_fields(fields).values(), run_no]
        )

    actual_by_id = {row["alarm_id"]: row for row in result.to_pylist()}
    assert result.num_rows == len(actual_by_id) == len(candidates)
    for alarm_id, records in candidates.items():
        assert list(actual_by_id[alarm_id].values()) in records
        assert actual_by_id[alarm_id]["run_no"] == records[0][-1]


@pytest.mark.parametrize("job", [alarms.ingest_explode_samples])
def test_explodes_samples_only_from_first_record_per_alarm(archive, result):
    first_by_id = {}
    for _, fields in _parse_valid_lines(archive):
        first_by_id.setdefault(
            _convert_fields(fields)["alarm-id"], _convert_fields(fields)
        )
    expected = [
        (alarm_id, index, value, alarm["station"], (alarm["device"] or {}).get("model"))
        for alarm_id, alarm in first_by_id.items()
        if alarm_id is not None
        for index, value in list(enumerate(alarm["samples"] or [])) or [(None, None)]
    ]
    assert_rows_equal(result, expected)


@pytest.mark.parametrize("job", [alarms.rescue_json_fields])
def test_every_value_is_parsed_or_rescued(archive, result):
    actual_by_id = {row["line_id"]: row for row in result.to_pylist()}
    assert result.num_rows == len(archive.rows("alarm_lines"))
    for line in archive.rows("alarm_lines"):
        row, fields = actual_by_id[line["line_id"]], _parse_line(line)
        typed_fields = _convert_fields(fields or {})
        non_null_fields = {
            name: value for name, value in (fields or {}).items() if value is not None
        }
        rescued = {
            name: value
            for name, value in non_null_fields.items()
            if typed_fields.get(name) is None
        }
        assert {**row, "_rescued": row["_rescued"] and json.loads(row["_rescued"])} == {
            "line_id": line["line_id"],
            "status": (
                "unreadable" if fields is None else "rescued" if rescued else "clean"
            ),
            "alarm_id": typed_fields["alarm-id"],
            "raised_at": typed_fields["raised at"],
            "severity": typed_fields["severity"],
            "rescued_names": sorted(rescued),
            "_rescued": rescued or None,
            "raw_line": line["line_text"] if fields is None else None,
        }


@pytest.mark.parametrize("job", [alarms.infer_json_schema])
def test_infers_common_type_for_each_field(archive, result):
    occurrences_by_field = defaultdict(list)
    for line, fields in _parse_valid_lines(archive):
        for name, value in fields.items():
            occurrences_by_field[name].append((line["landed_at"], value))

    expected = []
    for name, occurrences in occurrences_by_field.items():
        values = [value for _, value in occurrences if value is not None]
        types = set(map(_infer_type, values))
        types = {"double"} if types == {"bigint", "double"} else types
        common_type = types.pop() if len(types) == 1 else "string"
        expected.append(
            (
                name,
                common_type,
                len(occurrences),
                len(occurrences) - len(values),
                occurrences[0][0],
            )
        )
    assert_rows_equal(result, expected)
