"""Generate a small archive of edge cases. All data, including the malformed text, is synthetic.

Values are sampled from short lists to produce duplicate keys, tied timestamps and boundary values.
"""

from __future__ import annotations

import csv
import io
import json
from datetime import date, datetime, timezone
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

ARRIVAL_TIMES = [
    datetime(2023, 12, 31),
    datetime(2024, 1, 20),
    datetime(2024, 1, 31, 23, 59, 59, 999999),
    datetime(2024, 2, 1),
    datetime(2024, 2, 29, 12),
    datetime(2024, 3, 1),
    datetime(2024, 3, 1, 0, 0, 0, 500000),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 25),
    datetime(2024, 5, 1),
]
TIMES = [
    *ARRIVAL_TIMES,
    datetime(2023, 1, 1),
    datetime(2024, 1, 25),
    datetime(2024, 3, 9, 2, 45),
]
INVALID_TIMES = [
    None,
    datetime(1969, 12, 31, 23, 59, 59, 999),
    datetime(9000, 1, 1, 0, 0, 0, 7),
]
SENSORS = [None, 0, 1, 1, 1, 2, -3, 2**63 - 1]
STATIONS = [
    None,
    "",
    "A-1",
    "A-1",
    "A-1",
    "a-1",
    " A-1 ",
    "B-2",
    "ø-3",
    "\tB-2",
    '\x00"',
]
MEASUREMENTS = [
    None,
    0.0,
    -0.0,
    1.5,
    2.25,
    -9999.0,
    float("nan"),
    float("inf"),
    float("-inf"),
    1e-7,
]
REMARKS = [
    None,
    None,
    "",
    " ",
    'say "hi", \\',
    "two\r\nlines\n",
    "cr\ronly",
    "NULL",
    "水位😀",
]
GAINS = [
    None,
    Decimal("1.0000"),
    Decimal("1.0000"),
    Decimal("0.0001"),
    Decimal("-9999.9999"),
]

INTEGER_STRINGS = [
    "1",
    "2",
    "007",
    "7",
    "-3",
    "0",
    "",
    "n/a",
    "2147483648",
    "9223372036854775808",
]
NUMBER_STRINGS = ["3.50", "3.5", "4", "-0.25", "3,5", "1,2,3", "", "NaN", "1d"]
DATE_STRINGS = ["2024-02-29", "2024-03-01", "2024-02-31", "31.02.24", "2024", ""]
TIMESTAMP_STRINGS = ["2024-03-10T02:30:00.000001", "2024-02-31T00:00:00.000000", "soon"]
FREE_TEXT_STRINGS = [
    "",
    " x ",
    "NULL",
    "a,b;c",
    '"',
    'say "hi"',
    "l1\r\n\r\nl2\n",
    "\\",
    "#1",
]
FREE_TEXT_STRINGS += ["007", "{ø}"]
STRINGS_BY_FIELD = {
    **dict.fromkeys(["Order Id", "Qty #", "meter_id", "pulses"], INTEGER_STRINGS),
    **dict.fromkeys(["Price/Unit %", "kwh", "energy_kwh"], NUMBER_STRINGS),
    **dict.fromkeys(["ship-date", "read_on"], DATE_STRINGS),
}
ORDER_COLUMNS = [
    "Order Id",
    "Station",
    "ship-date",
    "Qty #",
    "Price/Unit %",
    "Note.",
    "_source",
    "x",
]
METER_COLUMNS = [
    "meter_id",
    "read_on",
    "kwh",
    "pulses",
    "tariff",
    "Tariff",
    "energy_kwh",
    "firmware",
]

ALARM_VALUES = {
    "station": ["A-1", "", 'å\n"', None],
    "raised at": [*TIMESTAMP_STRINGS, 20240101, None],
    "severity": [1, -2, 2**31, "high", True, [1], None],
    "device": [
        {"model": "M", "firmware": "1.02"},
        {"model": None, "x": 1},
        {},
        "gone",
        [],
        None,
    ],
    "samples": [[1, 2.5, None, 1], [], [None], "none", {"a": 1}, 3, None],
    "message": ["ok", None],
    "Severity": [3],
    "a.b`c'?": [1, 2**64, None],
    "ratio": [1, 1.0],
    "nested": [{"deep": [1, {"k": None}]}],
    "never": [None],
    "flag": [False],
    "😀": [[]],
}
MALFORMED_LINES = ["", "  ", "[]", "7", "null", '{"alarm-id": 1']
MALFORMED_LINES += ['{"alarm-id": 1} x', "{}{}", "{}]", "{},1"]
COLUMN_NAMES = [
    "a",
    "A",
    "a.",
    "_a",
    " _a",
    "-a",
    "%",
    "",
    "a - b",
    " É ",
    "é",
    "a\tb\n",
]


def write_edge_case_archive(output_dir: Path, template: Path) -> None:
    """Write the edge-case tables to ``output_dir``, using the table schemas in ``template``."""
    rng = Random(7)
    choice = rng.choice
    changes = [
        (i, choice(SENSORS[1:]), choice("IUUDd"), choice(TIMES), choice(STATIONS))
        + (choice(GAINS), choice(ARRIVAL_TIMES))
        for i in range(90)
    ]
    export_dates = [
        date(2024, 1, 1),
        date(2024, 1, 31),
        date(2024, 3, 1),
        date(2024, 3, 15),
    ]
    tables = {
        "readings": [_make_reading(rng, i) for i in range(900)],
        "order_files": [
            _file(rng, i, ORDER_COLUMNS, ",", ARRIVAL_TIMES) for i in range(30)
        ],
        # No meter files arrive in the first run, so the schema is inferred from drifted files.
        "meter_files": [
            _file(rng, i, [*METER_COLUMNS, "_batch", "%"], ";", ARRIVAL_TIMES[3:])
            for i in range(30)
        ],
        "alarm_lines": [
            (i, "f", choice(ARRIVAL_TIMES), _make_alarm_line(rng)) for i in range(200)
        ],
        "sensor_snapshots": [
            (
                choice([*SENSORS, *range(9)]),
                choice(STATIONS[:4]),
                choice(["m", None]),
                "",
            )
            + (
                choice(GAINS[:3]),
                choice([True, True, False, None]),
                choice(export_dates),
            )
            for _ in range(60)
        ],
        "sensor_changes": changes + rng.choices(changes, k=30),
        "inspections": [_make_inspection(rng, i) for i in range(40)],
        "backfill_requests": [
            (i, choice(SENSORS), choice([None, *TIMES]), choice([None, *TIMES]))
            + (choice([None, -1, 0, 1440, 7200, 7200, 10001, 2**31 - 1]),)
            for i in range(80)
        ],
        "feed_columns": [
            (i, choice([1, 1, i // 2]), choice(range(3)), choice(COLUMN_NAMES))
            + (
                choice([None, "", "int", "INT", "time", "datetime", "bigint"]),
                rng.random() < 0.2,
            )
            for i in range(120)
        ],
        "load_runs": [
            (
                i,
                choice(STATIONS[1:]),
                choice([*TIMES, INVALID_TIMES[1]]),
                i % 3 > 0,
                choice([True, False]),
            )
            for i in range(50)
        ],
        "stations": [
            ("A-1", "One", "N", 60),
            ("B-2", None, None, None),
            ("Ø-3", "One", "S", -90),
        ],
    }
    for name, rows in tables.items():
        schema = pq.read_schema(template / f"{name}.parquet")
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        pq.write_table(table, output_dir / f"{name}.parquet")


def _make_reading(rng: Random, seq: int) -> tuple:
    choice = rng.choice
    key = (choice(TIMES + INVALID_TIMES), choice(SENSORS), choice(STATIONS))
    if seq % 3 == 0:
        key = (datetime(2024, 1, 25), 1, "A-1")
    values = (choice(MEASUREMENTS), choice([None, 0, 0, 1, 2]), choice(REMARKS))
    return (seq, *key, *values, choice(["f1", "f2", "f3", ""]), choice(ARRIVAL_TIMES))


def _file(
    rng: Random, index: int, columns: list[str], delimiter: str, arrival_times: list
) -> tuple:
    choice = rng.choice
    header = rng.sample(columns, rng.randint(len(columns) - 2, len(columns)))
    buffer = io.StringIO()
    line_ending = choice(["\n", "\r\n"])
    quoting = choice([csv.QUOTE_MINIMAL, csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    writer = csv.writer(
        buffer, delimiter=delimiter, lineterminator=line_ending, quoting=quoting
    )
    writer.writerows([[]] * choice([0, 0, 1]) + [header])
    for _ in range(choice([0, 1, 8, 20])):
        fields = [
            choice(STRINGS_BY_FIELD.get(name, FREE_TEXT_STRINGS))
            for name in [*header, "", ""]
        ]
        writer.writerow(
            fields[: len(header) + choice([0, 0, 0, 0, 2, -2, -len(header)])]
        )
    content = (
        ""
        if index % 10 == 0
        else buffer.getvalue().removesuffix(choice(["", line_ending]))
    )
    path = choice(
        ["a.csv", "A.csv", "../_hidden *[ø].csv.gz", "a.csv/b", "", *[f"f{index}"] * 5]
    )
    return (
        index - 2,
        path,
        choice([*TIMES, INVALID_TIMES[1]]),
        choice(arrival_times),
        content,
    )


def _make_alarm_line(rng: Random) -> str:
    if rng.random() < 0.15:
        return rng.choice(MALFORMED_LINES)
    values_by_field = {"alarm-id": [*range(40), None, "x", 2**63], **ALARM_VALUES}
    names = rng.sample(
        list(values_by_field), rng.choice([0, 9, 12, len(values_by_field)])
    )
    fields = {name: rng.choice(values_by_field[name]) for name in names}
    separators = rng.choice([(",", ":"), (" ,\t", " : "), (",\r", ":")])
    return " " * rng.randint(0, 1) + json.dumps(
        fields, separators=separators, ensure_ascii=rng.random() < 0.5
    )


def _make_inspection(rng: Random, inspection_id: int) -> tuple:
    choice = rng.choice
    utc_times = [
        time.replace(tzinfo=timezone.utc) for time in [*TIMES, INVALID_TIMES[1]]
    ]
    return (
        *(
            inspection_id,
            choice(SENSORS),
            choice([*STATIONS, "😀" * 8]),
            choice([None, *utc_times]),
        ),
        *(
            choice([None, *TIMES]),
            choice([None, date(2024, 2, 29)]),
            choice([None, 0, 100]),
        ),
        *(
            choice([None, -3]),
            choice([None, 0.1]),
            choice([None, 3.3]),
            choice([None, True, False]),
        ),
        *(
            choice([None, Decimal("0.00"), Decimal("-0.10")]),
            choice([None, b"", b"\xff" * 600]),
        ),
        *(
            choice([None, [], [None], ["t"] * 400]),
            choice([None, {"kind": None, "depth_cm": None}]),
        ),
        *(
            choice([None, "", "x" * 999 + "😀y", " " * 1000, "é" * 9000]),
            choice(utc_times),
        ),
    )
