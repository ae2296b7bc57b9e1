"""Tests for reading delimited text. The malformed values are synthetic test data."""

import csv
import gzip
import io
import json
from datetime import date, datetime, timezone
from decimal import Decimal
from random import Random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from quayside.functions.conversion import convert_sql
from quayside.sources import split_delimited
from quayside.sources.delimited import (
    FIELDS,
    HEADER_COLUMN,
    PATH_COLUMN,
    POSITION_COLUMN,
    bind_and_rescue,
    unpivot_records,
    read_records,
    split_records,
)
from quayside.sources.inference import infer_delimited_schema
from quayside.sources.schema import source_name
from quayside.sources.split_delimited import (
    with_line_positions,
    parse_records_from_lines,
    parse_records_single_pass,
)
from tests.compare import (
    assert_rows_equal,
    get_physical_plan,
    collect_rows,
    count_shuffled_rows,
)


def _files(spark, *texts):
    return spark.range(1).select(F.explode(F.lit(list(texts))).alias("file_text"))


def _generate_random_file(rng, delimiter, n_records):
    """Return random ``csv.writer`` output and the expected (header, fields) of each record."""
    fragments = ["a", "é", " ", '"', "\n", "\r\n", "\\", "#", "NULL", delimiter]
    header = [f"h{delimiter * rng.randint(0, 1)}{i}" for i in range(rng.randint(1, 4))]

    def generate_field():
        return "".join(rng.choices(fragments, k=rng.randint(0, 5)))

    records = [
        [generate_field() for _ in range(rng.randint(0, 5))] for _ in range(n_records)
    ]
    buffer = io.StringIO()
    line_ending = rng.choice(["\n", "\r\n"])
    csv.writer(buffer, delimiter=delimiter, lineterminator=line_ending).writerows(
        [[], header, *records]
    )
    content = buffer.getvalue().removesuffix(rng.choice(["", line_ending]))
    return content, [(header, fields) for fields in records if fields]


@pytest.mark.parametrize("delimiter", [",", ";", "|", "\t", "^", "]"])
def test_whole_file_parser_round_trips_csv_writer_output(spark, delimiter):
    texts, records = zip(
        *(
            _generate_random_file(Random(seed), delimiter, seed % 9)
            for seed in range(60)
        )
    )
    assert_rows_equal(split_records(_files(spark, *texts), delimiter), sum(records, []))


def _parse_in_blocks(spark, input_dir, block_bytes):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", block_bytes)
    lines_df = with_line_positions(session.read.text(str(input_dir), lineSep="\n"))
    return parse_records_from_lines(lines_df, ",").drop(POSITION_COLUMN)


def _parse_in_one_pass(spark, input_dir, **options):
    lines_df = with_line_positions(spark.read.text(str(input_dir), lineSep="\n"))
    return parse_records_single_pass(lines_df, ",", **options).drop(POSITION_COLUMN)


@pytest.mark.parametrize(
    ("block_bytes", "piece_lines"), [(23, 999), (1 << 20, 999), (200, 2)]
)
def test_block_parser_round_trips_csv_writer_output(
    spark, landing, monkeypatch, block_bytes, piece_lines
):
    monkeypatch.setattr(split_delimited, "_PIECE_LINES", piece_lines)
    long_field = "\n".join(["over several blocks"] * 9)
    (landing / "long").write_text(f'h\n"{long_field}"\n' + "plain\n" * 20)
    expected = [("long", ["h"], [text]) for text in [long_field] + ["plain"] * 20]
    for seed in range(4):
        text, records = _generate_random_file(Random(seed), ",", 12 * seed)
        (landing / str(seed)).write_bytes(text.encode())
        expected += [(str(seed), *record) for record in records]
    actual_df = _parse_in_blocks(spark, landing, block_bytes)
    assert_rows_equal(
        actual_df.select(
            F.substring_index(PATH_COLUMN, "/", -1), HEADER_COLUMN, FIELDS
        ),
        expected,
    )


def test_all_parsers_agree_on_edge_cases(spark, landing, monkeypatch):
    monkeypatch.setattr(split_delimited, "_CUT_BYTES", 3)
    texts = [
        '\n\r\n"two\nlines",b\n1,2',
        'a,b\n5" pipe,1\n"x\ny",2\n7" pipe,3\n',
        'a,b\n"x\ny","z\n\nw"\n"never closed,1\n2,3\n',
        "\N{BYTE ORDER MARK}a\n1",
        "\n\n",
        "a\n1\r",
        "\N{BYTE ORDER MARK}\N{BYTE ORDER MARK}a\n1",
    ]
    fragments = [*'aa,,""\n\n\r', "\N{BYTE ORDER MARK}"]
    texts += [
        "".join(Random(seed).choices(fragments, k=seed % 25)) for seed in range(300)
    ]
    for file_index, text in enumerate(texts):
        (landing / str(file_index)).write_bytes(text.encode())
    files_df = spark.range(1).select(
        F.posexplode(F.lit(texts)).alias("number", "file_text")
    )
    expected = collect_rows(split_records(files_df))
    file_index = F.substring_index(PATH_COLUMN, "/", -1).cast("int")
    for records_df in (
        _parse_in_blocks(spark, landing, 16),
        _parse_in_one_pass(spark, landing),
    ):
        assert_rows_equal(
            records_df.select(file_index, HEADER_COLUMN, FIELDS), expected
        )


def test_shuffles_only_multiline_records(spark, landing):
    (landing / "a").write_text("h\n" + ('"quoted"\n' * 999 + '"two\nlines"\n') * 10)
    records_df = _parse_in_blocks(spark, landing, 20_000)
    assert records_df.count() == 10_000 and count_shuffled_rows(records_df) < 50


def test_parses_large_compressed_file_in_parallel(spark, landing, monkeypatch):
    monkeypatch.setattr(split_delimited, "_CUT_BYTES", 2000)
    (landing / "a.gz").write_bytes(gzip.compress(b"h\n" + b"same\n" * 100_000))
    partition_counts_df = (
        _parse_in_one_pass(spark, landing, spread=True)
        .groupBy(F.spark_partition_id())
        .count()
    )
    partition_sizes = [size for _, size in collect_rows(partition_counts_df)]
    assert sum(partition_sizes) == 100_000 and max(partition_sizes) < 20_000


def test_fails_when_input_splits_change_between_passes(spark, landing):
    (landing / "a").write_text("h\n" + "line\n" * 100)
    records_df = _parse_in_blocks(spark, landing, 200)
    for block_bytes in (150, 400):
        records_df.sparkSession.conf.set(
            "spark.sql.files.maxPartitionBytes", block_bytes
        )
        with pytest.raises(PySparkException, match="blocks changed"):
            records_df.count()


def test_supports_multi_character_delimiter(spark):
    files_df = _files(spark, 'a||b\nx|y||"p||q"\n||z')
    assert_rows_equal(
        read_records(files_df, "a string, b string", "||"),
        [("x|y", "p||q"), (None, "z")],
    )


def test_handles_unescaped_quotes_and_byte_order_mark(spark):
    files_df = _files(spark, '\N{BYTE ORDER MARK}a,b\n5" pipe,1\n7" pipe,2\n')
    assert_rows_equal(
        read_records(files_df, "a string, b int"), [('5" pipe', 1), ('7" pipe', 2)]
    )


def test_reads_multi_megabyte_field_without_truncation(spark):
    text = F.concat(F.lit('a,b\n"'), F.repeat(F.lit('x""\n,'), 500_000), F.lit('",1'))
    parsed_df = read_records(
        spark.range(1).select(text.alias("file_text")), "a string, b int"
    )
    assert_rows_equal(parsed_df.select(F.length("a"), "b"), [(2_000_000, 1)])


@pytest.mark.parametrize("delimiter", ["", '"', "\n"])
def test_rejects_invalid_delimiters(spark, delimiter):
    with pytest.raises(ValueError, match="cannot separate"):
        split_records(_files(spark, "a"), delimiter)


@pytest.mark.parametrize(
    ("kind", "converted", "refused"),
    [
        ("int", {"-12": -12, "007": 7}, ["2147483648", "1.0", " 1", "1\n", "+1", "١"]),
        ("bigint", {"-9223372036854775808": -(2**63)}, ["9223372036854775808", "1L"]),
        (
            "double",
            {"3.50": 3.5, "4": 4.0, "1E3": 1000.0},
            ["3,5", "NaN", "1d", "1e999", "0x1p1"],
        ),
        ("decimal(4,2)", {"3.5": Decimal("3.50")}, ["100", "n/a"]),
        ("boolean", {"TRUE": True, "false": False}, ["yes", "1"]),
        (
            "date",
            {"2024-02-29": date(2024, 2, 29)},
            ["2024-02-31", "2024", "0000-01-01"],
        ),
        (
            "timestamp_ntz",
            {"2024-03-10T02:30:00.000001": datetime(2024, 3, 10, 2, 30, 0, 1)},
            ["2024-03-10", "2024-03-10T24:00:00", "2024-03-10T02:30:00Z"],
        ),
        (
            "timestamp",
            {
                "2024-03-10T03:00:00+01:00": datetime(
                    2024, 3, 10, 2, tzinfo=timezone.utc
                )
            },
            ["now"],
        ),
    ],
)
def test_casts_valid_values_and_returns_null_for_invalid_values(
    spark, kind, converted, refused
):
    input_df = _files(spark, *converted, *refused)
    actual_df = input_df.selectExpr(
        "file_text", convert_sql("file_text", DataType.fromDDL(kind))
    )
    assert_rows_equal(actual_df, {**converted, **dict.fromkeys(refused)}.items())


def test_preserves_all_values_under_schema_drift(spark):
    files_df = _files(
        spark,
        "id,x\n1,10\n2,bad",
        "x,id\n30,3",
        "id,x,extra\n4,40,007",
        "id\n5",
        "id,X\n6,60,,{beyond}",
        "id,x,x\n7,70,71",
    )
    rows = collect_rows(bind_and_rescue(split_records(files_df), "id int, x int"))
    assert [(i, x, rescued and json.loads(rescued)) for i, x, rescued in rows] == [
        (1, 10, None),
        (2, None, {"x": "bad"}),
        (3, 30, None),
        (4, 40, {"extra": "007"}),
        (5, None, None),
        (6, None, {"X": "60", "_c3": "{beyond}"}),
        (7, 70, {"x": "71"}),
    ]


def test_supports_arbitrary_header_names(spark):
    names = [
        "i",
        "f",
        "sent",
        "value",
        "text",
        "position",
        "a.b",
        "it's",
        "_rescued",
        "I",
        "%",
    ]
    records_df = split_records(
        _files(spark, ",".join(names) + "\n" + '"1",' * len(names) + "x")
    )
    schema = infer_delimited_schema(records_df)
    assert [source_name(field) for field in schema] == names
    assert_rows_equal(
        bind_and_rescue(records_df, schema), [(*[1] * len(names), '{"_c11":"x"}')]
    )


def test_supports_hundreds_of_columns(spark):
    names = [f"c{i}" for i in range(600)]
    text = ",".join(names) + "\n" + ",".join(map(str, range(599))) + ",x"
    parsed_df = bind_and_rescue(
        split_records(_files(spark, text)), " int, ".join(names) + " int"
    )
    assert_rows_equal(parsed_df, [(*range(599), None, '{"c599":"x"}')])


def test_infers_narrowest_type_that_fits_all_values(spark):
    files_df = _files(
        spark, "a,b,c,d,e,f\n1,1,1,2024-01-01,1,\n2,3000000000,1.5,,1E5,", "g"
    )
    candidate_types = [
        DataType.fromDDL(name) for name in ("int", "bigint", "double", "date")
    ]
    schema = infer_delimited_schema(
        split_records(files_df, keep_empty=True), candidate_types
    )
    assert {field.name: field.dataType.simpleString() for field in schema} == {
        **{"a": "int", "b": "bigint", "c": "double", "d": "date"},
        **dict.fromkeys("efg", "string"),
    }


def test_infers_booleans_and_timestamps_by_default(spark):
    records_df = split_records(_files(spark, "a,b\ntrue,2024-01-01 10:00:00"))
    schema = infer_delimited_schema(records_df)
    assert schema.simpleString() == "struct<a:boolean,b:timestamp_ntz>"


def test_plan_splits_each_file_only_once(spark, target):
    _files(spark, "a\n1").write.parquet(target)
    plan = get_physical_plan(unpivot_records(split_records(spark.read.parquet(target))))
    assert plan.count("StartsWith(file_text") == 1


def test_plan_has_no_shuffle_or_python_udfs(spark):
    plan = get_physical_plan(
        bind_and_rescue(split_records(_files(spark, "a\n1")), "a int")
    )
    assert "Exchange" not in plan and "Python" not in plan
