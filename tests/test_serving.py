"""Tests for serving types, views, and SQL databases."""

import gzip
from datetime import datetime, timezone
from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from quayside import ServingView, Table, UpdatableTable
from tests.compare import assert_rows_equal, get_physical_plan, collect_rows

_CSV_SCHEMA = "`Qty #` int, `Note.` string"


@pytest.fixture
def stored(spark, tmp_path):
    table = Table(spark, str(tmp_path / "it's `here`"))
    table.append(
        spark.sql(
            "SELECT 1 AS n, 0.1D AS `the x.y`, 'abc' AS s, 7L AS big, 0.5F AS small, "
            "TIMESTAMP '1969-12-31 23:59:59.999999Z' AS t, named_struct('a b', array(1)) AS nested"
        )
    )
    return table


def test_infers_sql_types_and_warns_on_each_fallback(spark, stored, caplog):
    assert list(ServingView(spark, stored.path).schema.values()) == [
        *["INT", "FLOAT", "VARCHAR(1000)", "varchar(1000)", "varchar(1000)"],
        *["DATETIME2(3)", "varchar(1000)"],
    ]
    assert [record.args[0] for record in caplog.records] == ["big", "small", "nested"]


def test_catalog_view_is_visible_across_sessions_and_includes_new_rows(spark, stored):
    ServingView(spark, stored.path).publish("default.served")
    stored.append(stored.read())
    truncated_ts = datetime(1969, 12, 31, 23, 59, 59, 999000, timezone.utc)
    expected = (1, 0.1, "abc", "7", "0.5", truncated_ts, '{"a b":[1]}')
    assert_rows_equal(spark.newSession().table("served"), [expected] * 2)


@pytest.mark.parametrize("partition_by", [(), ["part"], ["k", "part"]])
@pytest.mark.parametrize("kind", [Table, UpdatableTable])
def test_view_reflects_data_changes_and_fails_on_schema_change(
    spark, target, kind, partition_by
):
    table = kind(spark, target, partition_by)
    df = spark.sql(
        "SELECT * FROM VALUES (1, 'a,{b}'), (2, ''), (3, '007'), (4, NULL) t(k, part)"
    )
    table.create(df.schema)
    ServingView(spark, target).publish("current")
    assert_rows_equal(spark.table("current"), [])
    table.append(df)
    assert_rows_equal(spark.table("current"), collect_rows(df))
    table.replace(
        df.filter("k > 2").select("k"), spark.sql("SELECT 5 AS k, '007' AS part")
    )
    assert_rows_equal(spark.table("current"), [(1, "a,{b}"), (2, ""), (5, "007")])
    table.rewrite(lambda existing_df: existing_df.selectExpr("bigint(k)", "part"))
    with pytest.raises(Exception, match="publish its view again"):
        spark.table("current").collect()


def test_view_reads_compressed_csv(spark, landing):
    csv_text = "n\n" + "\n".join(map(str, range(1001)))
    (landing / "a.csv.gz").write_bytes(gzip.compress(csv_text.encode()))
    view_df = ServingView(spark, str(landing), "csv").keep_stored_types().read()
    assert_rows_equal(view_df, [(n,) for n in range(1001)])


def test_keep_stored_types_preserves_data_and_pushes_down_filters(spark, stored):
    view_df = ServingView(spark, stored.path).keep_stored_types().read()
    assert view_df.dtypes == stored.read().dtypes
    assert_rows_equal(view_df, collect_rows(stored.read()))
    assert "EqualTo(s,abc)" in get_physical_plan(view_df.filter("s = 'abc'"))


def test_fit_to_data_avoids_truncation(spark, stored):
    stored.append(stored.read().withColumn("s", F.lit("😀" * 1001)))
    view = ServingView(spark, stored.path).fit_to_data()
    assert list(view.schema.values()) == [
        *["INT", "FLOAT", "VARCHAR(8000)", "BIGINT", "REAL"],
        *["DATETIME2(6)", "VARCHAR(50)"],
    ]
    assert_rows_equal(
        view.read(),
        collect_rows(stored.read().withColumn("nested", F.to_json("nested"))),
    )


def test_custom_schema_selects_orders_and_casts_columns(spark, stored):
    view = ServingView(spark, stored.path, overflow="cut")
    view.schema = {
        "s": "NVarChar( 2 )",
        "big": "decimal(3,1)",
        "n": "BIT",
        "small": "varchar(max)",
    }
    assert_rows_equal(view.read(), [("ab", Decimal("7.0"), True, "0.5")])


@pytest.mark.parametrize(
    "schema", [{}, {"missing": "int"}, {"n": "int) AS n FROM other --"}]
)
def test_rejects_invalid_schema(spark, stored, schema):
    view = ServingView(spark, stored.path)
    view.schema = schema
    with pytest.raises((ValueError, PySparkException)):
        view.publish("refused", temporary=True)


def test_varchar_overflow_raises_by_default(spark, stored):
    view = ServingView(spark, stored.path)
    view.schema = {"s": "varchar(3)"}
    assert_rows_equal(view.read(), [("abc",)])
    view.schema = {"s": "varchar(2)"}
    with pytest.raises(PySparkException, match="does not fit"):
        view.read().collect()


def test_csv_view_maps_columns_of_new_files_by_header(spark, landing):
    (landing / "a.csv").write_text("k;record\n1;a")
    ServingView(spark, str(landing), "csv", delimiter=";").keep_stored_types().publish(
        "over_csv"
    )
    (landing / "day 2").mkdir()
    (landing / "day 2" / "b.csv").write_text('record;k\n"b;\nc";2\nd;n/a')
    assert_rows_equal(spark.table("over_csv"), [(1, "a"), (2, "b;\nc"), (None, "d")])


@pytest.mark.parametrize("layout", ["drifting", "fixed", "lines"])
def test_all_csv_layouts_return_same_rows_and_include_new_files(spark, landing, layout):
    note = 'x; "y" \\' if layout == "lines" else 'x;\n"y" \\'
    escaped_note = note.replace('"', '""')
    (landing / "a.csv").write_text(f'Qty #;Note.\n1;"{escaped_note}"\nn/a;""\n')
    ServingView(
        spark,
        str(landing),
        "csv",
        stored_schema=_CSV_SCHEMA,
        delimiter=";",
        layout=layout,
    ).publish("of_any_layout", temporary=True)
    assert_rows_equal(spark.table("of_any_layout"), [(1, note), (None, None)])
    (landing / "b.csv.gz").write_bytes(gzip.compress(b"Qty #;Note.\r\n2; NULL\r\n3"))
    expected = [(1, note), (None, None), (2, " NULL"), (3, None)]
    assert_rows_equal(spark.table("of_any_layout"), expected)


def test_lines_layout_splits_files_prunes_columns_and_rejects_schema_drift(
    spark, landing
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 1000)
    (landing / "a.csv").write_text("Qty #,Note.\n" + "1,x\n" * 1000)
    view = ServingView(
        session, str(landing), "csv", stored_schema=_CSV_SCHEMA, layout="lines"
    )
    quantities_df = view.read().select("`Qty #`")
    assert_rows_equal(quantities_df, [(1,)] * 1000)
    assert quantities_df.select(F.spark_partition_id()).distinct().count() > 3
    assert "struct<Qty #:string>" in get_physical_plan(quantities_df)
    (landing / "b.csv").write_text("Note.,Qty #\ny,2\n")
    with pytest.raises((PySparkException, Py4JJavaError), match="FAILED_READ_FILE"):
        view.read().collect()
