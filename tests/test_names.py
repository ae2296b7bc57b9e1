"""Tests for column name normalization."""

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quayside import clean_columns
from quayside.functions.names import (
    WHITE_SPACE,
    clean_name,
    clean_names,
    clean_name_expr,
    make_names_unique,
)
from quayside.functions.quoting import quote_identifier, literal
from tests.compare import collect_rows

EXAMPLES = {
    "Order Id": "Order_Id",
    "ship-date": "ship_date",
    "Price/Unit %": "PriceUnit",
    "a - b": "a___b",
    "temp.(C)": "temp(C)",
    "-id": "_id",
    "<>*#,.%&;:\\+?/": "",
    "\N{NO-BREAK SPACE}Ærø\tx–y \n": "Ærø\tx–y",
}


@pytest.mark.parametrize(("raw", "clean"), EXAMPLES.items())
def test_clean_name_examples(raw, clean):
    assert clean_name(raw) == clean


@given(st.text())
def test_clean_name_is_idempotent(raw):
    assert clean_name(clean_name(raw)) == clean_name(raw) == clean_name(raw).strip()


@given(st.lists(st.text("aA_ 2.-%", max_size=3)))
def test_make_names_unique_produces_valid_names(names):
    assert len(clean_names(make_names_unique(names))) == len(names)


def test_clean_name_expr_matches_clean_name(spark):
    names = [*EXAMPLES, *(f"{space}a{space}b.{space}" for space in WHITE_SPACE)]
    df = spark.range(1).select(F.explode(F.lit(names)).alias("raw"))
    assert collect_rows(df.select(clean_name_expr(F.col("raw")))) == [
        (clean_name(n),) for n in names
    ]


@pytest.mark.parametrize("names", [["a.b", "AB"], ["x", "%"]])
def test_rejects_empty_and_colliding_names(names):
    with pytest.raises(ValueError, match="empty or collide"):
        clean_names(names)


def test_only_top_level_names_are_cleaned(spark):
    df = clean_columns(spark.sql("SELECT named_struct('in ner', 1) AS `out.er x`"))
    assert df.schema.simpleString() == "struct<outer_x:struct<in ner:int>>"


@pytest.mark.parametrize("text", ["it's", "back\\slash\\%", "`a`.b", "x'); --"])
def test_quoting_escapes_sql_literals_and_identifiers(spark, text):
    value = text + "${spark.app.name}"
    row = spark.sql(f"SELECT {literal(value)} AS {quote_identifier(text)}").first()
    assert row.asDict() == {text: value}
