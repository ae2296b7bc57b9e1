"""What publishing a table would do to its columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType, StructField

from quayside.functions.conversion import to_string_sql
from quayside.functions.quoting import column, quote_identifier
from quayside.serving.types import EXACT_TYPES, FALLBACK_TYPE, to_serving_type

# The lengths offered for text. They lie far apart, which leaves room for later values.
_TEXT_LENGTHS = (50, 250, 1000, 8000)


def serving_columns(table: DataFrame) -> DataFrame:
    """``column_name``, ``ordinal`` from 1, ``serving_type`` and ``is_fallback``; no row is read."""
    types = F.lit([to_serving_type(field.dataType) for field in table.schema])
    return table.sparkSession.tvf.posexplode(F.lit(table.columns)).select(
        F.col("col").alias("column_name"),
        (F.col("pos") + 1).alias("ordinal"),
        types[F.col("pos")].alias("serving_type"),
        (types[F.col("pos")] == FALLBACK_TYPE).alias("is_fallback"),
    )


def text_overflow(table: DataFrame, limit: int = 1000) -> DataFrame:
    """For each text column, what cutting it to ``limit`` code points would lose, from one scan.

    Returns ``column_name``, ``n_values``, ``max_length``, ``n_over`` and ``chars_lost``.
    """
    names = [
        field.name for field in table.schema if isinstance(field.dataType, StringType)
    ]
    lengths = table.select(*(F.length(column(name)).alias(name) for name in names))
    findings = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(length).alias("n_values"),
            F.max(length).alias("max_length"),
            F.count_if(length > limit).alias("n_over"),
            F.zeroifnull(F.sum(F.greatest(length - limit, F.lit(0)))).alias(
                "chars_lost"
            ),
        )
        for name, length in zip(names, map(column, names))
    ]
    return lengths.select(F.inline(F.array(*findings)))


def lossless_types(table: DataFrame) -> DataFrame:
    """``column_name`` and a ``sql_type`` that serves all of its values whole, from one scan."""
    findings = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            _infer_lossless_type(field).alias("sql_type"),
        )
        for field in table.schema
    ]
    return table.agg(F.array(*findings).alias("findings")).select(F.inline("findings"))


def _infer_lossless_type(field: StructField) -> Column:
    stored = field.dataType.simpleString()
    if stored in EXACT_TYPES or isinstance(field.dataType, DecimalType):
        return F.lit(EXACT_TYPES.get(stored, stored.upper()))
    text = F.expr(to_string_sql(quote_identifier(field.name), field.dataType))
    longest = F.zeroifnull(F.max(F.length(text)))
    fitting = [
        F.when(longest <= length, f"VARCHAR({length})") for length in _TEXT_LENGTHS
    ]
    return F.coalesce(*fitting, F.lit("VARCHAR(MAX)"))
