"""Handle schema drift by promoting rescued data from earlier loads to typed columns."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from quayside.functions.conversion import convert_sql
from quayside.functions.names import clean_name
from quayside.functions.quoting import column
from quayside.sources.schema import RESCUE_COLUMN

_NAME_COLUMN = "__name"
_TEXT_COLUMN = "__text"
_VALUE_COLUMN = "__value"


@dataclass(frozen=True)
class Promotion:
    """A column to add or widen.

    Attributes:
        name: Source column name.
        data_type: Target type, which must be able to represent all values of the old type.
        aliases: Alternative source names to look up in the rescued data. The first name present
            in a row is used.
        repair: Optional transform applied to the rescued string before type conversion.
    """

    name: str
    data_type: DataType
    aliases: Sequence[str] = ()
    repair: Callable[[Column], Column] | None = None


def promote_rescued_columns(
    df: DataFrame, promotions: Sequence[Promotion]
) -> DataFrame:
    """Fill nulls in promoted columns from the rescue column, leaving unpromoted values in it."""
    rescued = F.col(RESCUE_COLUMN)
    df = df.withColumn(RESCUE_COLUMN, F.parse_json(rescued).cast("map<string,variant>"))
    for promotion in promotions:
        df = _apply_promotion(df, promotion)
    return df.withColumn(RESCUE_COLUMN, F.when(F.size(rescued) > 0, F.to_json(rescued)))


def widen_schema(schema: StructType, promotions: Sequence[Promotion]) -> StructType:
    """Return a source schema that lets later loads read the promoted columns directly."""
    fields = {field.name: field for field in schema}
    for promotion in promotions:
        metadata = fields[promotion.name].metadata if promotion.name in fields else {}
        fields[promotion.name] = StructField(
            promotion.name, promotion.data_type, True, metadata
        )
    return StructType(list(fields.values()))


def _apply_promotion(df: DataFrame, promotion: Promotion) -> DataFrame:
    rescued = F.col(RESCUE_COLUMN)
    target_name = clean_name(promotion.name)
    current_value = column(target_name) if target_name in df.columns else F.lit(None)
    matching_names = F.array_intersect(
        F.lit([promotion.name, *promotion.aliases]), F.map_keys(rescued)
    )
    raw_value = rescued[F.col(_NAME_COLUMN)].try_cast("string")
    remaining = F.map_filter(
        rescued,
        lambda name, _: F.col(_VALUE_COLUMN).isNull() | (name != F.col(_NAME_COLUMN)),
    )
    return (
        df.withColumn(
            _NAME_COLUMN, F.when(current_value.isNull(), F.get(matching_names, 0))
        )
        .withColumn(
            _TEXT_COLUMN, promotion.repair(raw_value) if promotion.repair else raw_value
        )
        .withColumn(
            _VALUE_COLUMN, F.expr(convert_sql(_TEXT_COLUMN, promotion.data_type))
        )
        .withColumn(
            target_name,
            F.coalesce(current_value.cast(promotion.data_type), _VALUE_COLUMN),
        )
        .withColumn(RESCUE_COLUMN, remaining)
        .drop(_NAME_COLUMN, _TEXT_COLUMN, _VALUE_COLUMN)
    )
