"""Read files that may have schema drift and conform their rows to a pinned schema."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from quayside.functions.conversion import (
    NESTED_TYPES,
    convert_sql,
    is_parsable_type,
    to_string_sql,
)
from quayside.functions.quoting import quote_identifier, literal, type_sql
from quayside.sources.delimited import PATH_COLUMN
from quayside.sources.schema import RESCUE_COLUMN, source_name


def read_by_compatible_schema(
    read: Callable[[Sequence[str]], DataFrame], paths: Sequence[str]
) -> list[DataFrame]:
    """Read chronologically ordered files in consecutive groups with mergeable schemas.

    An upstream type change happens at one point in time, so bisection finds it in a few steps.
    """
    try:
        return [read(paths)]
    except (PySparkException, Py4JJavaError) as error:
        if len(paths) == 1 or "CANNOT_MERGE" not in str(error):
            raise
    mid = len(paths) // 2
    return read_by_compatible_schema(read, paths[:mid]) + read_by_compatible_schema(
        read, paths[mid:]
    )


def bind_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of ``schema`` by exact name and add the rescue column.

    Values with a mismatched type are converted via their string representation. Failed conversions,
    mismatched nested values and all columns outside the schema are rescued as strings.
    """
    source_types = {
        field.name: field.dataType for field in df.schema if field.name != PATH_COLUMN
    }
    rescue_exprs = {
        name: to_string_sql(quote_identifier(name), data_type)
        for name, data_type in source_types.items()
    }
    select_exprs = []
    for field in schema:
        name, target_type, value_sql = source_name(field), field.dataType, "NULL"
        if name in source_types and type_sql(source_types[name]) == type_sql(
            target_type
        ):
            value_sql = quote_identifier(name)
            del rescue_exprs[name]
        elif name in source_types and isinstance(target_type, NESTED_TYPES):
            value_sql = (
                f"from_json({rescue_exprs[name]}, {literal(type_sql(target_type))})"
            )
        elif name in source_types and is_parsable_type(target_type):
            value_sql = convert_sql(rescue_exprs[name], target_type)
            rescue_exprs[name] = (
                f"if(({value_sql}) IS NULL, {rescue_exprs[name]}, NULL)"
            )
        select_exprs.append(
            f"CAST({value_sql} AS {type_sql(target_type)}) AS {quote_identifier(field.name)}"
        )

    struct_args = ", ".join(
        f"{literal(name)}, {expr}" for name, expr in rescue_exprs.items()
    )
    json_sql = f"to_json(named_struct({struct_args}), map('ignoreNullFields', 'true'))"
    rescued_sql = f"nullif({json_sql}, '{{}}')" if rescue_exprs else "string(NULL)"
    return df.selectExpr(
        *select_exprs,
        f"{rescued_sql} AS {RESCUE_COLUMN}",
        *{PATH_COLUMN} & set(df.columns),
    )
