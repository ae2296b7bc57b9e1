"""Helpers for packing, hashing and comparing composite keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from quayside.functions.quoting import quote_identifiers, type_sql


def pack_columns(columns: Sequence[str]) -> Column:
    """Pack the columns into a struct, whose fields are compared with null-safe equality."""
    return F.expr(f"struct({', '.join(quote_identifiers(columns))})")


def hash_key(key_cols: Sequence[str], key_types: Sequence[DataType] = ()) -> Column:
    """Return a 64-bit hash of the key, including null flags because Spark's hashes skip nulls.

    Equal ``int`` and ``bigint`` values hash differently. To compare hashes across tables, pass the
    same ``key_types`` for both sides.
    """
    exprs = quote_identifiers(key_cols)
    if key_types:
        exprs = [
            f"try_cast({expr} AS {type_sql(dtype)})"
            for expr, dtype in zip(exprs, key_types)
        ]
    return F.expr(f"xxhash64({', '.join(f'{expr}, isnull({expr})' for expr in exprs)})")


def resolve_key_types(key_cols: Sequence[str], *dfs: DataFrame) -> tuple[DataType, ...]:
    """Return the common type of each key column across ``dfs``."""
    keys_df = reduce(
        DataFrame.union, (df.select(*quote_identifiers(key_cols)) for df in dfs)
    )
    return tuple(field.dataType for field in keys_df.schema)


def all_not_null(columns: Sequence[str]) -> Column:
    """Return a predicate that is true when all of the columns are non-null."""
    return F.expr(
        " AND ".join(f"{name} IS NOT NULL" for name in quote_identifiers(columns))
    )


def holds(data_type: DataType, target_types: tuple[type, ...]) -> bool:
    """Return whether a type matches ``target_types``, recursing into structs and arrays."""
    if isinstance(data_type, StructType):
        return any(holds(field.dataType, target_types) for field in data_type)
    if isinstance(data_type, ArrayType):
        return holds(data_type.elementType, target_types)
    return isinstance(data_type, target_types)


def get_comparable_columns(df: DataFrame) -> list[str]:
    """Return the columns that Spark can compare, sort and hash."""
    return [f.name for f in df.schema if not holds(f.dataType, (MapType, VariantType))]
