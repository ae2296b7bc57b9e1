"""Checksum-based reconciliation of a stored table against its source."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType, VariantType

from quayside.functions.keys import hash_key
from quayside.functions.quoting import column, quote_identifiers

_IN_SOURCE = "__in_source"
# Spark either cannot hash these types or ignores the position of nulls within them.
_NESTED_TYPES = (ArrayType, MapType, StructType, VariantType)


def compare_groups(
    source: DataFrame, stored: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return ``n_source``, ``n_stored`` and a ``differs`` flag for each group in either table.

    Groups are compared on the columns of ``source`` by summing 64-bit row hashes, which ignores row
    order but detects duplicates. Each task shuffles only one partial aggregate per group.
    """
    combined = source.withColumn(_IN_SOURCE, F.lit(True)).union(
        stored.select(*quote_identifiers(source.columns), F.lit(False))
    )
    nested_columns = [
        field.name
        for field in combined.schema
        if isinstance(field.dataType, _NESTED_TYPES)
    ]
    row_hash = hash_key(source.columns).cast("decimal(20,0)")
    checksum_diff = F.sum(F.when(F.col(_IN_SOURCE), row_hash).otherwise(-row_hash))
    n_source = F.count_if(_IN_SOURCE)
    n_stored = F.count_if(~F.col(_IN_SOURCE))
    return (
        combined.withColumns({name: F.to_json(column(name)) for name in nested_columns})
        .groupBy(*quote_identifiers(by))
        .agg(
            n_source.alias("n_source"),
            n_stored.alias("n_stored"),
            ((checksum_diff != 0) | (n_source != n_stored)).alias("differs"),
        )
    )
