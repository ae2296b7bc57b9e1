"""Column profiling: completeness and cardinality."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PROFILE_SCHEMA = "label: string, data_type: string, n_rows: bigint, n_filled: bigint, n_distinct: bigint"


def compute_column_profile(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Profile ``columns``, returning one row per ``label``.

    Reports ``data_type``, ``n_rows``, ``n_filled`` (the non-null count) and exact ``n_distinct``.
    """
    profiles = [
        F.struct(
            F.lit(label),
            F.lit(field.dataType.simpleString()),
            F.count("*"),
            F.count(expr),
            F.count_distinct(expr),
        )
        for (label, expr), field in zip(
            columns.items(), df.select(*columns.values()).schema
        )
    ]
    return df.select(
        F.inline(F.array(*profiles).cast(f"array<struct<{_PROFILE_SCHEMA}>>"))
    )
