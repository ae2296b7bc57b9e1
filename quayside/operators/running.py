"""Compute running aggregates per key without sorting a hot key in a single task."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.quoting import quote_identifiers
from quayside.operators.hot_keys import HotKeys, deterministic_salt
from quayside.settings import SHUFFLE_PARTITIONS
from quayside.storage import materialize

_SLICE_COLUMN = "__slice"
_SEED_COLUMN = "__seed"
_TIE_COLUMN = "__tie"


def with_running_aggregates(
    df: DataFrame,
    hot_keys: HotKeys,
    order_by: Sequence[Column | str],
    agg_func: Callable[[str], Column],
    values: Mapping[str, Column],
    *,
    include_current: bool = True,
) -> DataFrame:
    """Add a running aggregate of each of ``values``, per key and ordered by ``order_by``.

    ``agg_func`` must be able to combine its own partial results: ``F.max``, ``F.min`` or
    ``F.sum``. Ties in ``order_by`` are ordered arbitrarily.

    A regular key uses a single window partition. A hot key is range-partitioned into slices of
    roughly equal size, each starting with a seed row that aggregates all preceding slices.
    """
    keys = quote_identifiers(hot_keys.keys)
    frame_end = Window.currentRow if include_current else -1

    def apply_window(
        input_df: DataFrame,
        partition_by: list[str],
        sort_by: Sequence[Column | str],
        end: int,
    ) -> DataFrame:
        window = Window.partitionBy(*partition_by).orderBy(*sort_by)
        running_window = window.rowsBetween(Window.unboundedPreceding, end)
        return input_df.withColumns(
            {name: agg_func(name).over(running_window) for name in values}
        )

    df = df.withColumns(dict(values))
    if not hot_keys:
        return apply_window(df, keys, order_by, frame_end)

    sliced_df = _assign_range_slices(df.filter(hot_keys.matches), [*keys, *order_by])
    totals_df = sliced_df.groupBy(*keys, _SLICE_COLUMN).agg(
        *(agg_func(name).alias(name) for name in values)
    )
    seeds_df = apply_window(totals_df, keys, [_SLICE_COLUMN], -1).withColumn(
        _SEED_COLUMN, F.lit(True)
    )
    seeded_df = sliced_df.withColumn(_SEED_COLUMN, F.lit(False)).unionByName(
        seeds_df, allowMissingColumns=True
    )
    hot_df = apply_window(
        seeded_df, [*keys, _SLICE_COLUMN], [F.desc(_SEED_COLUMN), *order_by], frame_end
    ).filter(~F.col(_SEED_COLUMN))
    regular_df = apply_window(df.filter(~hot_keys.matches), keys, order_by, frame_end)
    return regular_df.unionByName(hot_df.drop(_SLICE_COLUMN, _SEED_COLUMN))


def _assign_range_slices(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Assign slice IDs by range partitioning, materialized because Spark samples the bounds."""
    n_slices = SHUFFLE_PARTITIONS.get(df.sparkSession)
    partitioned_df = df.withColumn(
        _TIE_COLUMN, deterministic_salt(df)
    ).repartitionByRange(n_slices, *order_by, _TIE_COLUMN)
    return materialize(
        partitioned_df.withColumn(_SLICE_COLUMN, F.spark_partition_id()).drop(
            _TIE_COLUMN
        ),
        "slices",
    )
