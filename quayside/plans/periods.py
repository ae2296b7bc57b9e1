"""Determine the periods to load by merging overlapping ranges and finding date gaps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.quoting import column, quote_identifiers
from quayside.operators.hot_keys import HotKeys
from quayside.operators.running import with_running_aggregates

_MAX_END_COLUMN = "__reach"


def merge_ranges(
    ranges_df: DataFrame,
    keys: Sequence[str],
    start_column: str,
    end_column: str,
    *aggregates: Column,
) -> DataFrame:
    """Transitively merge overlapping or adjacent ranges for each key.

    Returns the keys, ``period_start``, ``period_end`` and ``aggregates`` over the period's ranges.
    A new period begins when a range starts after all earlier ranges end, which avoids a self-join.
    """
    hot_keys = HotKeys.find(ranges_df, keys)
    start = column(start_column)
    ranges_df = with_running_aggregates(
        ranges_df,
        hot_keys,
        [start],
        F.max,
        {_MAX_END_COLUMN: column(end_column)},
        include_current=False,
    )
    overlaps_previous = F.coalesce(start <= F.col(_MAX_END_COLUMN), F.lit(False))
    period_starts = {"period_start": F.when(~overlaps_previous, start)}
    return (
        with_running_aggregates(
            ranges_df, hot_keys, [start, overlaps_previous], F.max, period_starts
        )
        .groupBy(*quote_identifiers(keys), "period_start")
        .agg(F.max(column(end_column)).alias("period_end"), *aggregates)
    )


def find_date_gaps(df: DataFrame, keys: Sequence[str], time_column: str) -> DataFrame:
    """Find ranges of missing dates between each key's first and last date.

    Returns the keys, ``gap_start``, ``gap_end`` (the next date with data) and ``n_days``. Rows are
    first reduced to distinct dates, so each window partition has at most one row per day.
    """
    key_columns = quote_identifiers(keys)
    dates_df = df.select(
        *key_columns, column(time_column).cast("date").alias("gap_end")
    ).distinct()
    previous_date = F.lag("gap_end").over(
        Window.partitionBy(*key_columns).orderBy("gap_end")
    )
    return (
        dates_df.select(
            *key_columns, F.date_add(previous_date, 1).alias("gap_start"), "gap_end"
        )
        .withColumn("n_days", F.datediff("gap_end", "gap_start"))
        .filter("n_days > 0")
    )
