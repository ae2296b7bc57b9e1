"""Temporal joins that union both sides into one timeline per key to avoid pairwise matching."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.keys import all_not_null, pack_columns
from quayside.functions.quoting import column, quote_identifiers
from quayside.operators.hot_keys import HotKeys
from quayside.operators.running import with_running_aggregates

_TIME_COLUMN = "__at"
_IS_ROW_COLUMN = "__is_row"
_RANGE_COLUMN = "__range"
_SIGN_COLUMN = "__sign"


def as_of_join(
    df: DataFrame,
    versions_df: DataFrame,
    keys: Sequence[str],
    time_column: str,
    version_order: Sequence[str],
    output_column: str = "version",
) -> DataFrame:
    """Add the version of each row's key effective at ``time_column``, as struct ``output_column``.

    The first column of ``version_order`` is the effective time; the rest break ties, with the
    highest value winning. The struct is null before a key's first version, or if the row's key
    or time is null. ``df`` is scanned several times, so it should be cheap to read.
    """
    key_columns = quote_identifiers(keys)
    value_columns = [
        name for name in versions_df.columns if name not in (*keys, *version_order)
    ]
    changes_df = versions_df.filter(all_not_null([*keys, version_order[0]])).select(
        *key_columns,
        column(version_order[0]).alias(_TIME_COLUMN),
        F.lit(False).alias(_IS_ROW_COLUMN),
        pack_columns([*version_order, *value_columns]).alias(output_column),
    )
    probe_df = df.withColumns(
        {_TIME_COLUMN: column(time_column), _IS_ROW_COLUMN: F.lit(True)}
    )
    timeline_df = probe_df.unionByName(changes_df, allowMissingColumns=True)
    hot_keys = HotKeys.find(timeline_df, keys)
    filled_df = with_running_aggregates(
        timeline_df,
        hot_keys,
        [_TIME_COLUMN, _IS_ROW_COLUMN],
        F.max,
        {output_column: column(output_column)},
    )
    return filled_df.filter(_IS_ROW_COLUMN).drop(_TIME_COLUMN, _IS_ROW_COLUMN)


def count_in_ranges(
    ranges_df: DataFrame,
    points_df: DataFrame,
    keys: Sequence[str],
    start_column: str,
    end_column: str,
    time_column: str,
) -> DataFrame:
    """For each range, count the points with the same key in ``[start_column, end_column)``.

    Adds ``n_rows`` (point count) and ``n_times`` (distinct timestamp count). Each is the running
    total at the range's end minus the total at its start, so the cost is independent of how many
    ranges cover a point. ``ranges_df`` must not contain duplicate rows. Keys containing a null
    never match.
    """
    key_columns = quote_identifiers(keys)
    points_df = points_df.filter(all_not_null([*keys, time_column]))
    hot_keys = HotKeys.find(
        points_df.select(*key_columns).union(ranges_df.select(*key_columns)), keys
    )

    counts_df = points_df.groupBy(
        *key_columns, column(time_column).alias(_TIME_COLUMN)
    ).count()
    endpoints = F.array(
        F.struct(
            column(start_column).alias(_TIME_COLUMN), F.lit(-1).alias(_SIGN_COLUMN)
        ),
        F.struct(
            F.greatest(column(start_column), column(end_column)).alias(_TIME_COLUMN),
            F.lit(1).alias(_SIGN_COLUMN),
        ),
    )
    probe_df = ranges_df.select(
        *key_columns,
        pack_columns(ranges_df.columns).alias(_RANGE_COLUMN),
        F.inline(endpoints),
    )
    is_point = F.col(_SIGN_COLUMN).isNull()
    measures = {
        "n_rows": F.coalesce("count", F.lit(0)),
        "n_times": is_point.cast("bigint"),
    }
    timeline_df = probe_df.unionByName(counts_df, allowMissingColumns=True)
    return (
        with_running_aggregates(
            timeline_df, hot_keys, [_TIME_COLUMN, is_point], F.sum, measures
        )
        .filter(~is_point)
        .groupBy(*key_columns, _RANGE_COLUMN)
        .agg(
            *(
                F.sum(F.col(_SIGN_COLUMN) * F.col(measure)).alias(measure)
                for measure in measures
            )
        )
        .select(f"{_RANGE_COLUMN}.*", *measures)
    )
