"""Size chunks by row count, using a single scan of the time column."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions import times
from quayside.functions.quoting import column
from quayside.plans.chunks import Period
from quayside.storage import materialize


def compute_balanced_boundaries(
    df: DataFrame, time_column: str, n_chunks: int
) -> DataFrame:
    """Compute timestamps that split ``df`` into chunks of nearly equal size, ignoring nulls.

    Returns ``boundary_no`` (1-based), ``boundary`` and the exact ``n_total``. Uses a KLL sketch on
    integer microseconds, so each boundary is an observed time within 0.05% of the target rank.
    """
    if n_chunks < 2:
        raise ValueError("there are no boundaries between fewer than two chunks")
    micros = times.micros_between(
        times.timestamp_ntz_literal(times.EPOCH), times.to_utc_ntz(df, time_column)
    )
    ranks = F.lit([i / n_chunks for i in range(1, n_chunks)])
    sketch = F.kll_sketch_agg_bigint(micros, 8192)
    return (
        df.agg(sketch.alias("sketch"), F.count(column(time_column)).alias("n_total"))
        .filter("n_total > 0")
        .select(
            "n_total", F.posexplode(F.kll_sketch_get_quantile_bigint("sketch", ranks))
        )
        .select(
            (F.col("pos") + 1).alias("boundary_no"),
            times.add_micros(
                times.timestamp_ntz_literal(times.EPOCH), F.col("col")
            ).alias("boundary"),
            "n_total",
        )
    )


def bisect_large_chunks(
    df: DataFrame,
    time_column: str,
    period: Period,
    n_parts: int,
    min_duration: timedelta,
) -> DataFrame:
    """Bisect each chunk while it has over ``1 / n_parts`` of the rows and exceeds ``min_duration``.

    Returns ``chunk_start``, ``chunk_end``, ``depth`` and ``n_rows`` for the final chunks, including
    empty ones. Instead of iterating, rows are counted once at the maximum depth and the counts are
    rolled up the binary tree. A child never has more rows than its parent, so the final chunks are
    the roots and the children of oversized nodes, excluding any that are themselves oversized.
    """
    if n_parts < 1 or min_duration <= timedelta(0):
        raise ValueError(
            "the number of parts and the shortest length must be above zero"
        )
    max_depth = (-(-period.step // min_duration) - 1).bit_length()
    node_keys = ["chunk_index", "depth", "part"]
    leaf_counts_df = materialize(
        _count_rows_per_part(df, time_column, period, max_depth), "cells"
    )
    node_counts_df = (
        leaf_counts_df.withColumn(
            "depth", F.explode(F.sequence(F.lit(0), F.lit(max_depth)))
        )
        .withColumn("part", F.expr(f"shiftright(part, {max_depth} - depth)"))
        .groupBy(*node_keys)
        .agg(F.sum("count").alias("n_rows"))
    )
    start = _part_start(period, F.col("part"))
    end = _part_start(period, F.col("part") + 1)
    max_rows = leaf_counts_df.agg(
        times.ceil_div(F.zeroifnull(F.sum("count")), n_parts)
    ).scalar()
    is_oversized = (F.col("n_rows") > max_rows) & (end - start > F.lit(min_duration))
    roots_df = period.chunks(df.sparkSession).selectExpr(
        "chunk_index", "0 AS depth", "0L AS part"
    )
    children_df = node_counts_df.filter(is_oversized).selectExpr(
        "chunk_index",
        "depth + 1 AS depth",
        "explode(array(2 * part, 2 * part + 1)) AS part",
    )
    return (
        roots_df.union(children_df)
        .join(node_counts_df, node_keys, "left")
        .fillna({"n_rows": 0})
        .filter(~is_oversized)
        .select(start.alias("chunk_start"), end.alias("chunk_end"), "depth", "n_rows")
    )


def _count_rows_per_part(
    df: DataFrame, time_column: str, period: Period, depth: int
) -> DataFrame:
    """Count rows per ``chunk_index`` and ``part``, inverting :func:`_part_start` at ``depth``."""
    event_time = times.to_utc_ntz(df, time_column)
    offset = times.micros_between(_root_start(period), event_time).cast("decimal(38,0)")
    part = times.int_div((offset + 1) * 2**depth - 1, _root_length(period))
    return (
        df.filter(period.holds(df, time_column))
        .withColumn("chunk_index", period.chunk_of(df, time_column))
        .groupBy("chunk_index", part.alias("part"))
        .count()
    )


def _part_start(period: Period, part: Column) -> Column:
    """Return the start of a root chunk's ``part`` at the row's depth, truncated to microseconds."""
    scaled_length = _root_length(period).cast("decimal(38,0)") * part
    offset = times.int_div(scaled_length, F.expr("shiftleft(1L, depth)"))
    return times.add_micros(_root_start(period), offset)


def _root_start(period: Period) -> Column:
    return times.timestamp_ntz_literal(period.start) + F.lit(period.step) * F.col(
        "chunk_index"
    )


def _root_length(period: Period) -> Column:
    remaining_micros = times.micros_between(
        _root_start(period), times.timestamp_ntz_literal(period.end)
    )
    return F.least(remaining_micros, F.lit(times.to_micros(period.step)))
