"""Derive current state and history from CDC feeds and full snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.keys import pack_columns
from quayside.functions.quoting import column, quote_identifiers
from quayside.operators.dedup import deduplicate
from quayside.operators.hot_keys import HotKeys
from quayside.operators.running import with_running_aggregates


def build_validity_periods(
    changes: DataFrame,
    keys: Sequence[str],
    change_time: str,
    tie_breaker: str,
    value_columns: Sequence[str],
    is_delete: Column,
) -> DataFrame:
    """Build SCD Type 2 history: one row per period in which a key exists with unchanged values.

    If a key has several changes at the same time, the one with the greatest ``tie_breaker`` is
    used. No-op changes do not start a new period, and deletes leave a gap. The result has the keys,
    ``valid_from``, ``valid_to``, the value columns and ``is_current``.
    """
    hot_keys = HotKeys.find(changes, keys)
    states = changes.select(
        *quote_identifiers(keys),
        column(change_time).alias("valid_from"),
        column(tie_breaker).alias("rank"),
        F.when(~is_delete, pack_columns(value_columns)).alias("state"),
    )
    versions = deduplicate(states, [*keys, "valid_from"], ["rank"], keep="last")
    previous = {"previous": F.struct("valid_from", "state")}
    versions = with_running_aggregates(
        versions, hot_keys, ["valid_from"], F.max, previous, include_current=False
    )
    transitions = versions.filter("NOT state <=> previous.state")
    next_transition = {"valid_to": F.col("valid_from")}
    periods = with_running_aggregates(
        transitions,
        hot_keys,
        [F.desc("valid_from")],
        F.min,
        next_transition,
        include_current=False,
    )
    return periods.filter("state IS NOT NULL").selectExpr(
        *quote_identifiers(keys),
        "valid_from",
        "valid_to",
        "state.*",
        "valid_to IS NULL AS is_current",
    )


def to_snapshot_rows(
    snapshots: DataFrame, columns: Sequence[str], snapshot_date: str
) -> DataFrame:
    """Convert full snapshots to the schema that :func:`merge_snapshots` takes and returns."""
    return snapshots.select(
        *quote_identifiers(columns),
        column(snapshot_date).alias("first_listed"),
        column(snapshot_date).alias("last_listed"),
        F.lit(False).alias("is_deleted"),
    )


def merge_snapshots(
    snapshots: DataFrame, keys: Sequence[str], value_columns: Sequence[str]
) -> DataFrame:
    """Merge snapshots into one row per key, soft-deleting keys missing from the latest snapshot.

    Values come from the latest snapshot that contains the key. If it has several rows for the key,
    the greatest is kept, ordered by ``value_columns``.
    """
    latest_date = snapshots.agg(F.max("last_listed")).scalar()
    return (
        snapshots.groupBy(*quote_identifiers(keys))
        .agg(
            F.min("first_listed").alias("first_listed"),
            F.max(pack_columns(["last_listed", *value_columns])).alias("latest"),
        )
        .select(*quote_identifiers(keys), "first_listed", "latest.*")
        .withColumn("is_deleted", F.col("last_listed") < latest_date)
        .select(*quote_identifiers(snapshots.columns))
    )


def diff_snapshots(
    snapshots: DataFrame,
    keys: Sequence[str],
    snapshot_date: str,
    value_columns: Sequence[str],
    report_columns: Sequence[str] = (),
) -> DataFrame:
    """Return the keys ``added``, ``changed`` or ``removed`` in each snapshot, by ``exported_on``.

    ``snapshot_date`` names a date column. A key's state in a snapshot is its set of distinct
    ``value_columns`` tuples. Sets are compared element by element, so they are never collected.
    For each of ``report_columns``, the result has the maximum old and new value.
    """
    key_columns = quote_identifiers(keys)
    day = column(snapshot_date)
    # The collected set stays small: at most one entry per calendar day.
    all_dates = snapshots.agg(F.sort_array(F.collect_set(day))).scalar()
    next_date = F.get(all_dates, F.array_position(all_dates, day).cast("int"))
    diff_sides = F.array(
        F.struct(day.alias("exported_on"), F.lit(True).alias("is_new")),
        F.struct(next_date.alias("exported_on"), F.lit(False).alias("is_new")),
    )
    membership = (
        snapshots.withColumn("roles", diff_sides)
        .select(*key_columns, *quote_identifiers(value_columns), F.inline("roles"))
        .filter("exported_on IS NOT NULL")
        .groupBy(*key_columns, "exported_on", *quote_identifiers(value_columns))
        .agg(F.bool_or("is_new").alias("new"), F.bool_or(~F.col("is_new")).alias("old"))
    )
    change_kind = (
        F.when(~F.bool_or("old"), "added")
        .when(~F.bool_or("new"), "removed")
        .when(F.bool_or(F.col("old") != F.col("new")), "changed")
    )
    max_values = [
        F.max(F.when(F.col(side), column(name))).alias(f"{side}_{name}")
        for name in report_columns
        for side in ("old", "new")
    ]
    return (
        membership.groupBy(*key_columns, "exported_on")
        .agg(change_kind.alias("change_kind"), *max_values)
        .filter("change_kind IS NOT NULL")
    )
