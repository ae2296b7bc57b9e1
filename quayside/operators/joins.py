"""Composite-key joins that handle skew and avoid shuffling very large tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegralType,
    StructField,
    TimestampNTZType,
)

from quayside.functions.keys import hash_key, resolve_key_types
from quayside.functions.quoting import quote_identifier, quote_identifiers, literal
from quayside.operators import bloom
from quayside.operators.hot_keys import HotKeys, deterministic_salt
from quayside.operators.sizes import estimate_size_bytes, can_broadcast
from quayside.settings import (
    BROADCAST_KEYS,
    FILTER_BYTES,
    SHUFFLE_PARTITIONS,
    SMALL_TABLE_BYTES,
)

_SALT_COLUMN = "__salt"
_IS_MATCHED_COLUMN = "__is_wanted"

# Types that round-trip through strings losslessly, regardless of time zone.
_RANGE_FILTER_TYPES = (IntegralType, DecimalType, DateType, TimestampNTZType)
# Use an IN list for up to this many dates, since a single outlier can widen a min/max range.
_MAX_IN_LIST_DAYS = 1000


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
    count: str | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table that has one or a few rows per key.

    Spark broadcasts ``lookup_df`` if it is within the broadcast threshold. Otherwise both sides
    are shuffled, with hot keys salted and their lookup rows replicated for each salt value.
    If ``count`` names a lookup column of per-key row counts, hot key detection needs no extra scan.
    """
    join_keys, hot_keys = list(keys), None
    if not can_broadcast(lookup_df):
        hot_keys = (
            HotKeys.from_counts(lookup_df, keys, count)
            if count
            else HotKeys.find(df, keys)
        )
    if hot_keys:
        n_salts = F.when(
            hot_keys.matches, 4 * SHUFFLE_PARTITIONS.get(df.sparkSession)
        ).otherwise(1)
        df = df.withColumn(
            _SALT_COLUMN, F.pmod(deterministic_salt(df), n_salts).cast("int")
        )
        lookup_df = lookup_df.withColumn(
            _SALT_COLUMN, F.explode(F.sequence(F.lit(0), n_salts - 1))
        )
        join_keys.append(_SALT_COLUMN)
    aliases = {key: f"__key_{i}" for i, key in enumerate(join_keys)}
    equality_op = "<=>" if null_safe else "="
    condition = " AND ".join(
        f"{quote_identifier(key)} {equality_op} {aliases[key]}" for key in join_keys
    )
    joined_df = df.join(lookup_df.withColumnsRenamed(aliases), F.expr(condition), how)
    return joined_df.drop(_SALT_COLUMN, *aliases.values())


def anti_join(
    df: DataFrame,
    existing_df: DataFrame,
    keys: Sequence[str],
    *,
    null_safe: bool = True,
) -> DataFrame:
    """Return rows whose key is not in ``existing_df``. Both sides may contain duplicate keys.

    With ``null_safe=False``, null keys never match, as with SQL's ``=``.
    """
    existing_keys_df = prefilter_by_keys(
        existing_df.select(*quote_identifiers(keys)), df, keys
    ).distinct()
    return lookup_join(df, existing_keys_df, keys, "left_anti", null_safe=null_safe)


def semi_join(
    existing_df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return existing rows whose key is in ``batch_df``, using null-safe equality."""
    batch_keys_df = batch_df.select(*quote_identifiers(keys)).distinct()
    return lookup_join(
        prefilter_by_keys(existing_df, batch_df, keys),
        batch_keys_df,
        keys,
        "left_semi",
        null_safe=True,
    )


def split_by_match(
    existing_df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split existing rows into exact key matches and unmatched rows (mostly unshuffled)."""
    matched_df, unmatched_df, pruned_df = split_with_prefilter(
        existing_df, batch_df, keys
    )
    return matched_df, unmatched_df.unionByName(pruned_df)


def split_with_prefilter(
    existing_df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split existing rows into (matched, unmatched, pruned) by exact key match with ``batch_df``.

    Unmatched rows go through the join. Pruned rows are excluded by the prefilter and not shuffled.
    """
    candidates_df = existing_df
    pruned_df = existing_df.filter("false")
    if should_prefilter(existing_df, batch_df):
        candidates_df, pruned_df = screen(existing_df, batch_df, keys)
    batch_keys_df = batch_df.select(
        *quote_identifiers(keys), F.lit(True).alias(_IS_MATCHED_COLUMN)
    ).distinct()
    joined_df = lookup_join(candidates_df, batch_keys_df, keys, null_safe=True)
    matched_df = joined_df.filter(_IS_MATCHED_COLUMN)
    unmatched_df = joined_df.filter(F.isnull(_IS_MATCHED_COLUMN))
    return (
        matched_df.drop(_IS_MATCHED_COLUMN),
        unmatched_df.drop(_IS_MATCHED_COLUMN),
        pruned_df,
    )


def should_prefilter(existing_df: DataFrame, batch_df: DataFrame) -> bool:
    """Return whether ``existing_df`` is large enough to justify the cost of :func:`screen`.

    Very large tables always qualify, since Spark vastly overestimates a batch produced by a join.
    """
    size_bytes = estimate_size_bytes(existing_df)
    threshold = SMALL_TABLE_BYTES.get(batch_df.sparkSession)
    return size_bytes > threshold and (
        size_bytes > 100 * threshold or size_bytes > estimate_size_bytes(batch_df)
    )


def prefilter_by_keys(
    existing_df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``existing_df`` to a superset of the rows that share a key with ``batch_df``."""
    return (
        screen(existing_df, batch_df, keys)[0]
        if should_prefilter(existing_df, batch_df)
        else existing_df
    )


def screen(
    existing_df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split existing rows into possible key matches with ``batch_df`` and definite non-matches.

    ``existing_df`` is not shuffled, which keeps loads into very large tables cheap. The batch's
    key range is pushed down to the scan to prune partitions and, for numeric and date keys, row
    groups. If the batch's row count is within the limit, a Bloom filter of its keys is also
    broadcast, leaving few false positives.
    """
    range_fields = [batch_df.schema[key] for key in keys]
    range_fields = [
        field
        for field in range_fields
        if isinstance(field.dataType, _RANGE_FILTER_TYPES)
    ]
    n_rows, *key_stats = batch_df.selectExpr(
        "count(*)", *map(_key_stats_sql, range_fields)
    ).first()
    predicates = [
        f"({_range_predicate_sql(field, *stats)})"
        for field, stats in zip(range_fields, key_stats)
    ]
    may_match = F.expr(" AND ".join(predicates) or "true")

    columns = quote_identifiers(existing_df.columns)
    spark = batch_df.sparkSession
    limit = min(BROADCAST_KEYS.get(spark), FILTER_BYTES.get(spark))
    if n_rows <= limit:
        key_hash = hash_key(keys, resolve_key_types(keys, existing_df, batch_df))
        n_blocks = bloom.num_blocks_for_bits(min(64 * n_rows, 8 * limit))
        blocks_df = F.broadcast(bloom.build(batch_df, key_hash, n_blocks))
        existing_df = bloom.with_block(existing_df, key_hash, n_blocks).join(
            blocks_df, bloom.BLOCK_COLUMN, "left"
        )
        may_match &= bloom.might_contain()
    pruned_df = existing_df.filter(~may_match.eqNullSafe(True))
    return existing_df.filter(may_match).select(*columns), pruned_df.select(*columns)


def _key_stats_sql(field: StructField) -> str:
    name = quote_identifier(field.name)
    dates_sql = "NULL"
    if isinstance(field.dataType, DateType):
        distinct_sql = f"CAST(collect_set({name}) AS array<string>)"
        dates_sql = (
            f"if(size({distinct_sql}) <= {_MAX_IN_LIST_DAYS}, {distinct_sql}, NULL)"
        )
    return f"struct(string(min({name})), string(max({name})), {dates_sql}, count({name}) < count(*))"


def _range_predicate_sql(
    field: StructField,
    min_value: str | None,
    max_value: str | None,
    dates: list[str] | None,
    has_null: bool,
) -> str:
    name = quote_identifier(field.name)
    data_type = field.dataType.simpleString()
    predicates = [f"{name} IS NULL"] if has_null else []
    if min_value is not None:
        values = [
            f"CAST({literal(value)} AS {data_type})"
            for value in dates or (min_value, max_value)
        ]
        condition = (
            f"IN ({', '.join(values)})" if dates else f"BETWEEN {' AND '.join(values)}"
        )
        predicates.append(f"{name} {condition}")
    return " OR ".join(predicates) or "false"
