"""Deduplicate rows by key and report conflicting duplicates."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.keys import get_comparable_columns, hash_key, pack_columns
from quayside.functions.names import METADATA_PREFIX
from quayside.functions.quoting import column, quote_identifiers
from quayside.operators.joins import prefilter_by_keys, lookup_join
from quayside.storage import materialize

_HASH_COLUMN = "__hash"
_IS_NEW_COLUMN = "__is_new"
_RANK_COLUMN = "__rank"


def resolve_dedup_keys(
    columns: Sequence[str], keys: Sequence[str] | None = None
) -> list[str]:
    """Validate and return the key columns, defaulting to all non-metadata columns.

    An empty key is rejected because it would collapse the entire input to one row.
    """
    if isinstance(keys, str):
        raise ValueError(f"a key is a list of column names, not the text {keys!r}")
    if keys is None:
        keys = [name for name in columns if not name.startswith(METADATA_PREFIX)]
    if not keys:
        raise ValueError("a key needs at least one column")
    if missing_keys := [key for key in keys if key not in columns]:
        raise ValueError(f"key columns {missing_keys} are not among {list(columns)}")
    return list(dict.fromkeys(keys))


def deduplicate(
    df: DataFrame,
    keys: Sequence[str] | None = None,
    order_by: Sequence[str] = (),
    *,
    keep: Literal["first", "last"] = "first",
    seen: DataFrame | None = None,
) -> DataFrame:
    """Keep one complete row per key, excluding keys in ``seen``. Key comparison is null-safe.

    Keeps the first or last row by ``order_by``, with nulls sorting lowest. The remaining columns
    break ties, so the result is deterministic. Without ``order_by``, the greatest row is kept,
    which favors non-null values.

    Hot keys do not cause skew: Spark selects the top row per key within each task before the
    shuffle (``WindowGroupLimit`` in the plan), so each task emits only one row per key. Keys in
    ``seen`` are unioned in as rows that always rank first, which needs one shuffle and no join.
    """
    if keep not in ("first", "last"):
        raise ValueError(f"keep must be 'first' or 'last', not {keep!r}")
    keys = resolve_dedup_keys(df.columns, keys)
    candidates_df = df.withColumn(_IS_NEW_COLUMN, F.lit(True))
    if seen is not None:
        seen_keys_df = prefilter_by_keys(
            seen.select(*quote_identifiers(keys)), df, keys
        )
        seen_keys_df = seen_keys_df.withColumn(_IS_NEW_COLUMN, F.lit(False))
        candidates_df = candidates_df.unionByName(
            seen_keys_df, allowMissingColumns=True
        )

    tie_breakers = [
        name for name in get_comparable_columns(df) if name not in (*keys, *order_by)
    ]
    direction = F.asc if order_by and keep == "first" else F.desc
    sort_columns = map(direction, quote_identifiers([*order_by, *tie_breakers] or keys))
    # Spark sorts on an 8-byte prefix of the first column, so a hash resolves most comparisons.
    window = Window.partitionBy(_HASH_COLUMN, *quote_identifiers(keys)).orderBy(
        _IS_NEW_COLUMN, *sort_columns
    )
    return (
        candidates_df.withColumn(_HASH_COLUMN, hash_key(keys))
        .withColumn(_RANK_COLUMN, F.row_number().over(window))
        .filter(f"{_RANK_COLUMN} = 1 AND {_IS_NEW_COLUMN}")
        .drop(_HASH_COLUMN, _IS_NEW_COLUMN, _RANK_COLUMN)
    )


def find_conflicting_duplicates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    compare_columns: Sequence[str],
) -> DataFrame:
    """Return duplicates that differ from their key's first row in ``compare_columns``.

    Adds ``kept``, a struct of the first row's ordering and comparison columns, and
    ``changed_columns``, the names of the comparison columns that differ.
    """
    values = pack_columns(compare_columns)
    conflicts_df = materialize(
        df.groupBy(*quote_identifiers(keys))
        .agg(
            F.min(pack_columns([*order_by, *compare_columns])).alias("kept"),
            (F.min(values) != F.max(values)).alias("differs"),
        )
        .filter("differs")
        .drop("differs"),
        "contested-keys",
    )
    changed_columns = [
        F.when(~column(name).eqNullSafe(F.col("kept")[name]), name)
        for name in compare_columns
    ]
    return (
        lookup_join(
            prefilter_by_keys(df, conflicts_df, keys),
            conflicts_df,
            keys,
            "inner",
            null_safe=True,
        )
        .withColumn("changed_columns", F.array_compact(F.array(*changed_columns)))
        .filter(F.size("changed_columns") > 0)
    )
