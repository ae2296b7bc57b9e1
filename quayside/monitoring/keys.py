"""Candidate key discovery and estimates of key cardinality growth."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import reduce
from itertools import batched
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.keys import hash_key
from quayside.functions.quoting import column, quote_identifiers, literal
from quayside.storage import materialize

_SETS_PER_SCAN = 256
_SUBSET = "__subset"

ColumnSet = frozenset[str]


def estimate_key_growth(
    df: DataFrame, day: Column, choices: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return cumulative ``n_rows`` and distinct keys (``est_keys``) per ``day`` and ``key_choice``.

    One scan builds a HyperLogLog sketch per day and choice, and only sketches are shuffled. The
    standard error is under 1%.
    """
    sketches = [F.hll_sketch_agg(hash_key(keys), 14) for keys in choices.values()]
    sketches_by_choice = F.map_from_arrays(F.lit(list(choices)), F.array(*sketches))
    cumulative_window = Window.partitionBy("key_choice").orderBy("day")
    return (
        df.groupBy(day.alias("day"))
        .agg(F.count("*").alias("n_rows"), sketches_by_choice.alias("sketches"))
        .select("day", "n_rows", F.explode("sketches").alias("key_choice", "sketch"))
        .select(
            "day",
            "key_choice",
            F.sum("n_rows").over(cumulative_window).alias("n_rows"),
            F.hll_sketch_estimate(
                F.hll_union_agg("sketch").over(cumulative_window)
            ).alias("est_keys"),
        )
    )


def find_minimal_keys(
    df: DataFrame,
    candidates: Sequence[str],
    min_distinct_ratio: Fraction = Fraction(9, 10),
) -> DataFrame:
    """Find the minimal subsets of ``candidates`` that qualify as keys.

    A subset qualifies if its distinct count is at least ``min_distinct_ratio`` times that of all
    candidates combined. Returns ``key_columns``, a list, with its exact ``n_distinct`` and
    ``n_distinct_rows``.

    Every superset of a key is a key, and every subset of a non-key is a non-key, so the search is
    level-wise and only tests sets whose subsets are all non-keys. Sketches estimate the border
    between keys and non-keys, and only the sets on either side of it are counted exactly. If an
    estimate proves wrong, the border moves and its new sets are counted, until exact counts
    determine the result for every set.
    """
    if not candidates:
        raise ValueError("name at least one candidate column")
    distinct_rows = materialize(
        df.select(*quote_identifiers(candidates)).distinct(), "combinations"
    )
    n_distinct_rows = distinct_rows.count()
    min_distinct = ceil(min_distinct_ratio * n_distinct_rows)
    counts = {}

    verified: set[ColumnSet] = set()
    count_tables = []
    while True:
        minimal_keys, maximal_non_keys = _find_key_border(
            distinct_rows, counts, min_distinct
        )
        if not (unverified := (minimal_keys | maximal_non_keys) - verified):
            break
        for subsets in batched(unverified, _SETS_PER_SCAN):
            count_tables.append(
                materialize(_count_distinct_exact(distinct_rows, subsets), "key-counts")
            )
            counts |= {frozenset(names): n for names, n in count_tables[-1].collect()}
        verified |= unverified

    keys_sql = ", ".join(_column_names_sql(distinct_rows, key) for key in minimal_keys)
    return (
        reduce(DataFrame.union, count_tables)
        .filter(f"key_columns IN ({keys_sql})")
        .withColumn("n_distinct_rows", F.lit(n_distinct_rows).cast("bigint"))
    )


def _find_key_border(
    df: DataFrame, counts: dict[ColumnSet, int], min_distinct: int
) -> tuple[set[ColumnSet], set[ColumnSet]]:
    """Return the minimal keys and maximal non-keys, adding missing estimates to ``counts``."""
    minimal_keys, maximal_non_keys = set(), set()
    level = singletons = {frozenset([name]) for name in df.columns}
    while level:
        for subsets in batched(level - counts.keys(), _SETS_PER_SCAN):
            counts |= _estimate(df, subsets)
        non_keys = {subset for subset in level if counts[subset] < min_distinct}
        minimal_keys |= level - non_keys
        maximal_non_keys -= {
            non_key - singleton for non_key in non_keys for singleton in singletons
        }
        maximal_non_keys |= non_keys
        supersets = {
            non_key | singleton for non_key in non_keys for singleton in singletons
        } - non_keys
        level = {
            subset
            for subset in supersets
            if all(subset - {name} in non_keys for name in subset)
        }
    return minimal_keys, maximal_non_keys


def _estimate(df: DataFrame, subsets: Sequence[ColumnSet]) -> dict[ColumnSet, int]:
    """Estimate the distinct count of each column subset with HyperLogLog."""
    hashed = df.select(*(hash_key([name]).alias(name) for name in df.columns))
    hash_exprs = [
        f"xxhash64({', '.join(quote_identifiers(sorted(subset)))})"
        for subset in subsets
    ]
    estimates = [
        f"hll_sketch_estimate(hll_sketch_agg(h{i}, 14))" for i in range(len(hash_exprs))
    ]
    subset_hashes = hashed.selectExpr(
        *(f"{expr} AS h{i}" for i, expr in enumerate(hash_exprs))
    )
    return dict(zip(subsets, subset_hashes.selectExpr(*estimates).first()))


def _count_distinct_exact(df: DataFrame, subsets: Sequence[ColumnSet]) -> DataFrame:
    """Return ``key_columns`` and the exact ``n_distinct`` for each subset, using one shuffle."""
    subset_id = F.col(_SUBSET)
    count_structs = []
    masked_columns = []
    for index, subset in enumerate(subsets):
        names = F.expr(_column_names_sql(df, subset)).alias("key_columns")
        count_structs.append(
            F.struct(names, F.count_if(subset_id == index).alias("n_distinct"))
        )
    for name in df.columns:
        is_member = subset_id.isin(
            [index for index, subset in enumerate(subsets) if name in subset]
        )
        masked_columns.append(F.when(is_member, column(name)).alias(name))
    exploded = df.withColumn(_SUBSET, F.explode(F.lit(list(range(len(subsets))))))
    return (
        exploded.select(subset_id, *masked_columns)
        .distinct()
        .select(F.inline(F.array(count_structs)))
    )


def _column_names_sql(df: DataFrame, subset: ColumnSet) -> str:
    return f"array({', '.join(literal(name) for name in df.columns if name in subset)})"
