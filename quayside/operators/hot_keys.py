"""Detect hot (skewed) keys that have too many rows for a single task."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from quayside.functions.keys import get_comparable_columns, hash_key, resolve_key_types
from quayside.functions.quoting import column
from quayside.operators.sizes import estimate_size_bytes
from quayside.settings import HOT_KEY_ROWS

# A hot key accounts for at least 1 / MAX_HOT_KEYS of all rows, which caps the number of hot keys.
MAX_HOT_KEYS = 1000
# Assumed minimum row size, used to skip scanning input that is too small to contain a hot key.
_MIN_ROW_BYTES = 16


@dataclass(frozen=True)
class HotKeys:
    """Hashes of skewed key values. Falsy if there are none.

    Operators only use this to choose between two equivalent plans for each row, so false
    positives and false negatives affect performance but not correctness.
    """

    keys: tuple[str, ...]
    types: tuple[DataType, ...]
    hashes: tuple[int, ...]

    @classmethod
    def find(cls, df: DataFrame, keys: Sequence[str]) -> HotKeys:
        """Detect hot keys in one scan with a frequent-items sketch, without shuffling rows."""
        key_types, threshold = resolve_key_types(keys, df), HOT_KEY_ROWS.get(
            df.sparkSession
        )
        if estimate_size_bytes(df) < threshold * _MIN_ROW_BYTES:
            return cls(tuple(keys), key_types, ())
        n_rows, frequent_items = (
            df.select(hash_key(keys).alias("hash"))
            .selectExpr(
                "count(*)", f"approx_top_k(hash, {MAX_HOT_KEYS}, {8 * MAX_HOT_KEYS})"
            )
            .first()
        )
        threshold = max(threshold, n_rows // MAX_HOT_KEYS)
        return cls(
            tuple(keys),
            key_types,
            tuple(item for item, count in frequent_items if count >= threshold),
        )

    @classmethod
    def from_counts(
        cls, counts_df: DataFrame, keys: Sequence[str], count_column: str
    ) -> HotKeys:
        """Detect hot keys from precomputed row counts. ``counts_df`` must have one row per key."""
        hot_df = counts_df.filter(
            column(count_column) >= HOT_KEY_ROWS.get(counts_df.sparkSession)
        )
        top_keys_df = hot_df.orderBy(column(count_column).desc()).limit(MAX_HOT_KEYS)
        hashes = tuple(
            key_hash for (key_hash,) in top_keys_df.select(hash_key(keys)).collect()
        )
        return cls(tuple(keys), resolve_key_types(keys, counts_df), hashes)

    def __bool__(self) -> bool:
        return bool(self.hashes)

    @property
    def matches(self) -> Column:
        """Predicate that is true for rows with a hot key."""
        return hash_key(self.keys, self.types).isin(*self.hashes)


def deterministic_salt(df: DataFrame) -> Column:
    """Return a salt that distributes the rows of a key, even if they are exact duplicates.

    Unlike a random salt, it is stable across task retries.
    """
    return F.xxhash64(F.spark_partition_id(), hash_key(get_comparable_columns(df)))
