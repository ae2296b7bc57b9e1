"""Deterministically shuffle rows into shards using a Feistel permutation of global row numbers.

The permutation follows Black and Rogaway (2002): a Feistel network over a rectangular domain
slightly larger than the row count, with cycle walking for the few out-of-range values. It is
implemented entirely in Spark SQL.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.keys import get_comparable_columns, hash_key
from quayside.functions.quoting import column
from quayside.storage import materialize

_FEISTEL_ROUNDS = 6
# Number of low bits monotonically_increasing_id() uses for the row number within a partition.
_ROW_BITS = 33


@dataclass(frozen=True)
class FeistelPermutation:
    """A pseudo-random permutation of ``range(size)``, computed independently for each index."""

    size: int
    seed: int = 0

    def position(self, index: Column) -> Column:
        """Return the position of ``index`` in the shuffled order."""
        height, width = self._sides()

        def apply_round(value: Column, round_no: Column) -> Column:
            left, right = _div(value, width), value % width
            return right * height + F.pmod(left + self._noise(round_no, right), height)

        return self._walk(
            index, apply_round, F.sequence(F.lit(1), F.lit(_FEISTEL_ROUNDS))
        )

    def number(self, position: Column) -> Column:
        """Return the original index at ``position``. Inverse of :meth:`position`."""
        height, width = self._sides()

        def invert_round(value: Column, round_no: Column) -> Column:
            right = _div(value, height)
            return F.pmod(value - self._noise(round_no, right), height) * width + right

        return self._walk(
            position, invert_round, F.sequence(F.lit(_FEISTEL_ROUNDS), F.lit(1))
        )

    def _sides(self) -> tuple[int, int]:
        height = math.isqrt(max(self.size - 1, 0)) + 1
        return height, max(-(-self.size // height), 1)

    def _noise(self, round_no: Column, half: Column) -> Column:
        return F.pmod(
            F.xxhash64(F.lit(self.seed).cast("bigint"), round_no, half),
            self._sides()[0],
        )

    def _walk(
        self,
        start: Column,
        round_fn: Callable[[Column, Column], Column],
        rounds: Column,
    ) -> Column:
        """Apply the Feistel network until the result is below ``size`` (cycle walking).

        Each out-of-range value is visited at most once, so their count bounds the iterations.
        There are fewer than ``sqrt(size)`` of them, and at most that many rows need another pass.
        """
        attempts = F.sequence(F.lit(0), F.lit(math.prod(self._sides()) - self.size))

        def walk_step(value: Column, _: Column) -> Column:
            return F.when(value < self.size, value).otherwise(
                F.aggregate(rounds, value, round_fn)
            )

        def cycle_walk(value: Column) -> Column:
            return F.when(value < self.size, value).otherwise(
                F.aggregate(attempts, value, walk_step)
            )

        return F.aggregate(rounds, start.cast("bigint"), round_fn, cycle_walk)


def assign_shards(
    df: DataFrame,
    n_shards: int,
    *,
    order_by: Sequence[str] = ("doc_id",),
    seed: int = 0,
) -> DataFrame:
    """Add ``row_no``, ``shard`` and ``slot`` to every row.

    ``row_no`` is zero-based and ordered by ``order_by``, nulls first. Its permuted position ``p``
    maps to shard ``p % n_shards`` and slot ``p // n_shards``. Slots are contiguous, shard sizes
    differ by at most one row, and the result is independent of the input partitioning.

    Ties are broken by a hash of the whole row, and duplicate rows get distinct slots. Other columns
    may hold any data, and empty input produces empty output.
    """
    if n_shards < 1:
        raise ValueError(f"n_shards must be positive, not {n_shards}")
    input_cols = {f"input_{i}": name for i, name in enumerate(df.columns)}
    sort_keys = [f"key_{i}" for i in range(len(order_by))]
    keyed = df.select("*", *map(column, order_by)).toDF(*input_cols, *sort_keys)
    numbered, n_rows = _add_row_numbers(keyed, sort_keys)
    position = FeistelPermutation(n_rows, seed).position(F.col("row_no"))
    new_cols = {
        "row_no": F.col("row_no"),
        "shard": (F.col("position") % n_shards).cast("int"),
        "slot": _div(F.col("position"), n_shards),
    }
    retained_cols = {
        alias: name
        for alias, name in input_cols.items()
        if name.lower() not in new_cols
    }
    permuted = numbered.withColumn("position", position)
    return permuted.select(*retained_cols, *new_cols.values()).toDF(
        *retained_cols.values(), *new_cols
    )


def write_shards(df: DataFrame, path: str) -> None:
    """Write the output of :func:`assign_shards` as Parquet, partitioned by shard.

    Multiple tasks may write to a shard. Reading its files by part number yields slots in order.
    """
    df.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def _add_row_numbers(df: DataFrame, sort_keys: Sequence[str]) -> tuple[DataFrame, int]:
    """Number rows globally by ``sort_keys`` and drop the keys. Also return the row count."""
    payload = df.drop(*sort_keys)
    # Use the source partition as the last tiebreaker so identical rows can span partitions.
    tiebreakers = {
        "content": hash_key(get_comparable_columns(payload)),
        "origin": F.spark_partition_id(),
    }
    ordered = df.withColumns(tiebreakers).orderBy(*sort_keys, *tiebreakers)
    materialized = materialize(
        ordered.select(*payload.columns, F.monotonically_increasing_id().alias("id")),
        "row-numbers",
    ).withColumn("range", F.shiftright("id", _ROW_BITS))
    # One row per shuffle partition, regardless of table size.
    partition_sizes = materialized.groupBy("range").count()
    offset = F.sum("count").over(Window.orderBy("range")) - F.col("count")
    offsets = F.broadcast(partition_sizes.select("range", offset.alias("first")))
    row_no = F.col("first") + F.col("id") % (1 << _ROW_BITS)
    return (
        materialized.join(offsets, "range").withColumn("row_no", row_no),
        materialized.count(),
    )


def _div(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))
