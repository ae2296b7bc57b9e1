"""Split time ranges into consecutive half-open chunks, ``[start, end)``.

Times are ``timestamp_ntz``, so a day always has 24 hours. Zone-aware times are converted to UTC.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions import times
from quayside.functions.quoting import column
from quayside.settings import SHUFFLE_PARTITIONS

# Maximum number of chunks exploded from a single row at a time.
_BLOCK_SIZE = 4096
_N_CHUNKS_COLUMN = "__n_chunks"


@dataclass(frozen=True)
class Period:
    """A time range split into chunks of length ``step``, with the last clipped to ``end``.

    Iteration yields each chunk's start and end. Zone-aware times are converted to UTC.
    """

    start: datetime
    end: datetime
    step: timedelta

    def __post_init__(self) -> None:
        object.__setattr__(self, "start", times.to_naive_utc(self.start))
        object.__setattr__(self, "end", times.to_naive_utc(self.end))
        if self.end <= self.start:
            raise ValueError(
                f"the end, {self.end}, is not after the start, {self.start}"
            )
        if self.step <= timedelta(0):
            raise ValueError(f"the step, {self.step}, is not above zero")

    def __len__(self) -> int:
        return -((self.start - self.end) // self.step)

    def __iter__(self) -> Iterator[tuple[datetime, datetime]]:
        return map(self.bounds, range(len(self)))

    def bounds(self, index: int) -> tuple[datetime, datetime]:
        if not 0 <= index < len(self):
            raise IndexError(f"the period has no chunk {index}")
        start = self.start + index * self.step
        return start, start + min(self.step, self.end - start)

    def chunks(self, spark: SparkSession) -> DataFrame:
        """Return ``chunk_index``, ``chunk_start`` and ``chunk_end`` for every chunk."""
        indexes_df = spark.range(len(self)).select(
            F.col("id").cast("int").alias("chunk_index")
        )
        start = times.timestamp_ntz_literal(self.start)
        end = times.timestamp_ntz_literal(self.end)
        return _with_chunk_bounds(indexes_df, start, end, F.lit(self.step))

    def holds(self, df: DataFrame, time_column: str) -> Column:
        start, end = (
            times.time_literal_for_column(df, time_column, value)
            for value in (self.start, self.end)
        )
        return (column(time_column) >= start) & (column(time_column) < end)

    def chunk_of(self, df: DataFrame, time_column: str) -> Column:
        """Return the chunk index for a timestamp within the period."""
        return chunk_index(
            times.timestamp_ntz_literal(self.start),
            self.step,
            times.to_utc_ntz(df, time_column),
        )


def chunk_index(start: Column, step: timedelta, timestamp: Column) -> Column:
    """Compute the chunk index of ``timestamp`` by integer division, avoiding a range join."""
    return times.int_div(
        times.micros_between(start, timestamp), times.to_micros(step)
    ).cast("int")


def count_chunks(start: Column, end: Column, step: Column) -> Column:
    """Return the number of chunks in a valid range. ``step`` is a day-time interval."""
    return times.ceil_div(
        times.micros_between(start, end), times.interval_to_micros(step)
    )


def invalid_range_reason(start: Column, end: Column, step: Column) -> Column:
    """Return why a range is invalid (``missing``, ``range`` or ``step``), or null if valid."""
    return (
        F.when(start.isNull() | end.isNull() | step.isNull(), "missing")
        .when(end <= start, "range")
        .when(times.interval_to_micros(step) <= 0, "step")
    )


def split_ranges(
    ranges_df: DataFrame,
    start: Column,
    end: Column,
    step: Column | timedelta,
    *,
    keep_invalid: bool = False,
) -> DataFrame:
    """Explode each range into chunks, adding ``chunk_index``, ``chunk_start`` and ``chunk_end``.

    An invalid range fails the job. With ``keep_invalid``, it yields one row with a null chunk.

    Ranges are first split into blocks of chunks and repartitioned, so a range with billions of
    chunks does not end up in a single array or task.
    """
    step = F.lit(step)
    block_start = F.col("chunk_index")
    invalid_reason = invalid_range_reason(start, end, step)
    on_invalid = (
        None
        if keep_invalid
        else F.raise_error(F.concat(F.lit("invalid range: "), invalid_reason))
    )
    n_chunks = F.when(
        invalid_reason.isNull(), count_chunks(start, end, step)
    ).otherwise(on_invalid)
    block_starts = F.sequence(F.lit(0), F.col(_N_CHUNKS_COLUMN) - 1, F.lit(_BLOCK_SIZE))
    chunk_indexes = F.sequence(
        block_start, F.least(block_start + _BLOCK_SIZE, _N_CHUNKS_COLUMN) - 1
    )
    indexes_df = (
        ranges_df.withColumn(_N_CHUNKS_COLUMN, n_chunks)
        .withColumn("chunk_index", F.explode_outer(block_starts))
        .repartition(SHUFFLE_PARTITIONS.get(ranges_df.sparkSession))
        .withColumn("chunk_index", F.explode_outer(chunk_indexes))
        .drop(_N_CHUNKS_COLUMN)
    )
    return _with_chunk_bounds(indexes_df, start, end, step)


def _with_chunk_bounds(
    chunks_df: DataFrame, start: Column, end: Column, step: Column
) -> DataFrame:
    index = F.col("chunk_index")
    chunk_end = F.when(index.isNotNull(), F.least(start + step * (index + 1), end))
    return chunks_df.withColumns(
        {"chunk_start": start + step * index, "chunk_end": chunk_end}
    )
