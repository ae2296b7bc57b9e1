"""Exact arithmetic on ``timestamp_ntz`` values, independent of the session time zone.

Spark's ``timestampdiff`` and ``date_trunc`` use the session time zone, where daylight saving
transitions can shift a day or change its length. Interval arithmetic is unaffected.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from quayside.functions.quoting import column

EPOCH = datetime(1970, 1, 1)
MICROS_PER_SECOND = 1_000_000

_ONE_MICROSECOND = "INTERVAL '0.000001' SECOND"


def to_naive_utc(value: datetime) -> datetime:
    """Return ``value`` as a naive datetime, converting it to UTC first if it is timezone-aware."""
    return (
        value.astimezone(timezone.utc).replace(tzinfo=None) if value.tzinfo else value
    )


def timestamp_ntz_literal(value: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal, so that scan filters do not need to cast the column."""
    return F.expr(f"TIMESTAMP_NTZ '{to_naive_utc(value).isoformat()}'")


def timestamp_literal(value: datetime) -> Column:
    """Return a ``timestamp`` literal, treating naive datetimes as UTC."""
    return F.expr(f"TIMESTAMP_LTZ '{to_naive_utc(value).isoformat()}Z'")


def time_literal_for_column(df: DataFrame, time_col: str, value: datetime) -> Column:
    """Return a literal matching the type of ``time_col`` to allow predicate pushdown."""
    return (
        timestamp_literal(value)
        if df.schema[time_col].dataType == TimestampType()
        else timestamp_ntz_literal(value)
    )


def to_utc_ntz(df: DataFrame, time_col: str) -> Column:
    """Return ``time_col``, converted to ``timestamp_ntz`` in UTC if it is a ``timestamp``."""
    if df.schema[time_col].dataType == TimestampType():
        return add_micros(timestamp_ntz_literal(EPOCH), F.unix_micros(column(time_col)))
    return column(time_col)


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def interval_to_micros(interval: Column) -> Column:
    return F.call_function("div", interval, F.expr(_ONE_MICROSECOND))


def micros_between(start: Column, end: Column) -> Column:
    return interval_to_micros(end - start)


def add_micros(start: Column, micros: Column) -> Column:
    return start + F.expr(_ONE_MICROSECOND) * micros


def truncate_to_seconds(ts: Column) -> Column:
    return add_micros(
        ts, -F.pmod(micros_between(timestamp_ntz_literal(EPOCH), ts), MICROS_PER_SECOND)
    )


def int_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating toward zero. Exact over the full 64-bit range."""
    return F.call_function("div", dividend, F.lit(divisor))


def ceil_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide positive integers, rounding up."""
    return int_div(dividend - 1, divisor) + 1
