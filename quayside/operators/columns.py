"""Column transformations applied to every batch: audit timestamps and name normalization."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.names import clean_names
from quayside.functions.times import timestamp_literal

# Column that records when each row was loaded.
AUDIT_COLUMN = "etl_createat"


def stamp(df: DataFrame, load_time: datetime | None = None) -> DataFrame:
    """Add or overwrite the audit column with ``load_time``, defaulting to the processing time."""
    return df.withColumn(
        AUDIT_COLUMN,
        timestamp_literal(load_time) if load_time else F.current_timestamp(),
    )


def clean_columns(df: DataFrame) -> DataFrame:
    """Normalize top-level column names for storage, leaving nested field names unchanged."""
    return df.toDF(*clean_names(df.columns))
