"""Run incremental loads for multiple jobs at once, each from its own watermark."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.quoting import quote_identifiers
from quayside.functions.times import to_utc_ntz, timestamp_ntz_literal
from quayside.operators.joins import lookup_join
from quayside.plans.chunks import chunk_index, split_ranges
from quayside.sinks.table import Table
from quayside.storage import materialize


def load_from_watermarks(
    df: DataFrame,
    time_column: str,
    id_columns: Sequence[str],
    watermark_table: Table,
    target_table: Table,
    now: datetime,
    step: timedelta,
) -> DataFrame:
    """Load each job's rows from its watermark to ``now`` in one scan, then advance the watermarks.

    ``watermark_table`` contains ``mark`` and the job key columns, which must also be in ``df``.
    Each job's latest watermark is used. Rows are written with a ``chunk_index`` relative to it.
    Inserts are idempotent on ``id_columns``, so a run that fails before advancing the watermarks
    is safe to retry.

    Returns the chunks of all lagging jobs, including empty chunks.
    """
    watermarks_df = watermark_table.read()
    watermark = F.col("mark")
    end = timestamp_ntz_literal(now)
    job_keys = [name for name in watermarks_df.columns if name != "mark"]
    latest_df = watermarks_df.groupBy(*quote_identifiers(job_keys)).agg(
        F.max(watermark).alias("mark")
    )
    lagging_df = materialize(latest_df.filter(watermark < end), "marks")

    event_time = to_utc_ntz(df, time_column)
    in_load_range = (event_time >= lagging_df.agg(F.min(watermark)).scalar()) & (
        event_time < end
    )
    backlog_df = lookup_join(
        df.filter(in_load_range), lagging_df, job_keys, "inner"
    ).filter(event_time >= watermark)
    backlog_df = backlog_df.withColumn(
        "chunk_index", chunk_index(watermark, step, event_time)
    ).drop("mark")
    target_table.insert_new(backlog_df, id_columns, among=in_load_range)
    watermark_table.append(lagging_df.withColumn("mark", end))
    chunks_df = split_ranges(lagging_df, watermark, end, step).drop("mark")
    return chunks_df.withColumn("chunk_index", F.col("chunk_index").cast("int"))
