"""Idempotency helpers for distinguishing retried micro-batches from new ones."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from quayside.functions.names import clean_names
from quayside.functions.quoting import quote_identifiers
from quayside.operators.columns import clean_columns
from quayside.sinks.table import UpdatableTable
from quayside.streaming.feed import Feed


def get_stream_id(batch_df: DataFrame) -> str:
    """Return the streaming query ID, which is stable across restarts from the same checkpoint."""
    query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
        "sql.streaming.queryId"
    )
    if query_id is None:
        raise RuntimeError(
            "this must be called from a batch handler, in the handler's own thread"
        )
    return query_id


def get_idempotency_token(batch_df: DataFrame, batch_id: int) -> str:
    """Return a batch token that is stable across retries. The batch ID alone could restart at 0."""
    return f"{get_stream_id(batch_df)}/{batch_id}"


class KeyLedger:
    """Stores the keys a feed has already processed, partitioned like its target where possible."""

    def __init__(
        self, spark: SparkSession, feed: Feed, keys: Sequence[str] = ()
    ) -> None:
        partition_by = [name for name in feed.partition_by if name in clean_names(keys)]
        self.table = UpdatableTable(spark, feed.lasting_path("keys"), partition_by)
        self._keys = keys

    def known(self, batch_df: DataFrame) -> DataFrame | None:
        """Return committed keys, migrated to the batch's key schema; ``None`` before the first batch."""
        stored_schema = self.table.schema()
        key_schema = self._keys_of(batch_df).schema.toNullable()
        if stored_schema is None:
            return None
        if stored_schema.simpleString() != key_schema.simpleString():
            self.table.rewrite(lambda keys_df: keys_df.to(key_schema))
        return self.table.read().toDF(*self._keys)

    def recording(self, new_rows: DataFrame) -> AbstractContextManager[None]:
        """Commit the keys of ``new_rows`` if the block succeeds; a failed batch is retried in full."""
        return self.table.appending(self._keys_of(new_rows))

    def _keys_of(self, df: DataFrame) -> DataFrame:
        return clean_columns(df.select(*quote_identifiers(self._keys)))
