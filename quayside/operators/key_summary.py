"""Persisted Bloom filter (1.5 bytes per key by default) for identifying definitely new keys."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.keys import hash_key
from quayside.operators import bloom
from quayside.operators.joins import lookup_join
from quayside.storage import META_FOLDER, Journal, subpath


class PersistedBloomFilter:
    """A Bloom filter stored as a table at ``path``, so it need not fit on a single machine."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path
        self._journal = Journal(spark, subpath(path, META_FOLDER))

    def build(self, df: DataFrame, keys: Sequence[str], bits_per_key: int = 12) -> None:
        """Build and save the filter. At 12 bits per key, the false positive rate is about 0.5%."""
        n_keys = df.agg(F.approx_count_distinct(hash_key(keys))).first()[0]
        n_blocks = bloom.num_blocks_for_bits(n_keys * bits_per_key)
        folder = uuid.uuid4().hex
        bloom.build(df, hash_key(keys), n_blocks).write.parquet(
            subpath(self._path, folder)
        )
        self._journal.append(
            {"keys": _get_key_types(df, keys), "n_blocks": n_blocks, "folder": folder}
        )

    def screen(self, batch_df: DataFrame) -> DataFrame:
        """Add ``maybe_seen``, which is true for every row whose key was added to the filter."""
        metadata = self._journal.latest()
        if metadata is None:
            raise FileNotFoundError(f"there is no key summary at {self._path}")
        keys = list(metadata["keys"])
        if _get_key_types(batch_df, keys) != metadata["keys"]:
            raise ValueError(
                f"keys hash alike only if their types are {metadata['keys']}"
            )
        blocks_df = self._spark.read.schema(bloom.SCHEMA).parquet(
            subpath(self._path, metadata["folder"])
        )
        probe_df = bloom.with_block(batch_df, hash_key(keys), metadata["n_blocks"])
        return (
            lookup_join(probe_df, blocks_df, [bloom.BLOCK_COLUMN])
            .withColumn("maybe_seen", bloom.might_contain().eqNullSafe(True))
            .drop(*bloom.TEMP_COLUMNS)
        )


def _get_key_types(df: DataFrame, keys: Sequence[str]) -> dict[str, str]:
    return {key: df.schema[key].dataType.simpleString() for key in keys}
