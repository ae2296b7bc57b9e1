"""Helpers for materializing intermediate tables, deduplicating texts and joining results back."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.llm.texts import encode_utf8
from quayside.operators.joins import lookup_join, screen
from quayside.operators.sizes import can_broadcast
from quayside.session import unless_set
from quayside.storage import scratch_folder, subpath

MaterializeFn = Callable[[DataFrame], DataFrame]

# Upstream shuffle files are no longer needed once a table has been written.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@contextmanager
def scratch_tables(spark: SparkSession, purpose: str) -> Iterator[MaterializeFn]:
    """Yield a function that writes a DataFrame to shared scratch storage and reads it back.

    The tables survive executor loss and are deleted when the context exits.
    """
    with scratch_folder(spark, purpose) as folder:
        table_ids = count()

        def materialize(df: DataFrame) -> DataFrame:
            path = subpath(folder, str(next(table_ids)))
            with unless_set(spark, _SHUFFLE_CLEANUP_SETTINGS):
                df.write.option("parquet.block.size", 16 << 20).parquet(
                    path, compression="zstd"
                )
            return spark.read.schema(df.schema).parquet(path)

        yield materialize


def text_key(text: str) -> Column:
    """Return a 128-bit hash of the text column, treating null as an empty string."""
    return F.substring(F.unhex(F.sha2(encode_utf8(text), 256)), 1, 16).alias("text_key")


def deduplicate_texts(docs: DataFrame, text: str, *aggregates: Column) -> DataFrame:
    """Return one row per distinct text.

    The result has ``text`` (as bytes), ``text_no``, ``text_key``, ``n_bytes``, ``n_copies`` and any
    ``aggregates``. Duplicates are combined map-side, before the shuffle. ``text_no`` is stable
    only after the result is materialized.
    """
    texts = docs.groupBy(encode_utf8(text).alias("text")).agg(
        F.count("*").alias("n_copies"), *aggregates
    )
    return texts.withColumns(
        {
            "text_no": F.monotonically_increasing_id(),
            "text_key": text_key("text"),
            "n_bytes": F.length("text").cast("bigint"),
        }
    )


def sum_column(df: DataFrame, name: str) -> int:
    return df.agg(F.sum(name)).first()[0] or 0


class KeyedDocuments:
    """Documents keyed by ``text_key``, with input columns aliased to avoid name collisions."""

    def __init__(self, docs: DataFrame, text: str, **extra_columns: Column) -> None:
        self._names = {
            f"input_{index}": name for index, name in enumerate(docs.columns)
        }
        keyed = docs.select("*", text_key(text), *extra_columns.values())
        self.rows = keyed.toDF(*self._names, "text_key", *extra_columns)

    def join(self, results: DataFrame) -> DataFrame:
        """Left-join a table with one row per ``text_key``, using ``n_copies`` to find hot keys."""
        return lookup_join(self.rows, results, ["text_key"], count="n_copies")

    def join_few(self, results: DataFrame) -> DataFrame:
        """Like :meth:`join`, for results on a minority of texts. Avoids shuffling the rest."""
        if can_broadcast(results):
            return self.join(results)
        candidates, unmatched = screen(self.rows, results, ["text_key"])
        joined = lookup_join(candidates, results, ["text_key"], count="n_copies")
        return joined.unionByName(unmatched, allowMissingColumns=True)

    def restore(
        self, df: DataFrame, extra_columns: Mapping[str, Column] | None = None
    ) -> DataFrame:
        """Select the input columns under their original names, followed by ``extra_columns``."""
        extra_columns = extra_columns or {}
        original_names = {
            alias: name
            for alias, name in self._names.items()
            if name.lower() not in extra_columns
        }
        return df.select(*original_names, *extra_columns.values()).toDF(
            *original_names.values(), *extra_columns
        )


def merge_spans(spans: DataFrame, key: str) -> DataFrame:
    """Merge overlapping or adjacent ``[start, end)`` intervals into sorted ``spans`` per ``key``."""
    window = Window.partitionBy(key).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.withColumn(
            "is_new", F.coalesce(F.col("start") > prev_max_end, F.lit(True))
        )
        .withColumn("run", F.count_if("is_new").over(window))
        .groupBy(key, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy(key)
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )


def total_span_length(spans: Column) -> Column:
    """Return the total length of an array of non-overlapping spans."""
    return F.aggregate(
        spans,
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
