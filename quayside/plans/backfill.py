"""Backfill a long period in chunks that can be overwritten independently."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.monitoring.reconcile import compare_groups
from quayside.plans.chunks import Period
from quayside.sinks.table import UpdatableTable
from quayside.storage import META_FOLDER, Journal, materialize, subpath


class Backfill:
    """Backfill the table at ``path``, partitioned into chunks of ``period`` by column ``time``.

    Any number of chunks can be loaded in a single scan. Chunk indexes depend on the period, so a
    table must always use the period it was first written with.
    """

    def __init__(
        self, spark: SparkSession, path: str, period: Period, time: str
    ) -> None:
        self.period = period
        self.table = UpdatableTable(spark, path, ["chunk_index"])
        self._time = time
        self._journal = Journal(spark, subpath(path, META_FOLDER, "chunks"))

    def finished(self) -> set[int]:
        """Return the indexes of the chunks recorded as fully loaded."""
        checkpoint = self._journal.latest()
        if checkpoint and checkpoint["plan"] != self._plan():
            raise ValueError(
                f"{self.table.path} was written for another plan: {checkpoint['plan']}"
            )
        return set(checkpoint["finished"]) if checkpoint else set()

    def resume(self, df: DataFrame, chunks_per_step: int | None = None) -> None:
        """Load all unfinished chunks.

        Set ``chunks_per_step`` to checkpoint progress more often, at the cost of one scan per step.
        """
        pending = sorted(set(range(len(self.period))) - self.finished())
        batch_size = chunks_per_step or len(self.period)
        for offset in range(0, len(pending), batch_size):
            self.load(df, pending[offset : offset + batch_size])

    def refresh(self, df: DataFrame) -> DataFrame:
        """Reload only the chunks whose stored rows differ from ``df``.

        Returns the comparison used to select them: ``n_source``, ``n_stored`` and ``differs`` for
        each chunk with rows on either side.
        """
        source_df = self._in_chunks(df, self.period)
        comparison_df = compare_groups(
            source_df, self.table.read_or_empty(source_df.schema), ["chunk_index"]
        )
        comparison_df = materialize(comparison_df, "chunk-comparison")
        self.load(
            df, [row.chunk_index for row in comparison_df.filter("differs").collect()]
        )
        return comparison_df

    def load(self, df: DataFrame, chunks: Iterable[int]) -> None:
        """Overwrite ``chunks``, even if already loaded, and mark them as finished."""
        chunks = set(chunks)
        self.write(df, chunks)
        self._record(self.finished() | chunks)

    def write(self, df: DataFrame, chunks: Iterable[int]) -> None:
        """Overwrite ``chunks`` and mark them as unfinished. Other chunks' files are untouched."""
        chunks = set(chunks)
        if not chunks:
            return
        period = self.period
        span = Period(
            period.bounds(min(chunks))[0], period.bounds(max(chunks))[1], period.step
        )
        df = self._in_chunks(df, span)
        if len(chunks) < len(span):
            df = df.filter(F.col("chunk_index").isin(chunks))
        self._record(self.finished() - chunks)
        self.table.replace_partitions(chunks, df)

    def _in_chunks(self, df: DataFrame, span: Period) -> DataFrame:
        chunk_index = self.period.chunk_of(df, self._time)
        return df.filter(span.holds(df, self._time)).withColumn(
            "chunk_index", chunk_index
        )

    def _record(self, finished: set[int]) -> None:
        self._journal.append({"plan": self._plan(), "finished": sorted(finished)})

    def _plan(self) -> str:
        return f"{self._time} from {self.period.start} to {self.period.end} by {self.period.step}"
