"""Exact substring deduplication by ranking suffixes with prefix doubling.

Spark sorts and reranks pairs of ranks at increasing offsets (Manber and Myers, 1993) and discards
a suffix as soon as it is unique (Dementiev et al., 2008). One row per byte would be dozens of times
the corpus size, so the suffix array is sparse: ``suffix_sample`` selects about one suffix in fifty
without missing any duplicate. The result is byte-exact. Hashes are only used to rule out unique
suffixes; every duplicate is verified by comparing bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.arrays import rebatch_by_key
from quayside.llm.repeats import find_duplicate_records
from quayside.llm.suffix_sample import SuffixSample
from quayside.llm.tables import (
    KeyedDocuments,
    MaterializeFn,
    deduplicate_texts,
    merge_spans,
    scratch_tables,
    sum_column,
)
from quayside.llm.texts import encode_utf8
from quayside.operators.joins import prefilter_by_keys, lookup_join
from quayside.storage import materialize

Shifts = int | np.ndarray


def remove_duplicate_substrings(
    docs: DataFrame,
    *,
    text: str = "text",
    min_bytes: int = 200,
    seed_bytes: int = 25,
    block_suffixes: int = 10_000,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` that occurs more than once in the corpus.

    Texts are compared as UTF-8 bytes. A substring never spans documents, but may repeat within one
    and overlap itself. All occurrences are removed. Adds ``removed``, the merged duplicate byte
    spans (zero-based, end-exclusive), and ``kept``, the remaining bytes, which may be split
    mid-character. ``seed_bytes`` and ``block_suffixes`` affect performance but not the result.

    Null is treated as empty text. Duplicate rows count as occurrences, so their entire text is
    removed if it is long enough. No key column is required, all rows are preserved, and empty input
    produces empty output.
    """
    if min_bytes < 1:
        raise ValueError(f"min_bytes must be positive, not {min_bytes}")
    sample = SuffixSample.for_window(min_bytes, seed_bytes)
    with scratch_tables(docs.sparkSession, "suffix-array") as save:
        texts = save(
            deduplicate_texts(
                docs.filter(F.length(encode_utf8(text)) >= min_bytes), text
            )
        )
        suffixes, periodic_spans = _sample_suffixes(texts, sample, save)
        tied = _rank_by_doubling(suffixes, sample, save).join(
            suffixes.drop("core"), "suffix_no"
        )
        full_spans = texts.filter("n_copies > 1").selectExpr(
            "text_no", "0L AS start", "n_bytes AS end"
        )
        spans = (
            _find_duplicate_windows(tied, sample, block_suffixes, save)
            .union(periodic_spans)
            .union(full_spans)
        )
        duplicates = merge_spans(spans, "text_no").join(texts, "text_no")
        duplicates = materialize(
            duplicates.select("text_key", "n_copies", "spans"), "repeats"
        )

    keyed = KeyedDocuments(docs, text, bytes=encode_utf8(text))
    kept_bytes = F.when(F.isnull("spans"), F.col("bytes")).otherwise(
        _remove_spans(F.col("bytes"), "spans")
    )
    new_cols = {"removed": F.coalesce("spans", F.array()), "kept": kept_bytes}
    return keyed.restore(keyed.join_few(duplicates), new_cols)


def _sample_suffixes(
    texts: DataFrame, sample: SuffixSample, save: MaterializeFn
) -> tuple[DataFrame, DataFrame]:
    """Return the sampled suffixes with a duplicate seed hash, and the spans of periodic regions.

    Each suffix includes its ``core`` and the ``left`` and ``right`` context its windows cover.
    """
    text_df = texts.select("text_no", "text")
    n_suffixes = 2 * sum_column(texts, "n_bytes") // (sample.flank + 2)
    records = find_duplicate_records(text_df, sample.records, sample.FIELDS, n_suffixes)
    start = F.col("position") - F.col("before")
    end = start + F.col("n_windows") + (sample.window - 1)
    location = F.struct("position", start.alias("start"), end.alias("end"))
    locations = save(
        records.groupBy("text_no").agg(
            F.sort_array(F.collect_list(F.when(F.col("is_echo") == 0, location))).alias(
                "places"
            ),
            F.sort_array(F.collect_list(F.when(F.col("is_echo") == 1, location))).alias(
                "echoes"
            ),
        )
    )
    position = F.col("position")
    core_end = F.col("position") + sample.core
    suffixes = save(
        prefilter_by_keys(text_df, locations, ["text_no"])
        .join(locations, "text_no")
        .select("text_no", "text", F.inline("places"))
        .select(
            F.monotonically_increasing_id().alias("suffix_no"),
            "text_no",
            "position",
            _slice_bytes(F.col("text"), F.col("start"), position).alias("left"),
            _slice_bytes(F.col("text"), position, core_end).alias("core"),
            _slice_bytes(F.col("text"), core_end, F.col("end")).alias("right"),
        )
    )
    return suffixes, locations.select("text_no", F.inline("echoes")).drop("position")


def _rank_by_doubling(
    suffixes: DataFrame, sample: SuffixSample, save: MaterializeFn
) -> DataFrame:
    """Return the ``rank`` and tie count of each suffix whose core is not unique.

    A position is identified by a sampled suffix and an ``offset`` into it. Only positions that
    contribute to a sampled suffix's rank are ranked, so their count halves with each doubling.
    """
    length, offset = sample.seed, F.col("offset")
    offsets = F.explode(F.lit(list(range(0, sample.core, length))))
    seeds = _slice_bytes(F.col("core"), offset, offset + length).alias("seed")
    positions = suffixes.withColumn("offset", offsets).select(
        "suffix_no", offset, seeds
    )
    ranked = _rerank(positions, save)
    while length < sample.core:
        is_head = offset % (2 * length) == 0
        pairs = ranked.groupBy(
            "suffix_no", (offset - offset % (2 * length)).alias("offset")
        ).agg(
            F.max(F.when(is_head, F.col("rank"))).alias("head"),
            F.max(F.when(~is_head, F.col("rank"))).alias("tail"),
        )
        ranked = _rerank(save(pairs.dropna()), save)
        length *= 2
    return ranked


def _rerank(positions: DataFrame, save: MaterializeFn) -> DataFrame:
    """Rank the values of ``positions`` in sorted order and drop the unique ones.

    Equal values are aggregated before sorting so that frequent values do not cause skew.
    """
    value_cols = positions.drop("suffix_no", "offset").columns
    counts = (
        positions.groupBy(*value_cols)
        .agg(F.count("*").alias("n_tied"))
        .filter("n_tied > 1")
    )
    ranks = save(
        counts.orderBy(*value_cols).withColumn("rank", F.monotonically_increasing_id())
    )
    return lookup_join(positions, ranks, value_cols, "inner", count="n_tied").drop(
        *value_cols
    )


def _find_duplicate_windows(
    tied: DataFrame, sample: SuffixSample, block_suffixes: int, save: MaterializeFn
) -> DataFrame:
    """Return the spans of windows shared by two or more suffixes of equal rank.

    Large rank groups are split into blocks. To detect cross-block duplicates, each such block also
    emits one representative per distinct window, with the context around the core in ``bytes``.
    """

    def compare_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "block"):
            is_divided = batch["is_divided"].to_numpy(zero_copy_only=False)
            # Indexed by suffix and shift, with a padding column on each side.
            is_duplicate = np.zeros((len(batch), sample.flank + 3), bool)
            for shift, rows, ranks in sample.window_ranks(batch):
                order = ranks.argsort()
                rows = rows[order]
                equals_prev = np.diff(ranks[order], prepend=-1, append=-1) == 0
                is_duplicate[rows[equals_prev[:-1] | equals_prev[1:]], shift + 1] = True
                if (first_rows := rows[~equals_prev[:-1] & is_divided[rows]]).size:
                    yield build_spans(
                        batch,
                        first_rows,
                        shift,
                        shift,
                        encode_context(batch.take(first_rows), shift),
                    )
            rows, edges = np.nonzero(is_duplicate[:, 1:] != is_duplicate[:, :-1])
            null_context = pa.nulls(len(rows) // 2, pa.binary())
            yield build_spans(
                batch, rows[::2], edges[::2], edges[1::2] - 1, null_context
            )

    def encode_context(batch: pa.RecordBatch, shift: int) -> pa.Array:
        left = pc.binary_slice(pc.binary_reverse(batch["left"]), 0, shift)
        right = pc.binary_slice(batch["right"], 0, sample.flank - shift)
        return pc.binary_join_element_wise(b"%d:" % shift, left, right, b"")

    def build_spans(
        batch: pa.RecordBatch,
        rows: np.ndarray,
        min_shift: Shifts,
        max_shift: Shifts,
        context: pa.Array,
    ) -> pa.RecordBatch:
        positions = batch["position"].to_numpy()[rows]
        bounds = positions - max_shift, positions - min_shift + sample.window
        columns = [
            batch["text_no"].take(rows),
            *bounds,
            batch["rank"].take(rows),
            context,
        ]
        return pa.record_batch(columns, ["text_no", "start", "end", "rank", "bytes"])

    n_blocks = F.ceil(F.col("n_tied") / block_suffixes)
    block = F.xxhash64("rank", F.pmod(F.xxhash64("suffix_no"), n_blocks))
    spans = save(
        tied.withColumns({"block": block, "is_divided": n_blocks > 1})
        .select("block", "is_divided", "rank", "text_no", "position", "left", "right")
        .repartition("block")
        .sortWithinPartitions("block")
        .mapInArrow(
            compare_windows,
            "text_no bigint, start bigint, end bigint, rank bigint, bytes binary",
        )
    )
    # Each block emits at most one representative per distinct window.
    block_count = F.count("*").over(Window.partitionBy("rank", "bytes"))
    cross_block = (
        spans.filter("bytes IS NOT NULL").withColumn("n", block_count).filter("n > 1")
    )
    within_block = spans.filter("bytes IS NULL")
    return within_block.union(cross_block.drop("n")).select("text_no", "start", "end")


def _slice_bytes(data: Column, start: Column, end: Column) -> Column:
    return data.substr((start + 1).cast("int"), (end - start).cast("int"))


def _remove_spans(data: Column, spans_col: str) -> Column:
    """Remove the byte spans in ``spans_col`` from ``data``. Spans must be in ascending order."""
    starts = F.array_prepend(F.col(spans_col)["end"], 0)
    ends = F.array_append(F.col(spans_col)["start"], F.length(data).cast("bigint"))
    segments = F.zip_with(
        starts, ends, lambda start, end: _slice_bytes(data, start, end).cast("string")
    )
    return F.array_join(segments, "").cast("binary")
