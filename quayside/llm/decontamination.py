"""Detect benchmark contamination in training documents using winnowing.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects the minimum k-gram hash in each window of
words. Identical windows select the same hash, so joining on fingerprints has no false negatives.
Each candidate is then expanded to the windows that selected it, which are compared word by word.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.quoting import column
from quayside.llm.arrays import offsets_to_segment_ids, find_run_offsets, sliding_argmin
from quayside.llm.ngrams import TokenizedTexts, hash_ngrams
from quayside.llm.sliced_bloom import BitSlicedBloomFilter
from quayside.llm.tables import (
    KeyedDocuments,
    total_span_length,
    merge_spans,
    scratch_tables,
    text_key,
)
from quayside.llm.texts import TextBuffer, make_translation_table, with_text_columns
from quayside.operators.joins import lookup_join
from quayside.storage import materialize

_ALPHANUMERIC_TRANSLATION = make_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)
# `words` covers all windows of one length that selected the fingerprint, from word index `start`.
_FINGERPRINT_SCHEMA = """
    n_words bigint,
    fingerprints array<struct<hash: bigint, length: int, start: bigint, words: array<binary>>>
"""
_SLOTS_PER_FINGERPRINT = 256


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    window_words: int = 10,
    gram_words: int = 5,
) -> DataFrame:
    """Find the spans in each document that match a window of a benchmark item.

    Text is split into words on ASCII punctuation, space and control characters, with A-Z
    lowercased. A window is ``window_words`` consecutive words of an item, or the whole item if it
    is shorter. ``gram_words`` affects performance only. Returns ``key``, ``text_key``, ``n_words``,
    ``spans`` (maximal ranges of matched words, zero-based and end-exclusive), ``n_hit`` (their
    total length) and ``item_ids`` (sorted).

    Null or empty text has no words in either input. Items with a null ID still match but are
    omitted from ``item_ids``, which is deduplicated. Each row of ``docs`` produces one output row
    regardless of its key. An empty benchmark produces no matches.
    """
    items = benchmark.select(
        column(item_key).alias("item_id"), column(item_text).alias("text")
    )
    texts = docs.select(column(key).alias("key"), column(text).alias("text"))
    with scratch_tables(docs.sparkSession, "winnowing") as save:
        items = _winnow(items, range(1, window_words + 1), gram_words, as_items=True)
        item_fingerprints = save(items.select("item_id", F.inline("fingerprints")))
        hashes = save(item_fingerprints.select("hash").distinct())
        lengths = [
            length
            for (length,) in item_fingerprints.select("length").distinct().collect()
        ]
        # A bounded-size Bloom filter drops most corpus fingerprints before they are written.
        bloom_filter = BitSlicedBloomFilter.build(
            hashes.withColumn("set_no", F.lit(0)),
            1,
            _SLOTS_PER_FINGERPRINT * hashes.count(),
        )
        winnowed = _winnow(
            texts,
            lengths,
            gram_words,
            lambda doc_hashes: bloom_filter.masks(doc_hashes)[:, 0] > 0,
        )
        winnowed = materialize(
            winnowed.select("*", text_key("text")).drop("text"), "fingerprints"
        )

        candidates = save(
            winnowed.filter(F.size("fingerprints") > 0)
            .dropDuplicates(["text_key"])
            .select("text_key", F.inline("fingerprints"))
        )
        item_windows = save(
            _explode_windows(item_fingerprints).select("item_id", "window").distinct()
        )
        candidate_windows = _explode_windows(
            save(lookup_join(candidates, hashes, ["hash"], "left_semi"))
        )
        windows = save(item_windows.select("window").distinct())
        matches = save(lookup_join(candidate_windows, windows, ["window"], "left_semi"))
        item_ids = (
            lookup_join(
                matches.select("text_key", "window").distinct(),
                item_windows,
                ["window"],
                "inner",
            )
            .groupBy("text_key")
            .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
        )
        contaminated = materialize(
            merge_spans(matches, "text_key").join(item_ids, "text_key"), "leaks"
        )

    spans = F.coalesce("spans", F.array())
    return lookup_join(winnowed, contaminated, ["text_key"]).select(
        F.col("key").alias(key),
        "text_key",
        "n_words",
        spans.alias("spans"),
        total_span_length(spans).alias("n_hit"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, report: DataFrame, *, text: str = "text"
) -> DataFrame:
    """Drop the rows of ``docs`` whose text has a match in a :func:`find_contamination` report."""
    contaminated = (
        report.filter("n_hit > 0")
        .groupBy("text_key")
        .agg(F.count("*").alias("n_copies"))
    )
    keyed = KeyedDocuments(docs, text)
    return keyed.restore(
        keyed.join_few(materialize(contaminated, "leaked")).filter("n_copies IS NULL")
    )


def _winnow(
    df: DataFrame,
    lengths: Sequence[int],
    gram_words: int,
    hash_filter: Callable[[np.ndarray], np.ndarray] | None = None,
    *,
    as_items: bool = False,
) -> DataFrame:
    """Add winnowing fingerprints for each window length in ``lengths``.

    With ``as_items``, each text uses only one length: its word count, capped at ``max(lengths)``.
    """

    def compute_fingerprints(
        texts: list[bytes],
    ) -> tuple[np.ndarray, list[list[tuple]]]:
        buffer = TextBuffer.join(texts, _ALPHANUMERIC_TRANSLATION)
        words = TokenizedTexts.of(buffer)
        fingerprints = [[] for _ in texts]
        text_ids = offsets_to_segment_ids(words.offsets)
        n_words = np.diff(words.offsets)
        for length in lengths:
            k = min(gram_words, length)
            gram_hashes = hash_ngrams(words.hashes, k)
            min_indices = sliding_argmin(gram_hashes, length - k + 1)
            is_valid_window = text_ids[: len(min_indices)] == text_ids[length - 1 :]
            if as_items:
                is_valid_window &= (
                    np.minimum(n_words, max(lengths))[text_ids[: len(min_indices)]]
                    == length
                )
            starts = np.flatnonzero(is_valid_window)
            run_offsets = find_run_offsets(min_indices[starts])
            first_words = starts[run_offsets[:-1]]
            last_words = starts[run_offsets[1:] - 1] + (length - 1)
            # Minimum hashes skew low; rehash with the length to fill the Bloom filter uniformly.
            hashes = hash_ngrams(
                gram_hashes[min_indices[first_words]] + np.uint64(length), 1
            )
            for run in (
                np.flatnonzero(hash_filter(hashes))
                if hash_filter
                else range(len(hashes))
            ):
                first_word = first_words[run]
                text_id = text_ids[first_words[run]]
                passage = buffer.data[
                    words.starts[first_word] : words.ends[last_words[run]]
                ].tobytes()
                hash_value = hashes[run].view(np.int64)
                start = first_word - words.offsets[text_id]
                fingerprints[text_id].append(
                    (hash_value, length, start, passage.split())
                )
        return n_words, fingerprints

    return with_text_columns(
        df, "text", _FINGERPRINT_SCHEMA, lambda: compute_fingerprints
    )


def _explode_windows(fingerprints: DataFrame) -> DataFrame:
    """Explode fingerprints into one row per window: ``window`` (its words), ``start`` and ``end``."""
    length, offset = F.col("length"), F.col("skip")
    offsets = F.sequence(F.lit(0), F.size("words") - length)
    start = F.col("start") + offset
    exploded = fingerprints.withColumn("skip", F.explode(offsets))
    window_columns = {
        "window": F.slice("words", offset + 1, length),
        "start": start,
        "end": start + length,
    }
    return exploded.withColumns(window_columns).drop("hash", "length", "words", "skip")
