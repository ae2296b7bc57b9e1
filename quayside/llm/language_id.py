"""Language identification using bit-sliced Bloom filters of each language's n-grams."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.quoting import column
from quayside.llm.ngrams import iter_subword_hashes
from quayside.llm.sliced_bloom import BitSlicedBloomFilter
from quayside.llm.tables import scratch_tables
from quayside.llm.texts import (
    TextBuffer,
    make_translation_table,
    iter_text_slices,
    encode_utf8,
    with_text_columns,
)

UNDETERMINED_LANGUAGE = "und"
MAX_LANGUAGES = 4096

_LETTER_TRANSLATION = make_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalpha())
)
# Row b holds the eight bits of byte b, least significant first.
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


@dataclass(frozen=True)
class LanguageModel:
    """One Bloom filter per language, in descending order of training data size."""

    languages: tuple[str, ...]
    orders: tuple[int, ...]
    filters: BitSlicedBloomFilter
    false_positives: np.ndarray

    def predict(self, texts: list[bytes]) -> tuple[list[str], np.ndarray]:
        """Return each text's predicted language and the fraction of its n-grams that match it."""
        if not self.languages:
            return [UNDETERMINED_LANGUAGE] * len(texts), np.zeros(len(texts))
        hits = np.zeros((len(texts), self.filters.slots.shape[1], 8))
        ngram_totals = np.zeros(len(texts))
        for text_indices, hashes in iter_subword_hashes(
            TextBuffer.join(texts, _LETTER_TRANSLATION), self.orders
        ):
            for byte_idx, masks in enumerate(self.filters.masks(hashes).T):
                mask_counts = np.bincount(
                    text_indices << 8 | masks, minlength=len(texts) << 8
                ).reshape(-1, 256)
                hits[:, byte_idx] += mask_counts @ _BYTE_TO_BITS
            ngram_totals += mask_counts.sum(axis=1)
        hit_rates = (
            hits.reshape(len(texts), -1)[:, : len(self.languages)]
            / ngram_totals.clip(1)[:, None]
        )
        corrected_rates = (hit_rates - self.false_positives) / (
            1 - self.false_positives
        ).clip(1e-9)
        scores = corrected_rates.clip(0, 1)
        return [self.languages[idx] for idx in scores.argmax(axis=1)], scores.max(
            axis=1
        )


def train_language_model(
    docs: DataFrame,
    *,
    text: str = "text",
    language: str = "lang",
    orders: Sequence[int] = (3, 5),
    min_rate: float = 1e-6,
    min_ratio: float = 0.25,
    slots_per_gram: int = 16,
) -> LanguageModel:
    """Build Bloom filters from the n-gram counts of all documents with a text and a language.

    An n-gram is added to a language's filter if its relative frequency there is at least
    ``min_rate``, which bounds the filter size, and at least ``min_ratio`` times its frequency in any
    other language, which excludes quoted foreign text. Duplicate rows are counted each time.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["language"].unique():
                for _, texts in iter_text_slices(
                    batch["text"].filter(pc.equal(batch["language"], lang))
                ):
                    hash_chunks = [
                        h
                        for _, h in iter_subword_hashes(
                            TextBuffer.join(texts, _LETTER_TRANSLATION), orders
                        )
                    ]
                    hashes, counts = np.unique(
                        np.concatenate(hash_chunks), return_counts=True
                    )
                    columns = [
                        pa.repeat(lang, len(hashes)),
                        hashes.view(np.int64),
                        counts,
                    ]
                    yield pa.record_batch(columns, ["language", "hash", "n"])

    labelled = docs.select(column(language).cast("string"), encode_utf8(text)).toDF(
        "language", "text"
    )
    with scratch_tables(docs.sparkSession, "language-grams") as save:
        counts = save(
            labelled.filter("language IS NOT NULL")
            .mapInArrow(count_ngrams, "language string, hash bigint, n bigint")
            .groupBy("language", "hash")
            .agg(F.sum("n").alias("n"))
        )
        totals = counts.groupBy("language").agg(
            F.sum("n").alias("n"), F.count("*").alias("size")
        )
        totals = totals.orderBy(F.desc("n"), "language").take(MAX_LANGUAGES + 1)
        if len(totals) > MAX_LANGUAGES:
            raise ValueError(
                f"{language!r} has more than {MAX_LANGUAGES} different values"
            )
        languages = [row.language for row in totals]
        language_idx = (
            F.array_position(F.lit(languages).cast("array<string>"), F.col("language"))
            - 1
        )
        ngram_totals = F.lit([float(row.n) for row in totals]).cast("array<double>")
        selected_ngrams = (
            counts.withColumn("set_no", language_idx.cast("int"))
            .withColumn("rate", F.col("n") / F.get(ngram_totals, "set_no"))
            .withColumn("top_rate", F.max("rate").over(Window.partitionBy("hash")))
            .filter(
                F.col("rate")
                >= F.greatest(F.lit(min_rate), min_ratio * F.col("top_rate"))
            )
        )
        capacity = min(max((row.size for row in totals), default=0), int(1 / min_rate))
        filters = BitSlicedBloomFilter.build(
            selected_ngrams, len(languages), slots_per_gram * capacity
        )
    return LanguageModel(
        tuple(languages), tuple(orders), filters, filters.false_positive_rates()
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and ``lang_score``, computed over each document's full text.

    The score is the fraction of the text's n-grams found in the language's Bloom filter, corrected
    for false positives. Ties go to the language with the most training data.

    Texts that are null or contain no letters get ``und`` and 0, as do all texts if the model has no
    languages. All rows are preserved, including duplicates. Empty input gives an empty result.
    """
    schema = "lang_pred string, lang_score double"
    scored = with_text_columns(docs, text, schema, lambda: model.predict)
    return scored.withColumns(
        {
            "lang_pred": F.when(has_letter(text), F.col("lang_pred")).otherwise(
                UNDETERMINED_LANGUAGE
            ),
            "lang_score": F.when(has_letter(text), F.col("lang_score")).otherwise(0.0),
        }
    )


def has_letter(text: str) -> Column:
    """Return whether the ``text`` column contains a Unicode letter, or null for a null text."""
    return column(text).rlike(r"\p{L}")
