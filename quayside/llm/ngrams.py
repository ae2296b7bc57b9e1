"""Tokenization and word and subword n-gram hashing for a slice of texts, using flat arrays."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from quayside.llm.arrays import (
    BYTE_MASKS,
    GOLDEN_RATIO_64,
    sliding_uint64_view,
    hash_spans,
    mix64,
    offsets_to_segment_ids,
)
from quayside.llm.texts import SLICE_BYTES, SPACE, TextBuffer


@dataclass(frozen=True)
class TokenizedTexts:
    """Space-delimited tokens as byte spans. Tokens of text ``i`` start at index ``offsets[i]``."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: TextBuffer) -> TokenizedTexts:
        in_word = texts.data != SPACE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts, ends = boundaries[0::2], boundaries[1::2]
        return cls(
            starts, ends, hash_spans(texts.data, starts, ends), texts.offsets(starts)
        )


def hash_ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Return one hash for each sliding window of ``n`` consecutive ``hashes``."""
    ngram_hashes = np.zeros(max(len(hashes) - n + 1, 0), np.uint64)
    for offset in range(n):
        ngram_hashes *= GOLDEN_RATIO_64
        ngram_hashes += hashes[offset : offset + len(ngram_hashes)]
    return mix64(ngram_hashes)


def hash_shingles(tokens: TokenizedTexts, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text indices and hashes of each text's distinct ``n``-word shingles.

    A text with fewer than ``n`` words has one shingle of all its words, or none if it has no words.
    """
    text_indices = offsets_to_segment_ids(tokens.offsets)
    token_indices = np.arange(len(tokens.hashes))
    # Zero-pad each text so a short text's shingle does not include tokens from the next text.
    positions = token_indices + (n - 1) * text_indices
    padded = np.zeros(len(token_indices) + (n - 1) * len(tokens.offsets), np.uint64)
    padded[positions] = tokens.hashes
    is_valid_start = (token_indices + n <= tokens.offsets[text_indices + 1]) | (
        token_indices == tokens.offsets[text_indices]
    )
    text_indices = text_indices[is_valid_start]
    hashes = hash_ngrams(padded, n)[positions[is_valid_start]]
    for start, end in pairwise(
        np.searchsorted(text_indices, np.arange(len(tokens.offsets))).tolist()
    ):
        hashes[start:end].sort()
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = (hashes[1:] != hashes[:-1]) | (text_indices[1:] != text_indices[:-1])
    return text_indices[is_first], hashes[is_first]


def iter_subword_hashes(
    texts: TextBuffer, orders: Sequence[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text indices and hashes of each word's byte n-grams, including boundary spaces.

    Results are yielded in chunks of bounded size regardless of text length. Orders must be 3 to 8.
    """
    if not all(3 <= order <= 8 for order in orders):
        raise ValueError(f"n-gram orders must lie between 3 and 8, not {orders}")
    chunk_size = SLICE_BYTES // 8
    for start in range(0, len(texts.data) - 7, chunk_size):
        chunk = texts.data[start : start + chunk_size + 7]
        windows, in_word = sliding_uint64_view(chunk).copy(), chunk != SPACE
        for order in orders:
            interior_masks = [
                in_word[offset : offset + len(windows)]
                for offset in range(1, order - 1)
            ]
            positions = np.flatnonzero(np.logical_and.reduce(interior_masks))
            text_indices = offsets_to_segment_ids(
                texts.offsets(positions + (start + 1))
            )
            yield text_indices, mix64(windows[positions] & BYTE_MASKS[order])
