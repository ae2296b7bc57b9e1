"""T-occurrence search within a block of texts using DivideSkip (Li, Lu and Lu, 2008).

Shingles that occur in exactly the same texts share one posting list, weighted by the shingle count.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator
from fractions import Fraction
from heapq import heapify, heappop, heappush

import numpy as np

from quayside.llm.arrays import offsets_to_segment_ids, find_run_offsets

# Cost of probing a list relative to merging it, as measured in the paper.
_PROBE_COST = 0.0085


class InvertedIndex:
    """Posting lists for one block. Text ``i`` is in ``list_ids[offsets[i]:offsets[i + 1]]``."""

    def __init__(
        self, list_ids: np.ndarray, weights: np.ndarray, offsets: np.ndarray
    ) -> None:
        self._n_texts = len(offsets) - 1
        self._weights = weights
        self._offsets = offsets
        self._list_nos = np.unique(list_ids, return_inverse=True)[1]
        # Concatenate all lists, encoding each posting as list index * n_texts + text index.
        self._postings = np.sort(
            self._list_nos * self._n_texts + offsets_to_segment_ids(offsets)
        )
        self._bounds = find_run_offsets(self._postings // self._n_texts)
        # Upper bound on each text's overlap with any other text.
        self.n_shared = np.add.reduceat(weights, offsets[:-1])

    def search(
        self, query: int, min_overlap: int, is_candidate: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield (text index, overlap) for candidates that reach ``min_overlap`` with ``query``.

        The longest lists, whose total weight is below ``min_overlap``, are excluded from the merge.
        They are probed by binary search only for texts with enough overlap in the short lists.
        """
        entries = slice(self._offsets[query], self._offsets[query + 1])
        lengths = (
            self._bounds[self._list_nos[entries] + 1]
            - self._bounds[self._list_nos[entries]]
        )
        longest_first = np.argsort(-lengths)
        list_nos = self._list_nos[entries][longest_first]
        weights = self._weights[entries][longest_first]
        max_long_weight = min(
            min_overlap - 1, min_overlap / (_PROBE_COST * math.log2(lengths.max()) + 1)
        )
        n_long = np.searchsorted(weights.cumsum(), max_long_weight, side="right")

        short_lists = [
            self._members(list_no, is_candidate)
            for list_no in list_nos[n_long:].tolist()
        ]
        min_short_overlap = min_overlap - int(weights[:n_long].sum())
        for text_idx, overlap in merge_skip(
            short_lists, weights[n_long:].tolist(), min_short_overlap
        ):
            probes = list_nos[:n_long] * self._n_texts + text_idx
            postings = self._postings.take(
                np.searchsorted(self._postings, probes), mode="clip"
            )
            overlap += int(weights[:n_long][postings == probes].sum())
            if overlap >= min_overlap:
                yield text_idx, overlap

    def _members(self, list_no: int, is_candidate: np.ndarray) -> list[int]:
        text_indices = self._postings[self._bounds[list_no] : self._bounds[list_no + 1]]
        text_indices = text_indices - list_no * self._n_texts
        return text_indices[is_candidate[text_indices]].tolist()


def merge_skip(
    lists: list[list[int]], weights: list[int], min_weight: int
) -> Iterator[tuple[int, int]]:
    """Heap-merge sorted lists, yielding (value, total weight) where it reaches ``min_weight``."""
    heap = [(values[0], list_no, 0) for list_no, values in enumerate(lists) if values]
    heapify(heap)
    while heap:
        popped, weight, min_value = [], 0, heap[0][0]
        while heap and (weight < min_weight or heap[0][0] == min_value):
            popped.append(heappop(heap))
            weight += weights[popped[-1][1]]
        if weight < min_weight:
            return
        # No value below the last one popped can reach min_weight, so skip ahead to it.
        target = popped[-1][0]
        if target == min_value:
            yield min_value, weight
            target += 1
        for _, list_no, pos in popped:
            pos = bisect_left(lists[list_no], target, pos)
            if pos < len(lists[list_no]):
                heappush(heap, (lists[list_no][pos], list_no, pos))


def merge_groups(
    index: InvertedIndex,
    sizes: np.ndarray,
    groups: np.ndarray,
    is_query: np.ndarray,
    similarity: Fraction,
) -> np.ndarray:
    """Merge each query's group with the groups of its matches, keeping the smallest label.

    Texts already in the query's group are skipped, so a block of near duplicates costs one search
    rather than one per pair.
    """
    groups = groups.copy()
    is_pending = np.ones(len(sizes), bool)
    for query in np.flatnonzero(is_query).tolist():
        is_pending[query] = False
        is_candidate = is_pending & (groups != groups[query])
        if matches := _find_matches(index, sizes, query, is_candidate, similarity):
            matched_groups = groups[[query, *(text_idx for text_idx, _ in matches)]]
            groups[np.isin(groups, matched_groups)] = matched_groups.min()
    return groups


def find_similar_pairs(
    index: InvertedIndex,
    sizes: np.ndarray,
    is_query: np.ndarray,
    is_candidate: np.ndarray,
    similarity: Fraction,
) -> Iterator[tuple[int, int, int]]:
    """Yield (query, candidate, shared shingle count) once for each similar pair."""
    is_pending = is_candidate.copy()
    for query in np.flatnonzero(is_query).tolist():
        is_pending[query] = False
        for text_idx, overlap in _find_matches(
            index, sizes, query, is_pending, similarity
        ):
            yield query, text_idx, overlap


def _find_matches(
    index: InvertedIndex,
    sizes: np.ndarray,
    query: int,
    is_candidate: np.ndarray,
    similarity: Fraction,
) -> list[tuple[int, int]]:
    """Return (text index, overlap) for candidates that meet the minimum overlap for their size."""
    numerator = similarity.numerator
    denominator = similarity.denominator
    min_overlaps = -(-numerator * (sizes + sizes[query]) // (numerator + denominator))
    is_candidate = is_candidate & (
        np.minimum(index.n_shared, index.n_shared[query]) >= min_overlaps
    )
    if not is_candidate.any():
        return []
    matches = index.search(query, int(min_overlaps[is_candidate].min()), is_candidate)
    return [
        (text_idx, overlap)
        for text_idx, overlap in matches
        if overlap >= min_overlaps[text_idx]
    ]
