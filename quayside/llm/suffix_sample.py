"""Sample the suffixes to rank, and compare the context around suffixes of equal rank.

A window is a substring of the minimum duplicate length. Each window selects one suffix near its
start based only on its content (a minimizer; Roberts et al., 2004). Identical windows select
suffixes with the same prefix at the same offset. Adjacent windows usually select the same suffix.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from quayside.llm.arrays import (
    BYTE_MASKS,
    sliding_uint64_view,
    hash_spans,
    mix64,
    offsets_to_segment_ids,
    find_run_offsets,
    sliding_argmin,
)
from quayside.llm.texts import SLICE_BYTES, TextBuffer, iter_text_slices

_CHUNK_BYTES = SLICE_BYTES // 8


@dataclass(frozen=True)
class SuffixSample:
    """Minimizer sampling for suffixes ranked by prefixes that grow from ``seed`` to ``core`` bytes.

    A window consists of ``shift`` bytes of left context, its suffix's core, and ``flank - shift``
    bytes of right context.
    """

    window: int
    seed: int
    core: int

    FIELDS = ("seed_hash", "text_no", "position", "before", "n_windows", "is_echo")

    @classmethod
    def for_window(cls, window: int, seed: int) -> SuffixSample:
        """Derive the core length by doubling ``seed`` while the result fits in half the window."""
        core = seed = max(min(seed, window // 2), 1)
        while 4 * core <= window:
            core *= 2
        return cls(window, seed, core)

    @property
    def flank(self) -> int:
        return self.window - self.core

    def records(self, batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        """Yield the ``FIELDS`` of the suffixes sampled from a batch of ``text_no`` and ``text``.

        Each suffix is selected by ``n_windows`` consecutive windows, the first of which starts
        ``before`` bytes earlier. ``is_echo`` flags a suffix in a periodic region, whose windows
        equal those of the previous two sampled suffixes.
        """
        for rows, values in iter_text_slices(batch["text"]):
            texts = TextBuffer.join(values)
            text_ids = batch["text_no"][rows].to_numpy()
            is_window_start = np.zeros(len(texts.data), bool)
            for start, end in zip(
                texts.starts.tolist(), texts.ends.tolist(), strict=True
            ):
                is_window_start[start : max(end - self.window + 1, start)] = True
            for base in range(0, len(texts.data), _CHUNK_BYTES):
                starts = np.flatnonzero(is_window_start[base : base + _CHUNK_BYTES])
                data = texts.data[base : base + _CHUNK_BYTES + self.window + 7]
                hashes, sampled, *other_fields = self._pick(data, starts)
                text_indices = offsets_to_segment_ids(texts.offsets(sampled + base))
                positions = sampled + base - texts.starts[text_indices]
                yield np.stack(
                    [hashes, text_ids[text_indices], positions, *other_fields]
                )

    def _pick(self, data: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
        prefix_hashes = mix64(sliding_uint64_view(data) & BYTE_MASKS[min(self.core, 8)])
        minimizers = sliding_argmin(prefix_hashes, self.flank + 1)[starts]
        runs = find_run_offsets(minimizers)
        sampled = minimizers[runs[:-1]]
        run_starts = starts[runs[:-1]]
        n_windows = np.diff(runs)
        hashes = hash_spans(data, sampled, sampled + self.seed).view(np.int64)

        signatures = np.stack([hashes, sampled - run_starts, n_windows])
        candidates = (
            np.flatnonzero((signatures[:, 1:] == signatures[:, :-1]).all(axis=0)) + 1
        )
        lengths = n_windows[candidates] + (self.window - 1)
        equals_prev = np.zeros(len(sampled) + 1, bool)
        lcp = _common_prefix_lengths(
            data, run_starts[candidates - 1], run_starts[candidates], lengths
        )
        equals_prev[candidates + 1] = lcp == lengths
        return [
            hashes,
            sampled,
            sampled - run_starts,
            n_windows,
            equals_prev[1:] & equals_prev[:-1],
        ]

    def window_ranks(
        self, tied: pa.RecordBatch
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each shift, the rows that have a window at that shift, and those windows' ranks.

        Suffixes with the same ``rank`` have identical cores, surrounded by ``left`` and ``right``.
        This is the final doubling step: a window's rank combines the ranks of its two ends, so
        identical windows get the same rank.
        """
        left = _PrefixRanks(tied["rank"], pc.binary_reverse(tied["left"]))
        right = _PrefixRanks(tied["rank"], tied["right"])
        for shift in range(self.flank + 1):
            n_right = self.flank - shift
            rows = np.flatnonzero((left.lengths >= shift) & (right.lengths >= n_right))
            yield shift, rows, left.ranks(rows, shift) * (len(tied) + 1) + right.ranks(
                rows, n_right
            )


class _PrefixRanks:
    """Ranks string prefixes within each group using a longest common prefix (LCP) array."""

    def __init__(self, group_ids: pa.Array, strings: pa.Array) -> None:
        table = pa.table([group_ids, strings], ["tie", "string"])
        sort_keys = [(name, "ascending") for name in table.column_names]
        order = pc.sort_indices(table, sort_keys).to_numpy()
        buffer = TextBuffer.join(strings.to_pylist())
        prev = order[:-1]
        curr = order[1:]
        self.lengths = buffer.ends - buffer.starts
        max_lcp = np.minimum(self.lengths[prev], self.lengths[curr])
        lcp = _common_prefix_lengths(
            buffer.data, buffer.starts[prev], buffer.starts[curr], max_lcp
        )
        is_same_group = group_ids.to_numpy()[prev] == group_ids.to_numpy()[curr]
        self._shared = np.append(-1, np.where(is_same_group, lcp, -1))
        self._places = order.argsort()

    def ranks(self, rows: np.ndarray, n_bytes: int) -> np.ndarray:
        return np.cumsum(self._shared < n_bytes)[self._places[rows]]


def _common_prefix_lengths(
    data: np.ndarray,
    starts_a: np.ndarray,
    starts_b: np.ndarray,
    max_lengths: np.ndarray,
) -> np.ndarray:
    """Return the common prefix length at each pair of offsets, capped at ``max_lengths``."""
    if not len(max_lengths):
        return max_lengths
    width = max_lengths.max() + 1
    strings = sliding_window_view(np.pad(data, (0, width)), width)
    mismatches = strings[starts_a] != strings[starts_b]
    mismatches[:, -1] = True
    return np.minimum(mismatches.argmax(axis=1), max_lengths)
