"""NumPy and Arrow helpers shared by the executor-side code of several operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
# BYTE_MASKS[n] keeps the first n bytes of a little-endian word, for n from 0 to 8.
BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to uint64 values."""
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view of ``data`` with one little-endian uint64 per sliding eight-byte window."""
    return np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=(1,))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty span. ``data`` must end with seven padding bytes."""
    words = sliding_uint64_view(data)
    lengths = ends - starts
    hashes = mix64(words[starts] & BYTE_MASKS[np.minimum(lengths, 8)])
    hashes += lengths.astype(np.uint64) * GOLDEN_RATIO_64
    if (long_spans := np.flatnonzero(lengths > 8)).size:
        offsets = lengths_to_offsets((lengths[long_spans] - 1) // 8)
        segment_ids = offsets_to_segment_ids(offsets)
        byte_offsets = 8 * (np.arange(len(segment_ids)) - offsets[segment_ids] + 1)
        span_ids = long_spans[segment_ids]
        tail_words = (
            words[starts[span_ids] + byte_offsets]
            & BYTE_MASKS[np.minimum(lengths[span_ids] - byte_offsets, 8)]
        )
        hashes[long_spans] += np.add.reduceat(
            mix64(mix64(tail_words) + byte_offsets.astype(np.uint64)), offsets[:-1]
        )
    return mix64(hashes)


def sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum hash in each sliding window of size ``width``.

    Hashes are compared by their upper 32 bits. Ties resolve to the lowest index.
    """
    if len(hashes) < width:
        return np.empty(0, np.int64)
    minima = (hashes >> 32 << 32) | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width = current_width + step
    return (minima & 0xFFFFFFFF).view(np.int64)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` so that no group spans two batches."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group_start = find_run_offsets(batch[key].to_numpy())[-2]
        if last_group_start > 0:
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)
