"""Filter out records with a unique hash while shuffling only a few bytes per record.

Most shingles and suffixes in a corpus are unique. Shuffling them as rows would cost several times
the corpus size, so they are shuffled in compressed blocks and only duplicates are expanded to rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quayside.llm.arrays import lengths_to_offsets, find_run_offsets
from quayside.settings import SHUFFLE_PARTITIONS, Setting

# Extracts a batch's records as int64 matrices: one row per field, starting with a well-mixed hash.
RecordExtractor = Callable[[pa.RecordBatch], Iterable[np.ndarray]]

# Approximate number of 64-bit values a task holds in memory, on either side of a shuffle.
TASK_VALUES = Setting("spark.quayside.taskValues", 1 << 22)
# Maximum number of blocks a task splits its records into. Many more would be too small to compress.
_FAN_OUT = 4096
# Flush blocks in batches of about this size so that a task never buffers its entire output.
_BATCH_BYTES = 1 << 20
_PACKED_SCHEMA = pa.schema(
    {"bucket": pa.int32(), "size": pa.int32(), "packed": pa.binary()}
)
# Record status. _SETTLED marks a known duplicate whose hash is forwarded by another record.
_UNKNOWN, _REPEATED, _SETTLED = range(3)


def find_duplicate_records(
    df: DataFrame, extract: RecordExtractor, fields: Sequence[str], n_records: int
) -> DataFrame:
    """Return all records from ``extract`` whose hash occurs more than once.

    ``n_records`` is the estimated number of extracted records. Hashes are partitioned into buckets
    that each fit in one task. If there are too many buckets for one shuffle, records are routed to
    a task in the correct bucket range first, and from there to their final bucket.
    """
    task_values = TASK_VALUES.get(df.sparkSession)
    n_buckets = n_records * len(fields) // task_values + 1
    n_buckets = max(n_buckets, min(SHUFFLE_PARTITIONS.get(df.sparkSession), _FAN_OUT))
    strides = [1]
    while strides[0] * _FAN_OUT < n_buckets:
        strides.insert(0, strides[0] * _FAN_OUT)

    def extract_and_route(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (chunk for batch in batches for chunk in extract(batch))
        for first in chunks:
            yield from _route_to_buckets(
                *_gathered(first, chunks, task_values), n_buckets, strides[0]
            )

    def reroute(
        stride: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        if unpacked := _unpack_records(batches, len(fields)):
            yield from _route_to_buckets(*unpacked, n_buckets, stride)

    def keep_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if unpacked := _unpack_records(batches, len(fields)):
            records, status = unpacked
            order = records[0].argsort()
            status[order[_duplicate_masks(records[0][order])[1]]] = _REPEATED
            duplicates = pa.table(
                list(records.compress(status != _UNKNOWN, axis=1)), fields
            )
            yield from duplicates.to_batches(1 << 16)

    for stage in [
        extract_and_route,
        *(partial(reroute, stride) for stride in strides[1:]),
    ]:
        blocks = df.mapInArrow(stage, "bucket int, size int, packed binary")
        df = blocks.repartitionById(n_buckets, "bucket")
    return df.mapInArrow(
        keep_duplicates, ", ".join(f"{name} bigint" for name in fields)
    )


def _route_to_buckets(
    records: np.ndarray, status: np.ndarray, n_buckets: int, stride: int
) -> Iterator[pa.RecordBatch]:
    """Route one record per hash to the range of ``stride`` buckets containing its final bucket.

    The remaining records are distributed evenly so that frequent hashes do not cause skew.
    """
    # A stable sort and a data-derived salt keep the output deterministic across task retries.
    first_indices = _mark_duplicates(records[0], status)
    salt = int(records.sum())
    range_ids = (
        (records[0][first_indices].view(np.uint64) >> 32) * n_buckets >> 32
    ) // stride
    offsets = find_run_offsets(range_ids)
    range_starts = range_ids[offsets[:-1]].view(np.int64) * stride
    buckets = range_starts + salt % np.minimum(stride, n_buckets - range_starts)
    yield from _pack_records(
        records, status, zip(buckets.tolist(), np.split(first_indices, offsets[1:-1]))
    )

    splits = np.array_split(
        np.flatnonzero(status == _SETTLED), min(n_buckets, _FAN_OUT)
    )
    assignments = (
        ((salt + i) % n_buckets, split) for i, split in enumerate(splits) if split.size
    )
    yield from _pack_records(records, status, assignments)


def _gathered(
    first: np.ndarray, remaining: Iterator[np.ndarray], task_values: int
) -> tuple[np.ndarray, np.ndarray]:
    """Buffer chunks until ``task_values`` is reached. Return the records and initial status."""
    chunks, n_values = [first], first.size
    while n_values < task_values and (chunk := next(remaining, None)) is not None:
        chunks.append(chunk)
        n_values += chunk.size
    records = np.hstack(chunks)
    return records, np.full(records.shape[1], _UNKNOWN, np.uint8)


def _mark_duplicates(hashes: np.ndarray, status: np.ndarray) -> np.ndarray:
    """Mark duplicates in ``status`` and return the first index of each hash, in hash order.

    The first record of a duplicate hash becomes ``_REPEATED`` and the rest become ``_SETTLED``.
    Records that are already ``_SETTLED`` are skipped.
    """
    active = hashes.view(np.uint64).argsort(kind="stable")
    active = active[status[active] != _SETTLED]
    equals_prev, is_duplicate = _duplicate_masks(hashes[active])
    status[active[is_duplicate]] = _REPEATED
    status[active[equals_prev]] = _SETTLED
    return active[~equals_prev]


def _duplicate_masks(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks over sorted hashes: equals the previous one, and equals either neighbour."""
    equals_prev = np.zeros(len(hashes) + 1, bool)
    equals_prev[1:-1] = hashes[1:] == hashes[:-1]
    return equals_prev[:-1], equals_prev[:-1] | equals_prev[1:]


def _pack_records(
    records: np.ndarray,
    status: np.ndarray,
    assignments: Iterable[tuple[int, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    """Pack each bucket's records into one row, split into byte planes for better compression."""
    blocks, n_bytes = [], 0
    for bucket, indices in assignments:
        planes = (
            records.take(indices, axis=1)[:, :, None].view(np.uint8).transpose(0, 2, 1)
        )
        packed = pa.compress(
            planes.tobytes() + status[indices].tobytes(), "zstd", asbytes=True
        )
        blocks.append({"bucket": bucket, "size": len(indices), "packed": packed})
        n_bytes += len(packed)
        if n_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(blocks, _PACKED_SCHEMA)
            blocks, n_bytes = [], 0
    if blocks:
        yield pa.RecordBatch.from_pylist(blocks, _PACKED_SCHEMA)


def _unpack_records(
    batches: Iterator[pa.RecordBatch], n_fields: int
) -> list[np.ndarray]:
    """Decompress all blocks into ``[records, status]``, or an empty list if there are none."""
    blocks = [pair for b in batches for pair in zip(b["size"].to_pylist(), b["packed"])]
    if not blocks:
        return []
    offsets = lengths_to_offsets([size for size, _ in blocks]).tolist()
    fields = np.empty((n_fields, offsets[-1], 8), np.uint8)
    status = np.empty(offsets[-1], np.uint8)
    for start, (size, packed) in zip(offsets, blocks):
        decompressed = pa.decompress(
            packed.as_buffer(), (8 * n_fields + 1) * size, "zstd"
        )
        planes = np.frombuffer(decompressed, np.uint8).reshape(-1, size)
        fields[:, start : start + size] = (
            planes[:-1].reshape(n_fields, 8, size).transpose(0, 2, 1)
        )
        status[start : start + size] = planes[-1]
    return [fields.view(np.int64)[:, :, 0], status]
