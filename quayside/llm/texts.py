"""Process whole texts with NumPy in batches of about one megabyte."""

from __future__ import annotations

import string
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from quayside.functions.quoting import column
from quayside.llm.arrays import lengths_to_offsets, find_run_offsets

SPACE = ord(" ")
SLICE_BYTES = 1 << 20
# Per-row overhead added to the text size, which bounds the row count in slices of very short texts.
_ROW_BYTES = 256

TextBatchFn = Callable[[list[bytes]], Sequence[object]]


@dataclass(frozen=True)
class TextBuffer:
    """Texts concatenated into one byte array, with a space before each and eight after the last."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def join(cls, texts: Sequence[bytes], table: bytes | None = None) -> TextBuffer:
        """Concatenate ``texts`` and apply the optional byte translation ``table``."""
        data = b" ".join([b"", *texts, b" " * 7]).translate(table)
        offsets = lengths_to_offsets(
            np.fromiter(map(len, texts), np.int64, len(texts)) + 1
        )
        return cls(np.frombuffer(data, np.uint8), offsets[:-1] + 1, offsets[1:])

    def offsets(self, positions: np.ndarray) -> np.ndarray:
        """Return each text's start offset into ascending ``positions``, plus the end offset."""
        return np.append(np.searchsorted(positions, self.starts), len(positions))


def make_translation_table(separators: bytes) -> bytes:
    """Build a :meth:`TextBuffer.join` table that maps A-Z to a-z and ``separators`` to spaces."""
    upper = string.ascii_uppercase.encode()
    lower = string.ascii_lowercase.encode()
    return bytes.maketrans(separators + upper, b" " * len(separators) + lower)


def encode_utf8(text: str) -> Column:
    """Cast the ``text`` column to binary, replacing null with empty bytes."""
    return F.coalesce(column(text).cast("binary"), F.lit(b""))


def iter_text_slices(texts: pa.Array) -> Iterator[tuple[slice, list[bytes]]]:
    """Yield slices of about ``SLICE_BYTES`` and their texts, never splitting a text."""
    byte_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy() + _ROW_BYTES)[
        :-1
    ]
    for start, end in pairwise(find_run_offsets(byte_offsets // SLICE_BYTES).tolist()):
        yield slice(start, end), texts[start:end].to_pylist()


def with_text_columns(
    docs: DataFrame, text: str, schema: str, make_batch_fn: Callable[[], TextBatchFn]
) -> DataFrame:
    """Add the columns of ``schema``, computed from each whole text without a shuffle.

    Each task calls ``make_batch_fn`` once. The returned function takes a batch of texts and
    returns the values of each output column. Only the text column leaves the JVM.
    """
    result_type = StructType.fromDDL(schema)
    arrow_fields = list(to_arrow_type(result_type))

    def process_batches(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = make_batch_fn()
        for array in arrays:
            for _, texts in iter_text_slices(array):
                columns = zip(batch_fn(texts), arrow_fields, strict=True)
                values = [pa.array(values, field.type) for values, field in columns]
                yield pa.StructArray.from_arrays(values, fields=arrow_fields)

    # Mark the UDF nondeterministic so Spark does not evaluate it again for a filter on its result.
    text_udf = F.arrow_udf(process_batches, result_type).asNondeterministic()
    result_column = f"result_{uuid.uuid4().hex}"
    annotated = docs.withColumn(result_column, text_udf(encode_utf8(text)))
    return annotated.withColumns(
        {name: F.col(result_column)[name] for name in result_type.names}
    ).drop(result_column)
