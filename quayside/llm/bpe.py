"""Byte-level BPE encoding and decoding with tiktoken, using a local merge ranks file."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.quoting import column
from quayside.llm.arrays import lengths_to_offsets
from quayside.llm.texts import TextBatchFn, with_text_columns

# Pre-tokenization pattern for GPT-2 family vocabularies. Each match is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Matches a character that always ends a SPLIT_PATTERN match and that no lookahead crosses: any
# non-whitespace before whitespace, or the last ASCII letter or digit before another ASCII class.
_SAFE_BOUNDARY_PATTERN = r"\S(?=[ \t\r\n])|[A-Za-z](?=[!-@\[-`{-~])|[0-9](?=[!-/:-~])"


@dataclass(frozen=True)
class Vocabulary:
    """BPE token ranks, loaded once on the driver and serialized with the tasks."""

    ranks: dict[bytes, int]

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> Vocabulary:
        """Load a ``.tiktoken`` file from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        path = Path(os.environ["TOKENIZER_DIR"] if folder is None else folder, name)
        lines = (line.split() for line in path.read_bytes().splitlines() if line)
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def encoding(self, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "local", pat_str=pattern, mergeable_ranks=self.ranks, special_tokens={}
        )


def encode_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    text: str = "text",
    with_decoded: bool = False,
    piece_chars: int = 1 << 15,
) -> DataFrame:
    """Add a ``token_ids`` column with the full encoding of each text, without special tokens.

    ``with_decoded`` also adds ``decoded``, the bytes that those IDs decode to, in the same pass.
    Long texts are encoded in chunks of about ``piece_chars`` characters without affecting the IDs.

    Null and empty texts produce no IDs. Invalid UTF-8 bytes are encoded as U+FFFD. All rows are
    preserved, including duplicates, and empty input produces empty output.
    """

    def make_batch_encoder() -> TextBatchFn:
        encoder, fallback_encoder = vocabulary.encoding(), None

        def encode_chunk(chunk: str) -> np.ndarray:
            nonlocal fallback_encoder
            if len(chunk) <= 2 * piece_chars:
                return encoder.encode_to_numpy(chunk, disallowed_special=())
            # No safe boundary was nearby, and tiktoken's regex overflows its stack on very long runs.
            fallback_encoder = fallback_encoder or vocabulary.encoding(r"(?s).+")
            matches = regex.finditer(SPLIT_PATTERN, chunk)
            return np.fromiter(
                (i for m in matches for i in fallback_encoder.encode_ordinary(m[0])),
                "u4",
            )

        def encode_batch(texts: list[bytes]) -> list[object]:
            encoded = [
                [
                    encode_chunk(chunk)
                    for chunk in split_at_safe_boundaries(full_text, piece_chars)
                ]
                for full_text in (value.decode(errors="replace") for value in texts)
            ]
            offsets = lengths_to_offsets([sum(map(len, chunks)) for chunks in encoded])
            ids = np.concatenate([chunk for chunks in encoded for chunk in chunks])
            columns = [
                pa.ListArray.from_arrays(offsets.astype(np.int32), ids.view(np.int32))
            ]
            if with_decoded:
                decode = encoder.decode_bytes
                columns.append(
                    [b"".join(decode(c.tolist()) for c in chunks) for chunks in encoded]
                )
            return columns

        return encode_batch

    schema = (
        "token_ids array<int>, decoded binary"
        if with_decoded
        else "token_ids array<int>"
    )
    return with_text_columns(docs, text, schema, make_batch_encoder)


def decode_tokens(
    df: DataFrame, vocabulary: Vocabulary, *, token_ids: str = "token_ids"
) -> DataFrame:
    """Add a ``decoded`` column with the raw bytes of each ID list, which may end mid-character.

    A null list decodes to null, and null IDs are skipped. An out-of-vocabulary ID raises an error.
    """

    def decode(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        to_bytes = vocabulary.encoding().decode_bytes
        for array in arrays:
            id_lists = (
                ids.values.drop_null().to_numpy() if ids.is_valid else None
                for ids in array
            )
            decoded = [
                None if ids is None else to_bytes(ids.tolist()) for ids in id_lists
            ]
            yield pa.array(decoded, pa.binary())

    return df.withColumn("decoded", F.arrow_udf(decode, "binary")(column(token_ids)))


def split_at_safe_boundaries(text: str, piece_chars: int) -> Iterator[str]:
    """Split ``text`` at the first safe token boundary after every ``piece_chars`` characters."""
    start = 0
    while len(text) - start > piece_chars:
        boundary = regex.search(_SAFE_BOUNDARY_PATTERN, text, pos=start + piece_chars)
        if boundary is None:
            break
        yield text[start : boundary.end()]
        start = boundary.end()
    yield text[start:]
