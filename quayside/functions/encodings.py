"""Decode text from source file encodings using Spark's built-in functions."""

from __future__ import annotations

import codecs
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Python codec name to Java charset name, for encodings where every character takes multiple bytes.
_WIDE_CHARSETS = {
    "utf-16": "UTF-16",
    "utf-16-le": "UTF-16LE",
    "utf-16-be": "UTF-16BE",
    "utf-32": "UTF-32",
}
_UTF8 = ("utf-8", "utf-8-sig")
_ALL_BYTES = bytes(range(256))


@dataclass(frozen=True)
class Encoding:
    """A supported encoding: UTF-8, UTF-16, UTF-32, or any single-byte superset of ASCII."""

    name: str

    def __post_init__(self) -> None:
        try:
            object.__setattr__(self, "name", codecs.lookup(self.name).name)
            is_supported = (
                self.name in (*_UTF8, *_WIDE_CHARSETS) or self._extends_ascii()
            )
        except (LookupError, UnicodeError):
            is_supported = False
        if not is_supported:
            raise ValueError(f"the encoding {self.name!r} is unknown or not supported")

    @property
    def has_plain_lines(self) -> bool:
        """Whether a file can be split into lines on the LF byte before decoding."""
        return self.name not in _WIDE_CHARSETS

    def decode(self, content: Column) -> Column:
        if self.name in _UTF8:
            return content.cast("string")
        if self.name in _WIDE_CHARSETS:
            return F.decode(content.cast("binary"), _WIDE_CHARSETS[self.name])
        # Spark's line reader strips a UTF-8 BOM in any encoding; do the same for whole-file reads.
        bom = codecs.BOM_UTF8.decode("latin-1")
        latin1 = F.regexp_replace(
            F.decode(content.cast("binary"), "ISO-8859-1"), rf"\A{bom}", ""
        )
        from_chars, to_chars = (
            _ALL_BYTES[128:].decode(name, "replace") for name in ("latin-1", self.name)
        )
        return (
            latin1
            if from_chars == to_chars
            else F.translate(latin1, from_chars, to_chars)
        )

    def _extends_ascii(self) -> bool:
        is_ascii = (
            _ALL_BYTES[:128].decode(self.name, "replace") == _ALL_BYTES[:128].decode()
        )
        decoder = codecs.getincrementaldecoder(self.name)("replace")
        return is_ascii and all(
            len(decoder.decode(bytes([byte]))) == 1 for byte in _ALL_BYTES
        )
