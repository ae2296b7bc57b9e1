"""Column name normalization, for both Python strings and Spark string columns."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prefix that distinguishes ingestion metadata columns from data columns.
METADATA_PREFIX = "_"

# Characters removed from column names.
DELETED_CHARACTERS = "<>*#,.%&;:\\+?/"
# Characters replaced with an underscore.
WORD_SEPARATORS = " -"
# All Unicode whitespace; the ideographic space, U+3000, has the highest code point.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

_UNDERSCORES = "_" * len(WORD_SEPARATORS)
_DELETE_TRANSLATION = str.maketrans("", "", DELETED_CHARACTERS)
_SEPARATOR_TRANSLATION = str.maketrans(WORD_SEPARATORS, _UNDERSCORES)


def clean_name(name: str) -> str:
    """Normalize a column name.

    ``'Price/Unit %'`` becomes ``'PriceUnit'`` and ``'ship-date'`` becomes ``'ship_date'``.
    """
    return (
        name.translate(_DELETE_TRANSLATION)
        .strip(WHITE_SPACE)
        .translate(_SEPARATOR_TRANSLATION)
    )


def clean_name_expr(names: Column) -> Column:
    """Apply the :func:`clean_name` rules to a string column."""
    stripped = F.btrim(F.translate(names, DELETED_CHARACTERS, ""), F.lit(WHITE_SPACE))
    return F.translate(stripped, WORD_SEPARATORS, _UNDERSCORES)


def clean_names(names: Sequence[str]) -> list[str]:
    """Normalize a table's column names, raising ``ValueError`` if any become empty or collide.

    The collision check is case-insensitive, matching Spark's name resolution.
    """
    cleaned = [clean_name(name) for name in names]
    counts = Counter(name.lower() for name in cleaned)
    invalid = [
        raw for raw, name in zip(names, cleaned) if not name or counts[name.lower()] > 1
    ]
    if invalid:
        raise ValueError(f"column names are empty or collide once cleaned: {invalid}")
    return cleaned


def make_names_unique(names: Sequence[str]) -> list[str]:
    """Rename the columns that :func:`clean_names` would reject, leaving the rest unchanged.

    Names that are empty after cleaning become ``column``, and duplicates get a numeric suffix.
    """
    seen: set[str] = set()
    unique_names = []
    for name in names:
        base_name = name if clean_name(name) else "column"
        candidate, suffix = base_name, 1
        while clean_name(candidate).lower() in seen:
            suffix += 1
            candidate = f"{base_name}_{suffix}"
        seen.add(clean_name(candidate).lower())
        unique_names.append(candidate)
    return unique_names
