"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "12 34",
    "Ünï cödé 漢字 🙂",
    "\x00",
    "same",
    "same",
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "text_key text_no n_copies size spans key id range position start end hash label draw "
    "input_0 __salt __key_0 __hash a.b doc"
).split()


def generate_text(seed: int, n_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 11))) for _ in range(n_words)
    )


def create_documents_df(
    spark: SparkSession, texts: list, ids: list | None = None
) -> DataFrame:
    doc_ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    table = pa.table({"doc_id": doc_ids, "text": pa.array(texts, pa.string())})
    return spark.createDataFrame(table).coalesce(3)


def with_conflicting_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Add columns that an operator must not read or confuse with its internal columns."""
    return df.withColumns(
        {
            name: F.create_map(F.lit(1), F.lit(2))
            for name in [*CONFLICTING_COLUMNS, *extra_cols]
        }
    )


def collect_column_by_doc_id(df: DataFrame, column: str) -> list:
    return [row[column] for row in sorted(df.collect(), key=lambda row: row.doc_id)]


def find_contiguous_ranges(positions: set[int]) -> list[tuple[int, int]]:
    starts = sorted(p for p in positions if p - 1 not in positions)
    return list(zip(starts, sorted(p + 1 for p in positions if p + 1 not in positions)))
