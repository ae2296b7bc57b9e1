"""Turn raw documents into token IDs: filter by language, deduplicate, decontaminate, mask, encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the corpus
tables. Every stage except the last preserves the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.bpe import Vocabulary, encode_texts
from quayside.llm.decontamination import drop_contaminated, find_contamination
from quayside.llm.jaccard_join import drop_near_duplicates, group_near_duplicates
from quayside.llm.language_id import (
    has_letter,
    identify_languages,
    train_language_model,
)
from quayside.llm.queries import VOCABULARY_FILE, read_table, token_digest_columns
from quayside.llm.secret_scan import mask_secrets
from quayside.operators.sizes import repartition_small_scan
from quayside.storage import materialize

# Minimum fraction of a text's n-grams that a corpus language must contain to count as a match.
MIN_LANGUAGE_SCORE = 0.1


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language found in ``lang``.

    The language is detected from the text, so a document with a null or incorrect ``lang`` can
    still pass. If there are no ``lang`` labels to train on, every text containing a letter is kept.
    """
    docs = repartition_small_scan(docs)
    model = train_language_model(docs)
    if not model.languages:
        return docs.filter(has_letter("text"))
    scored_df = identify_languages(_set_aside(docs), model)
    return scored_df.filter(F.col("lang_score") >= MIN_LANGUAGE_SCORE).select("doc.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest ``doc_id`` from each group of exact or near duplicates.

    Repeated rows are deduplicated too. Texts with no words never match and are all kept.
    """
    return drop_near_duplicates(docs, group_near_duplicates(docs))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share ten consecutive words, or a whole item, with the benchmark."""
    contamination_df = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return drop_contaminated(docs, contamination_df)


def mask_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and recompute ``n_chars`` for the affected documents. No rows are dropped."""
    n_chars = F.when(F.col("n_secrets") > 0, F.length("text")).otherwise(
        F.col("doc.n_chars")
    )
    masked_doc = (
        F.col("doc").withField("text", F.col("text")).withField("n_chars", n_chars)
    )
    return (
        mask_secrets(_set_aside(docs)).select(masked_doc.alias("doc")).select("doc.*")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``token_ids``, token count and digests. Null text has no tokens."""
    texts_df = repartition_small_scan(docs.select("doc_id", "lang", "source", "text"))
    encoded_df = encode_texts(
        texts_df, Vocabulary.load(VOCABULARY_FILE), with_decoded=True
    )
    return encoded_df.select(
        "doc_id", *token_digest_columns(), "lang", "source", "token_ids"
    )


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_credentials),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _set_aside(docs: DataFrame) -> DataFrame:
    """Select ``text`` and pack the row into a ``doc`` struct so operators cannot overwrite it."""
    return docs.select("text", F.struct("*").alias("doc"))
