"""Corpus-level reports for each operator, exposed as functions of ``(spark, data_dir)``.

``data_dir`` holds the Parquet tables ``documents``, ``labels``, ``benchmark`` and ``embeddings``.
Large outputs are summarized as counts and digests so that runs are cheap to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.bpe import Vocabulary, encode_texts
from quayside.llm.decontamination import find_contamination
from quayside.llm.jaccard_join import group_near_duplicates, with_components
from quayside.llm.language_id import identify_languages, train_language_model
from quayside.llm.neighbours import nearest_neighbours
from quayside.llm.quality import score_quality, train_quality_model
from quayside.llm.secret_scan import BASE_RULES, find_secrets
from quayside.llm.sharding import assign_shards
from quayside.llm.suffix_dedup import remove_duplicate_substrings
from quayside.llm.tables import total_span_length
from quayside.llm.texts import encode_utf8
from quayside.llm.toxicity import score_toxicity, train_toxicity_model
from quayside.operators.sizes import repartition_small_scan
from quayside.storage import subpath

N_SHARDS = 16
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(subpath(data_dir, f"{name}.parquet"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shuffled shard and slot. The 16 shards differ by at most one row."""
    doc_stats = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(encode_utf8("text")).cast("bigint") + 1).alias("size"),
        F.crc32(encode_utf8("text")).alias("text_crc32"),
    )
    return assign_shards(doc_stats, N_SHARDS).select(
        *doc_stats.columns,
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "row_no",
    )


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = repartition_small_scan(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    encoded = encode_texts(docs, Vocabulary.load(VOCABULARY_FILE), with_decoded=True)
    return encoded.select("doc_id", *token_digest_columns())


def token_digest_columns() -> list[Column]:
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return [
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels from training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = _in_fold(1, of=3)
    model = train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return _select_predictions(
        score_toxicity(repartition_small_scan(docs), model),
        held_out,
        "toxicity_score",
        0.7,
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the smallest id in its connected component of near-duplicates."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_components(docs, group_near_duplicates(docs)).drop("text")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by duplicate 200-byte substrings."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    n_removed = total_span_length(F.col("removed"))
    return remove_duplicate_substrings(docs).select(
        "doc_id",
        (F.length("kept") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids = F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ",")
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_ids, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a third of the documents from training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = _in_fold(1, of=3)
    positives = read_table(spark, data_dir, "labels").filter(
        ~held_out & (F.col("quality") == 1)
    )
    model = train_quality_model(docs.filter(~held_out), positives)
    return _select_predictions(
        score_quality(repartition_small_scan(docs), model),
        held_out,
        "quality_score",
        0.5,
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's credential spans, with counts and a digest for the base rules."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(
            secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(spans, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = repartition_small_scan(read_table(spark, data_dir, "documents"))
    held_out = _in_fold(2, of=4)
    model = train_language_model(docs.filter(~held_out))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is divisible by 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(embeddings.filter("vec_id % 50 = 0"), embeddings, k=5)


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _select_predictions(
    scored: DataFrame, held_out: Column, score_col: str, threshold: float
) -> DataFrame:
    predicted = (F.col(score_col) >= threshold).cast("int")
    predictions = scored.select("doc_id", held_out, score_col, predicted)
    return predictions.toDF("doc_id", "held_out", "score", "predicted")
