"""Tests for the corpus pipeline. The credential in the test data is fake."""

from hashlib import sha256
from pathlib import Path

import pytest

import corpus_pipeline
from quayside.storage import materialize
from tests.llm.corpus import generate_text, with_conflicting_columns

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
BENCHMARK_TEXT = generate_text(0, 30)
DOCS = [
    (0, generate_text(1, 90), "aa", "web", 1),
    (0, generate_text(1, 90), "aa", "web", 1),
    (1, generate_text(1, 90) + " more", "aa", None, None),
    (2, None, "aa", "web", None),
    (3, "12 34", "aa", "web", 5),
    (4, generate_text(2, 50, "абвгд"), None, "web", 1),
    (5, f"{generate_text(3, 50)} {BENCHMARK_TEXT}", "aa", "web", 1),
    (6, "abc password=abcdefgh def", "aa", "web", 25),
    (7, generate_text(4, 150_000, "uvwxyz"), "zz", "web", 1),
    (None, generate_text(5, 50, "uvwxyz"), None, None, None),
]
EXPECTED_IDS_BY_STAGE = {
    "language_id": [0, 0, 1, 5, 6, 7, None],
    "jaccard_join": [0, 5, 6, 7, None],
    "decontamination": [0, 6, 7, None],
    "secret_scan": [0, 6, 7, None],
}


@pytest.fixture
def folder(spark, tmp_path):
    benchmark_df = spark.createDataFrame(
        [(1, BENCHMARK_TEXT)], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_produces_expected_rows_and_preserves_schema(spark, folder):
    docs_df = with_conflicting_columns(
        spark.createDataFrame(DOCS, SCHEMA), "lang_score", "n_secrets", "token_ids"
    )
    expected_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, folder), name)
        assert docs_df.dtypes == expected_dtypes
        assert (
            sorted((row.doc_id for row in docs_df.collect()), key=str)
            == EXPECTED_IDS_BY_STAGE[name]
        )
    assert docs_df.filter("doc_id = 6").select("text", "n_chars").first() == (
        "abc [SECRET] def",
        16,
    )
    tokenized_by_id = {
        row.doc_id: row
        for row in corpus_pipeline.tokenize(spark, docs_df, folder).collect()
    }
    assert tokenized_by_id[7].decoded_sha256 == sha256(DOCS[-2][1].encode()).hexdigest()
    assert tokenized_by_id[7].n_tokens == len(tokenized_by_id[7].token_ids)


def test_language_filter_drops_only_texts_without_letters_when_labels_are_missing(
    spark, folder
):
    rows = [
        (n, text, None, None, None)
        for n, text in enumerate([generate_text(1, 20), None, "", "12"])
    ]
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, spark.createDataFrame(rows, SCHEMA), folder
    )
    assert filtered_df.collect() == rows[:1]


def test_downstream_stages_keep_null_and_empty_texts(spark, folder):
    docs_df = spark.createDataFrame(
        [(1, None, None, None, None), (2, "", "aa", "web", 0)], SCHEMA
    )
    for _, stage in corpus_pipeline.PIPELINE_STAGES[1:]:
        assert len(stage(spark, docs_df, folder).collect()) == 2


def test_handles_empty_corpus_and_cleans_up_scratch_tables(spark, folder):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []
    assert not list(
        Path(spark.conf.get("spark.checkpoint.dir")).glob("quayside/jaccard-join-*")
    )
