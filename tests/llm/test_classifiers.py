"""Test the toxicity and quality classifiers. All toxic words and low-quality text are synthetic."""

import random

import numpy as np
import pytest

from quayside.llm.quality import estimate_prior, score_quality, train_quality_model
from quayside.llm.toxicity import score_toxicity, train_toxicity_model
from quayside.llm.training import sample_texts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column_by_doc_id,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)

TOXIC_WORDS = ["quizzlewort", "vextrusty"]


def generate_toxic_text(seed, toxic_word):
    words = generate_text(seed, 40).split()
    words.insert(random.Random(seed).randrange(40), toxic_word)
    return " ".join(words)


def generate_low_quality_text(seed):
    words = generate_text(seed, 50).split()
    return [" | ".join(words), "!! ".join(words).upper(), f"{words[0]} " * 50][seed % 3]


@pytest.fixture(scope="module")
def toxicity_model(spark):
    texts = [
        generate_text(n, 40) if n % 5 else generate_toxic_text(n, TOXIC_WORDS[n % 2])
        for n in range(300)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(302)] + [
        (0, 0),
        (None, 1),
        (1, None),
        (2, 7),
    ]
    labels = with_conflicting_columns(
        spark.createDataFrame(labels, "doc_id bigint, toxic int"), "text"
    )
    return train_toxicity_model(
        with_conflicting_columns(
            create_documents_df(spark, [*texts, None, ""]), "toxic"
        ),
        labels,
    )


@pytest.fixture(scope="module")
def quality_model(spark):
    texts = [
        generate_low_quality_text(n) if n % 10 < 3 else generate_text(n, 20 + n % 60)
        for n in range(900)
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [*texts, None, "x"], [*range(901), None])
    )
    trusted_df = docs_df.filter("doc_id % 10 >= 3 AND doc_id < 600")
    return train_quality_model(docs_df, trusted_df.union(trusted_df))


def test_detects_misspelled_toxic_words_in_unseen_texts(spark, toxicity_model):
    spellings = [*TOXIC_WORDS, "QUIZZLEW0RT", "quizzzlewort", "vextrustyy!"]
    texts = [generate_toxic_text(1000 + n, word) for n, word in enumerate(spellings)]
    texts += [generate_text(2000 + n, 40) for n in range(50)]
    scores = collect_column_by_doc_id(
        score_toxicity(create_documents_df(spark, texts), toxicity_model),
        "toxicity_score",
    )
    assert min(scores[:5]) >= 0.7 > 0.3 > max(scores[5:])


def test_toxicity_scoring_uses_full_text_and_handles_edge_cases(spark, toxicity_model):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 200_000) + " vextrusty" * 9000]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, texts), "toxicity_score"
    )
    *edge_scores, long_score = collect_column_by_doc_id(
        score_toxicity(docs_df, toxicity_model), "toxicity_score"
    )
    assert (
        0 <= min(edge_scores) <= max(edge_scores) < 0.3
        and edge_scores[0] == edge_scores[1]
        and 0.7 <= long_score <= 1
    )


def test_detects_low_quality_text_without_negative_labels(spark, quality_model):
    texts = [
        generate_low_quality_text(5000 + n) if n % 2 else generate_text(5000 + n, 40)
        for n in range(60)
    ]
    scores = collect_column_by_doc_id(
        score_quality(create_documents_df(spark, texts), quality_model), "quality_score"
    )
    assert max(scores[1::2]) < 0.5 < min(scores[::2])
    assert quality_model.prior == pytest.approx(0.7, abs=0.05)


@pytest.mark.parametrize("prior", [0.2, 0.9])
def test_estimates_prior_from_overlapping_scores(prior):
    rng = np.random.default_rng(0)
    unlabelled_scores = rng.normal(np.where(rng.random(20_000) < prior, 2, -2))
    assert estimate_prior(
        rng.normal(2, size=20_000), unlabelled_scores
    ) == pytest.approx(prior, abs=0.03)


def test_quality_scoring_uses_full_text_and_handles_edge_cases(spark, quality_model):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 500) + " again" * 300_000]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, texts), "quality_score"
    )
    scores = collect_column_by_doc_id(
        score_quality(docs_df, quality_model), "quality_score"
    )
    assert (
        scores[:3] == [0, 0, 0]
        and all(0 <= score <= 1 for score in scores)
        and scores[-1] < 0.5
    )


def test_sample_is_bounded_keeps_rare_label_and_is_independent_of_partitioning(spark):
    docs_df = create_documents_df(
        spark, [str(n) for n in range(400)], [n // 2 for n in range(400)]
    )
    docs_df = docs_df.selectExpr("*", "int(doc_id < 5) AS label")
    sample, repartitioned_sample = (
        sorted(sample_texts(df, df, "doc_id", "text", 30).collect())
        for df in (docs_df, docs_df.repartition(5))
    )
    assert sample == repartitioned_sample and len(sample) == 30
    assert sum(row.label for row in sample) == 5


def test_models_trained_on_empty_data_return_neutral_scores(spark):
    empty_df = create_documents_df(spark, [])
    single_doc_df = create_documents_df(spark, ["text"])
    toxicity = train_toxicity_model(
        empty_df, empty_df.selectExpr("doc_id", "1 AS toxic")
    )
    quality = train_quality_model(empty_df, empty_df)
    assert score_quality(score_toxicity(single_doc_df, toxicity), quality).first() == (
        0,
        "text",
        0.5,
        0.5,
    )
    assert score_quality(score_toxicity(empty_df, toxicity), quality).collect() == []
