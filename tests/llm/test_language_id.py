"""Language identification tests using synthetic languages, each with its own alphabet."""

import numpy as np
import pytest

from quayside.llm.language_id import identify_languages, train_language_model
from tests.llm.corpus import (
    collect_column_by_doc_id,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)

ALPHABETS = dict(enumerate("abc cde efg ghi ijk klm mno opq äöü αβγ".split()))


def create_training_df(spark):
    rows = [
        (generate_text(n, 150, ALPHABETS[n % 10]), f"l{n % 10}") for n in range(100)
    ]
    rows += [
        (None, "l0"),
        ("", "l1"),
        (generate_text(0, 99, "xyz"), None),
        (generate_text(0, 9, "abc"), "l5"),
    ]
    return with_conflicting_columns(
        spark.createDataFrame(rows, "text string, lang string")
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(create_training_df(spark))


def test_classifies_unseen_texts_with_more_than_eight_languages(spark, model):
    texts = [generate_text(1000 + n, 12, ALPHABETS[n % 10]) for n in range(40)]
    predictions_df = identify_languages(
        with_conflicting_columns(create_documents_df(spark, texts), "lang_pred"), model
    )
    assert collect_column_by_doc_id(predictions_df, "lang_pred") == [
        f"l{n % 10}" for n in range(40)
    ]
    assert 0.8 < min(collect_column_by_doc_id(predictions_df, "lang_score")) <= 1


def test_texts_without_letters_are_undetermined(spark, model):
    predictions_df = identify_languages(
        create_documents_df(spark, [None, "", " ", "12 ?", "🙂", "🙂"]), model
    )
    assert set(predictions_df.select("lang_pred", "lang_score").collect()) == {
        ("und", 0.0)
    }


def test_unknown_script_tie_resolves_to_largest_language(spark, model):
    prediction = identify_languages(create_documents_df(spark, ["漢字"]), model).first()
    assert (prediction.lang_pred, prediction.lang_score) == (model.languages[0], 0.0)


def test_classifies_long_text_without_truncation(spark, model):
    text = (
        generate_text(1, 90_000, ALPHABETS[0])
        + " "
        + generate_text(2, 110_000, ALPHABETS[3])
    )
    assert (
        identify_languages(create_documents_df(spark, [text]), model).first().lang_pred
        == "l3"
    )


def test_corrects_for_false_positives_in_undersized_bloom_filter(spark):
    undersized_model = train_language_model(create_training_df(spark), slots_per_gram=1)
    assert undersized_model.false_positives.max() > 0.3
    _, scores = undersized_model.predict(
        [generate_text(5, 20_000, "rstuvwxyz").encode()]
    )
    assert np.all(scores < 0.1)


def test_model_trained_on_empty_input_predicts_undetermined(spark):
    empty_model = train_language_model(create_training_df(spark).limit(0))
    assert collect_column_by_doc_id(
        identify_languages(create_documents_df(spark, ["abc"]), empty_model),
        "lang_pred",
    ) == ["und"]
    assert (
        identify_languages(create_documents_df(spark, []), empty_model).collect() == []
    )
