import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm.bpe import (
    Vocabulary,
    decode_tokens,
    encode_texts,
    split_at_safe_boundaries,
)
from quayside.llm.queries import VOCABULARY_FILE
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column_by_doc_id,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(VOCABULARY_FILE)


@pytest.fixture(scope="module")
def encode(vocabulary):
    return vocabulary.encoding().encode_ordinary


@settings(max_examples=500, deadline=None)
@given(st.text("ab stlrev'1.\n\t  \x1c\x85é漢", max_size=40), st.integers(1, 5))
def test_splitting_at_safe_boundaries_preserves_tokens(encode, text, piece_chars):
    pieces = list(split_at_safe_boundaries(text, piece_chars))
    assert "".join(pieces) == text
    assert [token for piece in pieces for token in encode(piece)] == encode(text)


@pytest.mark.parametrize("piece_chars", [16, 1 << 15])
def test_token_ids_match_reference_encoder_and_round_trip(
    spark, vocabulary, encode, piece_chars
):
    texts = [*EDGE_CASE_TEXTS, "it's <|endoftext|>  \n\n x", generate_text(1, 40_000)]
    texts += ["漢\x1c字。" * 999, "ab" * 999]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, texts), "token_ids", "decoded"
    )
    encoded_df = encode_texts(
        docs_df, vocabulary, with_decoded=True, piece_chars=piece_chars
    )
    for row in encoded_df.collect():
        assert row.token_ids == encode(row.text or "")
        assert row.decoded == (row.text or "").encode()


def test_very_long_whitespace_run_round_trips(spark, vocabulary):
    text = "a" + " " * 1_200_000 + "b"
    encoded_df = encode_texts(
        create_documents_df(spark, [text]), vocabulary, with_decoded=True
    )
    assert encoded_df.select("decoded").first().decoded == text.encode()


def test_decoding_returns_raw_bytes_even_for_partial_characters(
    spark, vocabulary, encode
):
    token_ids = encode("🙂")
    rows = [
        (0, token_ids),
        (1, token_ids[:1]),
        (2, None),
        (3, []),
        (4, [None, *encode("a")]),
    ]
    tokens_df = spark.createDataFrame(rows, "doc_id int, token_ids array<int>")
    full, partial, *rest = collect_column_by_doc_id(
        decode_tokens(tokens_df, vocabulary), "decoded"
    )
    assert full == "🙂".encode() and full.startswith(partial) and 0 < len(partial) < 4
    assert rest == [None, b"", b"a"]


def test_invalid_utf8_is_encoded_as_replacement_character(spark, vocabulary, encode):
    docs_df = spark.sql("SELECT string(X'61FF') AS text")
    assert encode_texts(docs_df, vocabulary).select("token_ids").first()[0] == encode(
        "a�"
    )


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        decode_tokens(
            encode_texts(create_documents_df(spark, []), vocabulary), vocabulary
        ).collect()
        == []
    )
