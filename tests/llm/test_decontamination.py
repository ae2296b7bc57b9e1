import random
import re
from collections import defaultdict

import pytest

from quayside.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    find_contiguous_ranges,
    with_conflicting_columns,
)


def words_of(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(texts, items):
    ngram_index = defaultdict(set)
    for item_id, words in ((item_id, words_of(text)) for item_id, text in items):
        for start in range(max(len(words) - 9, 1) if words else 0):
            ngram_index[tuple(words[start : start + 10])].add(item_id)
    for words in map(words_of, texts):
        matched_positions, matched_ids = set(), set()
        for length in set(map(len, ngram_index)):
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + length])):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        yield len(words), find_contiguous_ranges(matched_positions), len(
            matched_positions
        ), sorted(matched_ids - {None})


def create_benchmark_df(spark, items):
    return with_conflicting_columns(
        spark.createDataFrame(items, "item_id bigint, text string")
    )


def assert_matches_brute_force(spark, texts, items, **options):
    docs_df = with_conflicting_columns(create_documents_df(spark, texts))
    report_df = find_contamination(
        docs_df, create_benchmark_df(spark, items), **options
    ).orderBy("doc_id")
    actual = report_df.select("n_words", "spans", "n_hit", "item_ids").collect()
    assert actual == list(brute_force_contamination(texts, items))


def test_flags_ten_word_overlap_but_not_nine(spark):
    item_words = generate_text(1, 30).split()
    items = [
        (1, " ".join(item_words)),
        (1, " ".join(item_words)),
        (2, "Short: ITEM"),
        (3, None),
        (None, "x"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(item_words[3:12]),
        ", ".join(item_words[3:13]).upper(),
        "short",
        "item",
    ]
    texts += [
        "a short-item",
        generate_text(2, 200_000) + " " + " ".join(item_words[20:]),
    ]
    assert_matches_brute_force(spark, texts, items)


@pytest.mark.parametrize("gram_words", [2, 5])
def test_finds_all_matching_ngrams_in_repetitive_text(large_spark, gram_words):
    rng = random.Random(gram_words)
    items = [(n, " ".join(rng.choices("ab", k=rng.randint(6, 14)))) for n in range(15)]
    texts = [" ".join(rng.choices("ab", k=rng.randint(0, 40))) for _ in range(80)] + [
        "a " * 30
    ] * 9
    assert_matches_brute_force(
        large_spark, texts, [*items, (99, "a " * 12)], gram_words=gram_words
    )


def test_drops_only_contaminated_rows_with_null_and_duplicate_keys(either_spark):
    texts = ["a leak", "fine", "leak", None]
    docs_df = with_conflicting_columns(
        create_documents_df(either_spark, texts, [1, 1, None, None])
    )
    report_df = find_contamination(
        docs_df, create_benchmark_df(either_spark, [(0, "leak")])
    )
    clean_df = drop_contaminated(docs_df, report_df)
    assert clean_df.columns == docs_df.columns
    assert {(row.doc_id, row.text) for row in clean_df.collect()} == {
        (1, "fine"),
        (None, None),
    }


@pytest.mark.parametrize(("texts", "items"), [([], [(1, "a")]), (["a"], [])])
def test_empty_corpus_or_benchmark_has_no_matches(spark, texts, items):
    assert_matches_brute_force(spark, texts, items)
