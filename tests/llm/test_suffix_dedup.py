import random
from collections import Counter

import pytest

from quayside.llm.suffix_dedup import remove_duplicate_substrings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    find_contiguous_ranges,
    with_conflicting_columns,
)


def brute_force_dedup(texts, min_bytes):
    texts = [(text or "").encode() for text in texts]
    counts = Counter(
        t[i : i + min_bytes] for t in texts for i in range(len(t) - min_bytes + 1)
    )
    for text in texts:
        duplicate_starts = {
            i
            for i in range(len(text) - min_bytes + 1)
            if counts[text[i : i + min_bytes]] > 1
        }
        removed_offsets = {
            i
            for start, end in find_contiguous_ranges(duplicate_starts)
            for i in range(start, end - 1 + min_bytes)
        }
        yield find_contiguous_ranges(removed_offsets), bytes(
            byte for i, byte in enumerate(text) if i not in removed_offsets
        )


def assert_matches_brute_force(spark, texts, min_bytes=200, **options):
    docs_df = with_conflicting_columns(create_documents_df(spark, texts), "kept")
    rows = (
        remove_duplicate_substrings(docs_df, min_bytes=min_bytes, **options)
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.removed, row.kept) for row in rows] == list(
        brute_force_dedup(texts, min_bytes)
    )


def test_deduplication_is_exact_at_length_threshold(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 200,
        "b" * 201,
        "cd" * 900,
        "ß" * 150,
        "word " * 300 + "end",
    ]
    for length in (199, 200, 201, 260, 700):
        passage = generate_text(length, 200)[:length]
        texts += [
            f"{generate_text(1, length % 7)}<{passage}>",
            f"[{passage}]{generate_text(2, length % 11)}",
        ]
    full_text = generate_text(3, 100)[:300]
    texts += [
        full_text,
        full_text[:150],
        full_text[150:],
        generate_text(4, 50) * 2,
        generate_text(5, 50),
        generate_text(5, 50),
    ]
    assert_matches_brute_force(spark, texts)


@pytest.mark.parametrize(
    ("min_bytes", "seed_bytes"), [(1, 25), (11, 1), (16, 1), (45, 3)]
)
def test_splits_large_suffix_groups_without_missing_duplicates(
    large_spark, min_bytes, seed_bytes
):
    rng = random.Random(min_bytes)
    fragments = [
        "".join(rng.choices("ab", k=rng.randint(1, 1 + min_bytes // 4)))
        for _ in range(9)
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(60)
    ] + ["z"]
    assert_matches_brute_force(
        large_spark, texts, min_bytes, seed_bytes=seed_bytes, block_suffixes=3
    )


def test_searches_long_text_without_truncation(spark):
    long_text = generate_text(1, 170_000)
    assert_matches_brute_force(
        spark, [long_text, long_text[131_000:131_300] + "|" + long_text[-250:]]
    )


def test_empty_input_has_no_duplicates(spark):
    assert_matches_brute_force(spark, [])
