import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from quayside.llm.arrays import lengths_to_offsets
from quayside.llm.components import connected_components
from quayside.llm.divide_skip import InvertedIndex
from quayside.llm.jaccard_join import (
    drop_near_duplicates,
    group_near_duplicates,
    similar_pairs,
    with_components,
)
from quayside.llm.tables import scratch_tables
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)


def shingle_set(text):
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_components(texts):
    shingle_sets, labels = list(map(shingle_set, texts)), list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and 4 * overlap >= 3 * (len(left) + len(right) - overlap):
            min_label, max_label = sorted((labels[i], labels[j]))
            labels = [min_label if label == max_label else label for label in labels]
    return [
        (doc_id, len(shingle_sets[doc_id]), label)
        for doc_id, label in enumerate(labels)
    ]


def collect_components(docs_df, **options):
    components_df = with_components(docs_df, group_near_duplicates(docs_df, **options))
    return sorted(
        components_df.select("doc_id", "n_shingles", "component_id").collect()
    )


def apply_random_edits(text, rng, n_edits):
    words = text.split()
    for _ in range(n_edits):
        start = rng.randrange(len(words))
        words[start : start + rng.randint(0, 2)] = rng.choices(
            "uvw", k=rng.randint(0, 2)
        )
    return " ".join(words)


@given(
    st.lists(st.sets(st.integers(1, 12), min_size=1), min_size=1), st.integers(1, 40)
)
def test_divide_skip_finds_all_texts_meeting_min_overlap(id_sets, min_overlap):
    list_ids = np.array([list_id for id_set in id_sets for list_id in id_set])
    index = InvertedIndex(
        list_ids, list_ids, lengths_to_offsets(list(map(len, id_sets)))
    )
    expected = [
        (n, sum(id_sets[0] & s))
        for n, s in enumerate(id_sets)
        if sum(id_sets[0] & s) >= min_overlap
    ]
    assert list(index.search(0, min_overlap, np.ones(len(id_sets), bool))) == expected


@pytest.mark.parametrize(
    ("session", "block_texts"), [("spark", 512), ("large_spark", 3)]
)
def test_components_match_brute_force(request, session, block_texts):
    rng = random.Random(3)
    texts = [*EDGE_CASE_TEXTS, "A b\tC", "a  B\nc", "a b c d", "a b c"]
    texts += [
        apply_random_edits(generate_text(n % 3, 70), rng, rng.randint(0, 3))
        for n in range(150)
    ]
    texts += [
        generate_text(5, 60) + " " + generate_text(100 + n, rng.randint(1, 25))
        for n in range(40)
    ]
    for _ in range(30):
        texts.append(apply_random_edits(texts[-1], rng, 1))
    rng.shuffle(texts)
    docs_df = with_conflicting_columns(
        create_documents_df(request.getfixturevalue(session), texts), "component_id"
    )
    assert collect_components(
        docs_df, block_texts=block_texts
    ) == brute_force_components(texts)


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    def generate_prefix(seed, n_shingles):
        return " ".join(generate_text(seed, 200).split()[: n_shingles + 4])

    long_text = generate_text(3, 200_000)
    texts = [
        generate_prefix(1, 100),
        generate_prefix(1, 75),
        generate_prefix(2, 100),
        generate_prefix(2, 74),
        long_text,
        "new " + long_text,
    ]
    assert [
        row.component_id
        for row in collect_components(create_documents_df(spark, texts))
    ] == [0, 0, 2, 3, 4, 4]


def test_keeps_one_row_per_group_with_null_and_duplicate_keys(either_spark):
    text_a = generate_text(1, 80)
    text_b = generate_text(2, 80)
    text_c = generate_text(3, 80)
    rows = [
        (5, text_a),
        (5, text_a),
        (None, text_a),
        (5, text_a + " x"),
        (5, text_b),
        (6, None),
        (6, None),
    ]
    ids, texts = zip(*rows, (None, text_c), (None, text_c))
    docs_df = with_conflicting_columns(create_documents_df(either_spark, texts, ids))
    deduplicated_df = drop_near_duplicates(docs_df, group_near_duplicates(docs_df))
    assert deduplicated_df.columns == docs_df.columns
    actual = Counter(
        (key, text and text.removesuffix(" x"))
        for key, text, *_ in deduplicated_df.collect()
    )
    assert actual == {(5, text_a): 1, (5, text_b): 1, (6, None): 2, (None, text_c): 1}


def test_connected_components_handles_chain_and_star_graphs(large_spark):
    chain = random.Random(0).sample(range(100), 100)
    edges = [sorted(pair, reverse=True) for pair in zip(chain, chain[1:])]
    edges += [(300, leaf) for leaf in range(200, 240)]
    with scratch_tables(large_spark, "test") as save:
        edges_df = large_spark.createDataFrame(edges, "node bigint, parent bigint")
        actual = dict(connected_components(edges_df, save).collect())
    assert actual == dict.fromkeys(range(1, 100), 0) | dict.fromkeys(
        [*range(201, 240), 300], 200
    )


def test_empty_input_has_no_groups(spark):
    assert collect_components(create_documents_df(spark, [])) == []


@pytest.mark.parametrize(
    ("session", "block_texts"), [("spark", 512), ("large_spark", 3)]
)
def test_returns_each_similar_pair_of_distinct_texts_once(
    request, session, block_texts
):
    rng, texts = random.Random(4), [*EDGE_CASE_TEXTS, "A b\tC", "a b c", "a b c"]
    texts += [
        apply_random_edits(generate_text(n % 3, 70), rng, rng.randint(0, 3))
        for n in range(150)
    ]
    text_counts = Counter(filter(None, texts))
    expected = []
    distinct_docs = [
        (texts.index(text), n, shingle_set(text)) for text, n in text_counts.items()
    ]
    for (left_id, left_count, left_shingles), (
        right_id,
        _,
        right_shingles,
    ) in combinations(distinct_docs, 2):
        overlap = len(left_shingles & right_shingles)
        if (
            overlap
            and (
                jaccard := overlap
                / (len(left_shingles) + len(right_shingles) - overlap)
            )
            >= 0.75
        ):
            expected.append((left_id, right_id, left_count, overlap, jaccard))
    docs_df = with_conflicting_columns(
        create_documents_df(request.getfixturevalue(session), texts), "left", "overlap"
    )
    pairs_df = similar_pairs(docs_df, block_texts=block_texts)
    actual = pairs_df.select(
        "left.key", "right.key", "left.n_copies", "overlap", "jaccard"
    ).collect()
    assert len(expected) > 100 and sorted(actual) == expected


def test_empty_input_has_no_pairs(spark):
    assert similar_pairs(create_documents_df(spark, [])).collect() == []
