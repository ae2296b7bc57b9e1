import numpy as np
import pytest

from quayside.llm.neighbours import nearest_neighbours
from tests.llm.corpus import with_conflicting_columns


def table(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    )


def compute_recall(neighbours, vectors):
    """Return recall@5 for ``neighbours``, asserting that each score is the exact cosine similarity."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    n_correct = 0
    for row in neighbours:
        similarities = unit_vectors @ unit_vectors[row.query_id]
        assert row.score == pytest.approx(similarities[row.vec_id], abs=1e-12)
        n_correct += row.vec_id in np.argsort(-similarities)[1:6]
    return n_correct / len(neighbours)


@pytest.mark.parametrize("block_values", [3000, 1 << 20])
def test_recall_against_brute_force(spark, block_values):
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((1500, 32)) * rng.uniform(0.1, 9, (1500, 1))
    embeddings_df = table(spark, list(enumerate(vectors.tolist())))
    neighbours = nearest_neighbours(
        embeddings_df.filter("vec_id < 80"), embeddings_df, 5, block_values=block_values
    )
    neighbours = neighbours.collect()
    assert len(neighbours) == 400 and compute_recall(neighbours, vectors) >= 0.95


def test_breaks_ties_by_smallest_key_and_excludes_self_matches(spark):
    embeddings_df = table(spark, [(n, [1.0, 2.0, 3.0]) for n in range(300)])
    neighbours_df = nearest_neighbours(
        embeddings_df.filter("vec_id = 2"), embeddings_df, 3, block_values=3000
    )
    assert sorted((row.rank, row.vec_id) for row in neighbours_df.collect()) == [
        (1, 0),
        (2, 1),
        (3, 3),
    ]


def test_skips_invalid_vectors_and_returns_all_valid_neighbours(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [None, 1.0],
        [np.nan, 1.0],
        [np.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    valid_rows = [(0, [1.0, 0.0]), (1, [-2.0, 0.0]), (1, [-2.0, 0.0]), (1, [5.0, 0.0])]
    embeddings_df = table(
        spark, [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, start=2)]
    )
    assert sorted(nearest_neighbours(embeddings_df, embeddings_df, 5).collect()) == [
        (0, 1, 1, -1.0),
        (1, 1, 0, -1.0),
    ]


def test_empty_input_has_no_neighbours(spark):
    empty_df = table(spark, [])
    single_row_df = table(spark, [(0, [1.0])])
    assert nearest_neighbours(single_row_df, empty_df, 5).collect() == []
    assert nearest_neighbours(empty_df, single_row_df, 5).collect() == []


def test_handles_vectors_whose_squared_norm_overflows_or_underflows(spark):
    embeddings_df = table(
        spark, [(0, [1.0, 0.0]), (1, [3e200, 4e200]), (2, [4e-200, 3e-200])]
    )
    actual = sorted(
        nearest_neighbours(
            embeddings_df.filter("vec_id = 0"), embeddings_df, 5
        ).collect()
    )
    assert actual == [(0, 1, 2, pytest.approx(0.8)), (0, 2, 1, pytest.approx(0.6))]
