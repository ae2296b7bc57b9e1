"""Approximate nearest neighbour search by cosine similarity, using collision-counting LSH.

Implements query-aware LSH (Huang, Feng, Zhang, Fang and Ng, 2015). Each hash is a random projection
stored as a sorted array. A vector collides with a query when its projection falls in a window
centred on the query's projection. The windows grow with the search radius (virtual rehashing), and
vectors that reach the collision threshold are verified by exact cosine similarity.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.quoting import column
from quayside.storage import materialize

# Distances between unit vectors range from 0 to 2.
_INITIAL_RADIUS = 1 / 16


@dataclass(frozen=True)
class LSHConfig:
    """Parameters for building and searching the LSH index.

    A window's half-width is ``reach`` times the radius, which grows by a factor of ``growth``.
    The collision threshold is ``margin`` standard deviations below the expected collision count of
    a vector at the search radius. A margin of 2 gives 97% recall there, and more for closer vectors.
    """

    n_projections: int = 128
    reach: float = 0.8
    growth: float = 2.0
    margin: float = 2.0
    seed: int = 0

    @property
    def threshold(self) -> int:
        collision_prob = math.erf(self.reach / math.sqrt(2))
        stddev = math.sqrt(self.n_projections * collision_prob * (1 - collision_prob))
        return max(int(self.n_projections * collision_prob - self.margin * stddev), 1)


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    *,
    key: str = "vec_id",
    vector: str = "embedding",
    hashing: LSHConfig = LSHConfig(),
    block_values: int = 1 << 20,
) -> DataFrame:
    """Return each query's approximate top ``k`` as ``query_id``, ``rank``, ``key`` and ``score``.

    Both inputs need an integer ``key`` column and an array ``vector`` column. The score is the exact
    cosine similarity in double precision. Ties go to the smaller key, and a query never matches its
    own key. All rows are indexed in blocks of about ``block_values`` values, and every block is
    searched.

    Rows are skipped if the key is null, or if the vector is null, all zeros, or contains a null or
    non-finite value. Only vectors of the same length are compared. Rows are deduplicated by key,
    keeping the smallest vector. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError(f"k must be positive, not {k}")
    query_df, n_query_blocks = _assign_blocks(
        queries, key, vector, block_values, "query_block"
    )
    index_df, n_index_blocks = _assign_blocks(
        vectors, key, vector, block_values, "block"
    )
    query_df = query_df.withColumn(
        "block", F.expr(f"explode(sequence(0, {n_index_blocks - 1}))")
    )
    index_df = index_df.withColumn(
        "query_block", F.expr(f"explode(sequence(0, {n_query_blocks - 1}))")
    )

    def search_block(query_block: pa.Table, index_block: pa.Table) -> pa.Table:
        results = {"query_id": [], "key": [], "score": []}
        if len(query_block) and len(index_block):
            index = LSHIndex(*_block_to_numpy(index_block), hashing)
            for query_id, query in zip(*_block_to_numpy(query_block), strict=True):
                keys, scores = index.nearest(query, k, but=query_id)
                results["query_id"] += [query_id] * len(keys)
                results["key"] += keys.tolist()
                results["score"] += scores.tolist()
        return pa.table(
            results, pa.schema(zip(results, [pa.int64(), pa.int64(), pa.float64()]))
        )

    cogroup_keys = "length", "query_block", "block"
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "key")
    return (
        query_df.groupBy(*cogroup_keys)
        .cogroup(index_df.groupBy(*cogroup_keys))
        .applyInArrow(search_block, "query_id bigint, key bigint, score double")
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", F.col("key").alias(key), "score")
    )


class LSHIndex:
    """Index of sorted random projections for one block of vectors."""

    def __init__(
        self, keys: np.ndarray, vectors: np.ndarray, hashing: LSHConfig
    ) -> None:
        self._keys = keys
        self._vectors = vectors
        self._hashing = hashing
        self._norms = np.sqrt((vectors * vectors).sum(axis=1))
        shape = hashing.n_projections, vectors.shape[1]
        self._directions = np.random.default_rng(hashing.seed).standard_normal(shape)
        projections = self._directions @ (vectors / self._norms[:, None]).T
        sorted_indices = projections.argsort(axis=1)
        # Shift the arrays into disjoint ranges and concatenate them so one search covers them all.
        self._bound = np.linalg.norm(self._directions, axis=1).max() + 1
        self._shifts = 3 * self._bound * np.arange(hashing.n_projections)
        self._values = (
            np.take_along_axis(projections, sorted_indices, 1) + self._shifts[:, None]
        ).ravel()
        self._members = sorted_indices.ravel().astype(np.min_scalar_type(len(keys)))

    def nearest(
        self, query: np.ndarray, k: int, but: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` keys and their cosine similarities, excluding the key ``but``.

        The search stops once all ``k`` results are within the search radius.
        """
        norm = np.sqrt((query * query).sum())
        centres = self._directions @ (query / norm)
        lows = highs = self._places(centres)
        collisions = np.zeros(len(self._keys), np.int64)
        is_pending = self._keys != but
        top_keys = np.empty(0, np.int64)
        scores = np.empty(0)
        radius = _INITIAL_RADIUS
        while is_pending.any():
            half_width = self._hashing.reach * radius
            new_lows = self._places(centres - half_width)
            new_highs = self._places(centres + half_width)
            new_ranges = zip(
                np.append(new_lows, highs).tolist(), np.append(lows, new_highs).tolist()
            )
            new_hits = np.concatenate(
                [self._members[start:end] for start, end in new_ranges]
            )
            collisions += np.bincount(new_hits, minlength=len(collisions))
            lows, highs = new_lows, new_highs

            candidates = np.flatnonzero(
                is_pending & (collisions >= self._hashing.threshold)
            )
            is_pending[candidates] = False
            cosines = (self._vectors[candidates] * query).sum(axis=1) / (
                self._norms[candidates] * norm
            )
            top_keys = np.append(top_keys, self._keys[candidates])
            scores = np.append(scores, cosines)
            order = np.lexsort((top_keys, -scores))[:k]
            top_keys, scores = top_keys[order], scores[order]

            kth_distance = (
                math.sqrt(max(2 - 2 * scores[-1], 0))
                if len(top_keys) == k
                else math.inf
            )
            if kth_distance <= radius:
                break
            radius = min(self._hashing.growth * radius, kth_distance)
        return top_keys, scores

    def _places(self, values: np.ndarray) -> np.ndarray:
        return np.searchsorted(
            self._values, values.clip(-self._bound, self._bound) + self._shifts
        )


def _assign_blocks(
    df: DataFrame, key: str, vector: str, block_values: int, block_col: str
) -> tuple[DataFrame, int]:
    """Return the valid, deduplicated rows with block IDs in ``block_col``, and the block count."""
    typed_df = df.select(
        column(key).cast("bigint"), column(vector).cast("array<double>")
    )
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    valid_df = typed_df.toDF("key", "vector").filter("key IS NOT NULL")
    valid_df = valid_df.filter(is_finite & F.exists("vector", lambda value: value != 0))
    valid_df = valid_df.groupBy("key").agg(F.min("vector").alias("vector"))
    materialized_df = materialize(
        valid_df.withColumn("length", F.size("vector")), "vectors"
    )
    # Apply a minimum length because a short vector's index entries are larger than the vector.
    n_values = (
        materialized_df.agg(F.sum(F.greatest("length", F.lit(64)))).first()[0] or 0
    )
    n_blocks = n_values // block_values + 1
    return (
        materialized_df.withColumn(
            block_col, F.pmod(F.xxhash64("key"), n_blocks).cast("int")
        ),
        n_blocks,
    )


def _block_to_numpy(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's keys and rescaled vectors as NumPy arrays.

    Scaling by a power of two preserves cosine similarity and keeps squares in floating-point range.
    """
    vectors = (
        block["vector"].combine_chunks().flatten().to_numpy().reshape(len(block), -1)
    )
    exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    return block["key"].to_numpy(), np.ldexp(vectors, -exponents)
