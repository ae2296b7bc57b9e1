"""Exact near-duplicate grouping and pair matching by Jaccard similarity of word shingles.

A text appears in most of the posting lists of any text it is similar to, so finding matches is a
T-occurrence search. Spark prepares the search in four steps, none of which can drop a true match:

1. Deduplicate identical texts and drop single-member posting lists. Then prune texts with too few
   remaining shingles to reach the similarity threshold, which removes most of a corpus.
2. Merge posting lists with identical members into one weighted list.
3. Apply prefix filtering: similar texts share a list that is among the shortest of each, so the
   texts in such a list are assigned to one cell. Boilerplate has long lists and adds no candidates.
4. Split cells into blocks of bounded size and search each with DivideSkip. Across the blocks of a
   cell, query only the texts that are not yet connected to the cell's largest group.

Shingles and posting lists are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.quoting import column
from quayside.llm.arrays import lengths_to_offsets, find_run_offsets, rebatch_by_key
from quayside.llm.components import connected_components
from quayside.llm.divide_skip import InvertedIndex, find_similar_pairs, merge_groups
from quayside.llm.ngrams import TokenizedTexts, hash_shingles
from quayside.llm.repeats import find_duplicate_records
from quayside.llm.tables import (
    KeyedDocuments,
    MaterializeFn,
    deduplicate_texts,
    scratch_tables,
    sum_column,
)
from quayside.llm.texts import (
    TextBuffer,
    make_translation_table,
    iter_text_slices,
    with_text_columns,
)
from quayside.operators.joins import lookup_join
from quayside.storage import materialize

_WHITE_SPACE_TRANSLATION = make_translation_table(b"\t\n\v\f\r")


def group_near_duplicates(
    docs: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = 5,
    similarity: float = 0.75,
    block_texts: int = 512,
) -> DataFrame:
    """Return one row per distinct text in ``docs`` with its near-duplicate group.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text's shingle set is its distinct
    n-grams of ``shingle_words`` words, or its whole word sequence if that is shorter. Two texts
    match if their sets have a Jaccard similarity of at least ``similarity``, and groups are the
    connected components of the matches. ``block_texts`` affects only performance.

    Returns ``text_key``, ``n_copies``, ``n_shingles``, ``group_size`` (document count),
    ``component_id`` (the group's smallest ``key``) and ``is_leader`` (true for one text with that
    key). Null, empty and blank texts have no shingles and never match. Duplicate keys are allowed;
    a null key is chosen only if all keys in the group are null. Empty input gives an empty result.
    """
    threshold = _to_fraction(similarity)
    with scratch_tables(docs.sparkSession, "jaccard-join") as save:
        texts, sets = _build_texts_and_sets(
            docs, key, text, shingle_words, threshold, save
        )
        groups = _find_components(
            _assign_cells(sets, threshold, block_texts, save),
            sets,
            threshold,
            block_texts,
            save,
        )
        return materialize(_build_group_result(texts, groups, save), "near-duplicates")


def similar_pairs(
    docs: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = 5,
    similarity: float = 0.75,
    block_texts: int = 512,
) -> DataFrame:
    """Return one row per pair of distinct texts that match as in :func:`group_near_duplicates`.

    ``left`` and ``right`` are structs that each represent all copies of a text: their smallest
    ``key``, ``text_key`` and ``n_copies``. ``left`` is the smaller struct. ``overlap`` is the shared
    shingle count and ``jaccard`` is the similarity. The number of pairs can be quadratic in group
    size, so prefer :func:`group_near_duplicates` when groups are sufficient.

    Null, empty and blank texts never match, and duplicate rows count as copies. A key is null only
    if it is null in every copy. Empty input gives an empty result.
    """
    threshold = _to_fraction(similarity)
    with scratch_tables(docs.sparkSession, "jaccard-join") as save:
        texts, sets = _build_texts_and_sets(
            docs, key, text, shingle_words, threshold, save
        )
        matches = save(
            _find_pairs_in_cells(
                _assign_cells(sets, threshold, block_texts, save), sets, threshold
            )
        )
        text_struct = F.struct(F.col("first_key").alias("key"), "text_key", "n_copies")
        for side in ("query", "found"):
            text_metadata = texts.select(
                F.col("text_no").alias(side), text_struct.alias(f"{side}_text")
            )
            matches = save(lookup_join(matches, text_metadata, [side]))
        side_cols = "query_text", "found_text"
        pairs = matches.select(
            F.least(*side_cols), F.greatest(*side_cols), "overlap", "jaccard"
        )
        return materialize(
            pairs.toDF("left", "right", "overlap", "jaccard"), "similar-pairs"
        )


def with_components(
    docs: DataFrame, groups: DataFrame, *, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``; a document without words is its own component."""
    keyed_docs = KeyedDocuments(docs, text, key=column(key))
    component_id = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(
        F.col("key")
    )
    new_columns = {"n_shingles": F.col("n_shingles"), "component_id": component_id}
    return keyed_docs.restore(keyed_docs.join(groups), new_columns)


def drop_near_duplicates(
    docs: DataFrame, groups: DataFrame, *, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Keep one row with the smallest key per group, plus all documents without words."""
    keyed_docs = KeyedDocuments(docs, text, key=column(key))
    joined = keyed_docs.join_few(groups.filter("n_shingles > 0 AND group_size > 1"))
    leaders = joined.filter("is_leader AND key <=> component_id").dropDuplicates(
        ["text_key"]
    )
    return keyed_docs.restore(joined.filter("group_size IS NULL").unionByName(leaders))


def _to_fraction(similarity: float) -> Fraction:
    if not 0 < similarity <= 1:
        raise ValueError(f"similarity must be above 0 and at most 1, not {similarity}")
    return Fraction(similarity).limit_denominator(10_000)


def _build_texts_and_sets(
    docs: DataFrame,
    key: str,
    text: str,
    shingle_words: int,
    threshold: Fraction,
    save: MaterializeFn,
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct texts and the weighted sets of those that could have a match."""

    def compute_shingles(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        return hash_shingles(
            TokenizedTexts.of(TextBuffer.join(texts, _WHITE_SPACE_TRANSLATION)),
            shingle_words,
        )

    def count_shingles(texts: list[bytes]) -> list[np.ndarray]:
        return [np.bincount(compute_shingles(texts)[0], minlength=len(texts))]

    def iter_postings(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for rows, texts in iter_text_slices(batch["text"]):
            text_indices, hashes = compute_shingles(texts)
            yield np.stack(
                [hashes.view(np.int64), batch["text_no"][rows].to_numpy()[text_indices]]
            )

    texts = deduplicate_texts(docs, text, F.min(column(key)).alias("first_key"))
    texts = save(
        with_text_columns(texts, "text", "size bigint", lambda: count_shingles)
    )
    shared_shingles = find_duplicate_records(
        texts.select("text_no", "text"),
        iter_postings,
        ["shingle", "text_no"],
        sum_column(texts, "size"),
    )
    return texts, _build_weighted_sets(
        shared_shingles, texts.select("text_no", "size"), threshold, save
    )


def _meets_min_overlap(overlap: Column, min_fraction: Fraction) -> Column:
    return overlap * min_fraction.denominator >= F.col("size") * min_fraction.numerator


def _build_weighted_sets(
    shared_shingles: DataFrame,
    sizes: DataFrame,
    threshold: Fraction,
    save: MaterializeFn,
) -> DataFrame:
    """Return the posting ``lists`` of each text that could have a match, longest first.

    ``rest`` is the cumulative weight of a list and all longer lists of the same text.
    """
    postings = save(
        shared_shingles.groupBy("text_no")
        .agg(
            F.collect_list("shingle").alias("shingles"), F.count("*").alias("n_shared")
        )
        .join(sizes, "text_no")
        .filter(_meets_min_overlap(F.col("n_shared"), threshold))
    ).select("text_no", "size", F.explode("shingles").alias("shingle"))
    posting_lists = save(
        postings.groupBy("shingle")
        .agg(
            F.count("*").alias("length"),
            F.bit_xor(F.xxhash64("text_no")).alias("list_id"),
        )
        .filter("length > 1")
    )
    length_window = Window.partitionBy("text_no").orderBy(F.desc("length"), "list_id")
    return save(
        lookup_join(postings, posting_lists, ["shingle"], "inner", count="length")
        .groupBy("text_no", "size", "length", "list_id")
        .agg(F.count("*").alias("weight"))
        .withColumn("rest", F.sum("weight").over(length_window))
        .groupBy("text_no", "size")
        .agg(F.collect_list(F.struct("list_id", "weight", "rest")).alias("lists"))
    )


def _assign_cells(
    sets: DataFrame, threshold: Fraction, block_texts: int, save: MaterializeFn
) -> DataFrame:
    """Return ``cell``, ``text_no`` and the cell's ``n_blocks``, with similar texts sharing a cell.

    At the shortest list two similar texts share, each text's ``rest`` must cover their full
    overlap. As a fraction of set size, that is at least ``threshold`` for either text and
    ``2 * threshold / (1 + threshold)`` for the smaller one.
    """
    suffix_weight = F.col("rest")
    prefix_entries = sets.select("text_no", "size", F.inline("lists")).filter(
        _meets_min_overlap(suffix_weight, threshold)
    )
    # Use each list's smallest text_no as its cell ID to merge the many lists of the same few texts.
    list_cells = save(
        prefix_entries.groupBy("list_id")
        .agg(
            F.min("text_no").alias("cell"),
            F.count("*").alias("n"),
            F.bool_or(
                _meets_min_overlap(suffix_weight, 2 * threshold / (1 + threshold))
            ).alias("has_smaller"),
        )
        .filter("n > 1 AND has_smaller")
    )
    members = lookup_join(prefix_entries, list_cells, ["list_id"], "inner", count="n")
    members = save(members.select("cell", "text_no").distinct())
    cell_sizes = save(members.groupBy("cell").agg(F.count("*").alias("n")))
    n_blocks = F.ceil(F.col("n") / block_texts).alias("n_blocks")
    return save(
        lookup_join(members, cell_sizes, ["cell"], count="n").select(
            "cell", "text_no", n_blocks
        )
    )


def _find_components(
    members: DataFrame,
    sets: DataFrame,
    threshold: Fraction,
    block_texts: int,
    save: MaterializeFn,
) -> DataFrame:
    """Return the connected components of all matches within cells, as ``node`` and ``parent``."""

    def assign_bucket(n_blocks_col: str, salt: Column | str) -> Column:
        return F.pmod(F.xxhash64("cell", "text_no", salt), n_blocks_col)

    def explode_range(count: Column) -> Column:
        return F.explode(F.sequence(F.lit(0), count - 1))

    # Partition large cells twice with different salts to connect near duplicates across blocks.
    intra_block = members.withColumn(
        "deal", explode_range(F.least("n_blocks", F.lit(2)))
    ).select(
        F.xxhash64("cell", "deal", assign_bucket("n_blocks", "deal")).alias("block"),
        "text_no",
        F.col("text_no").alias("group"),
        F.lit(True).alias("is_query"),
    )
    groups = connected_components(_search_blocks(intra_block, sets, threshold), save)

    split_members = members.filter("n_blocks > 1")
    if split_members.isEmpty():
        return groups
    split_members = split_members.join(
        groups, F.col("text_no") == F.col("node"), "left"
    )
    split_members = save(
        split_members.select(
            *members.columns, F.coalesce("parent", "text_no").alias("group")
        )
    )
    n_query_blocks = F.ceil((F.sum("count") - F.max("count")) / block_texts)
    unresolved_cells = save(
        split_members.groupBy("cell", "group")
        .count()
        .groupBy("cell")
        .agg(
            F.max_by("group", "count").alias("largest"),
            n_query_blocks.alias("n_query_blocks"),
        )
        .filter("n_query_blocks > 0")
    )
    if unresolved_cells.isEmpty():
        return groups
    split_members = lookup_join(split_members, unresolved_cells, ["cell"], "inner")
    queries = (
        split_members.filter("group != largest")
        .withColumns(
            {"asks": assign_bucket("n_query_blocks", F.lit(0)), "is_query": F.lit(True)}
        )
        .withColumn("holds", explode_range(F.col("n_blocks")))
    )
    candidates = split_members.withColumns(
        {"holds": assign_bucket("n_blocks", F.lit(0)), "is_query": F.lit(False)}
    ).withColumn("asks", explode_range(F.col("n_query_blocks")))
    cross_block = queries.unionByName(candidates).withColumn(
        "block", F.xxhash64("cell", "asks", "holds")
    )
    cross_block_edges = _search_blocks(
        cross_block.select(*intra_block.columns), sets, threshold
    )
    return connected_components(groups.unionByName(cross_block_edges), save)


def _search_blocks(
    members: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return edges from each ``group`` to the smallest group it merges with in its ``block``."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "block"):
            sizes = batch["size"].to_numpy()
            groups = batch["group"].to_numpy()
            is_query = batch["is_query"].to_numpy(zero_copy_only=False)
            merged = groups.copy()
            for rows, index in _iter_block_indexes(batch):
                merged[rows] = merge_groups(
                    index, sizes[rows], groups[rows], is_query[rows], threshold
                )
            has_changed = merged != groups
            yield pa.record_batch(
                [groups[has_changed], merged[has_changed]], ["node", "parent"]
            )

    return _partition_by_block(members, sets).mapInArrow(
        search_partition, "node bigint, parent bigint"
    )


def _find_pairs_in_cells(
    members: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return all matching ``text_no`` pairs within cells, using one block per pair of buckets."""
    output_cols = ["query", "found", "overlap", "jaccard"]

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "block"):
            text_nos, sizes, sides = (
                batch[name].to_numpy() for name in ("text_no", "size", "side")
            )
            for rows, index in _iter_block_indexes(batch):
                pairs = find_similar_pairs(
                    index, sizes[rows], sides[rows] <= 0, sides[rows] >= 0, threshold
                )
                if (matches := np.array(list(pairs))).size:
                    pair_indices = matches[:, :2].T + rows.start
                    overlaps = matches[:, 2]
                    jaccard = overlaps / (sizes[pair_indices].sum(axis=0) - overlaps)
                    yield pa.record_batch(
                        [*np.sort(text_nos[pair_indices], 0), overlaps, jaccard],
                        output_cols,
                    )

    block_members = members.withColumn(
        "own", F.pmod(F.xxhash64("cell", "text_no"), "n_blocks")
    )
    block_members = block_members.withColumn(
        "other", F.expr("explode(sequence(0, n_blocks - 1))")
    ).select(
        F.xxhash64("cell", F.least("own", "other"), F.greatest("own", "other")).alias(
            "block"
        ),
        "text_no",
        (F.col("own") - F.col("other")).alias("side"),
    )
    schema = "query bigint, found bigint, overlap bigint, jaccard double"
    return (
        _partition_by_block(block_members, sets)
        .mapInArrow(search_partition, schema)
        .distinct()
    )


def _partition_by_block(members: DataFrame, sets: DataFrame) -> DataFrame:
    return (
        lookup_join(members, sets, ["text_no"])
        .repartition("block")
        .sortWithinPartitions("block")
    )


def _iter_block_indexes(batch: pa.RecordBatch) -> Iterator[tuple[slice, InvertedIndex]]:
    """Yield the row slice and inverted index of each block in a batch of complete blocks."""
    posting_lists = batch["lists"].flatten()
    list_ids = posting_lists.field("list_id").to_numpy()
    weights = posting_lists.field("weight").to_numpy()
    offsets = lengths_to_offsets(batch["lists"].value_lengths().to_numpy())
    for start, end in pairwise(find_run_offsets(batch["block"].to_numpy()).tolist()):
        entries = slice(offsets[start], offsets[end])
        block_offsets = offsets[start : end + 1] - offsets[start]
        yield slice(start, end), InvertedIndex(
            list_ids[entries], weights[entries], block_offsets
        )


def _build_group_result(
    texts: DataFrame, groups: DataFrame, save: MaterializeFn
) -> DataFrame:
    """Build the :func:`group_near_duplicates` output from distinct texts and their components."""
    roots = groups.select(F.col("parent").alias("node"), "parent").distinct()
    labels = groups.unionByName(roots).select(F.col("node").alias("text_no"), "parent")
    texts = save(texts.drop("text", "n_bytes").join(labels, "text_no", "left"))
    sort_key = F.struct(F.isnull("first_key").alias("is_null"), "first_key", "text_key")
    matched = texts.filter("parent IS NOT NULL")
    leaders = save(
        matched.groupBy("parent").agg(
            F.min(sort_key).alias("leader"), F.sum("n_copies").alias("n")
        )
    )
    unmatched = texts.filter("parent IS NULL").withColumns(
        {"leader": sort_key, "n": F.col("n_copies")}
    )
    return (
        lookup_join(matched, leaders, ["parent"], count="n")
        .unionByName(unmatched)
        .select(
            "text_key",
            "n_copies",
            F.col("size").alias("n_shingles"),
            F.col("n").alias("group_size"),
            F.col("leader.first_key").alias("component_id"),
            (F.col("leader.text_key") == F.col("text_key")).alias("is_leader"),
        )
    )
