from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quayside.llm.sharding import FeistelPermutation, assign_shards, write_shards
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    create_documents_df,
    with_conflicting_columns,
)


@pytest.mark.parametrize("size", [1, 2, 3, 5, 16, 17, 101, 4097])
def test_permutation_is_bijective_and_round_trips(spark, size):
    permutation = FeistelPermutation(size, seed=7)
    permuted_df = spark.range(size).withColumn(
        "position", permutation.position(F.col("id"))
    )
    rows = permuted_df.withColumn(
        "back", permutation.number(F.col("position"))
    ).collect()
    assert sorted(row.position for row in rows) == list(range(size))
    assert all(row.back == row.id for row in rows)


def test_permutation_does_not_overflow_at_a_trillion_rows(spark):
    permutation = FeistelPermutation(10**12 + 7)
    permuted_df = spark.range(10**12 - 50, 10**12 + 7).withColumn(
        "p", permutation.position(F.col("id"))
    )
    assert (
        permuted_df.filter(permutation.number(F.col("p")) == F.col("id")).count() == 57
    )


def test_permutation_is_uncorrelated_with_input_order(spark):
    permuted_df = spark.range(5000).withColumn(
        "p", FeistelPermutation(5000).position(F.col("id"))
    )
    assert abs(permuted_df.corr("id", "p")) < 0.05


def test_slots_are_contiguous_with_null_and_duplicate_keys(spark):
    texts = [*EDGE_CASE_TEXTS, "long " * 400_000] + ["copy"] * 93
    docs_df = with_conflicting_columns(
        create_documents_df(spark, texts, [None, None, 1, 1, *[2] * 99]), "shard"
    )
    sharded_df = assign_shards(docs_df, 4)
    assert sharded_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
        "row_no",
        "shard",
        "slot",
    ]
    rows = sharded_df.collect()
    assert Counter(row.text for row in rows) == Counter(texts)
    assert sorted((row.slot, row.shard) for row in rows) == [
        divmod(p, 4) for p in range(103)
    ]


def test_shard_assignment_depends_on_seed_but_not_partitioning(spark):
    docs_df = create_documents_df(
        spark, [f"text {n}" for n in range(200)], [n // 2 for n in range(200)]
    )
    expected = sorted(assign_shards(docs_df, 3).collect())
    assert sorted(assign_shards(docs_df.repartition(7), 3).collect()) == expected
    assert sorted(assign_shards(docs_df, 3, seed=1).collect()) != expected


def test_order_by_column_names_are_case_insensitive(spark):
    docs_df = create_documents_df(spark, ["b", "c", "a"], [2, 3, 1]).toDF(
        "DOC_ID", "text"
    )
    sharded_df = assign_shards(docs_df, 2).orderBy("row_no")
    assert [row.text for row in sharded_df.collect()] == ["a", "b", "c"]


def test_plan_has_no_python_udfs(spark):
    plan = (
        assign_shards(spark.range(9), 2, order_by=["id"])
        ._jdf.queryExecution()
        .toString()
    )
    assert "Python" not in plan and "Arrow" not in plan


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(100), 2, order_by=["id"]), str(tmp_path / "out")
    )
    files = sorted((tmp_path / "out" / "shard=1").glob("*.parquet"))
    assert [s for file in files for s in pq.read_table(file)["slot"].to_pylist()] == [
        *range(50)
    ]


def test_empty_input_has_no_shards(spark):
    assert assign_shards(create_documents_df(spark, []), 16).count() == 0
