"""Operator tests against brute-force results on skewed data (one key has at least 1/3 of rows)."""

import math
import re
from datetime import date
from itertools import accumulate
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quayside import deduplicate
from quayside.operators.hot_keys import HotKeys
from quayside.operators.joins import prefilter_by_keys, lookup_join, screen
from quayside.operators.key_summary import PersistedBloomFilter
from quayside.operators.running import with_running_aggregates
from quayside.operators.timeline import as_of_join, count_in_ranges
from quayside.plans.periods import merge_ranges
from quayside.settings import BROADCAST_KEYS, SMALL_TABLE_BYTES
from tests.compare import (
    assert_rows_equal,
    get_physical_plan,
    collect_rows,
    count_shuffled_rows,
)

KEYS = [None, 0, 0, 0, 0, 1, 2, *range(3, 8)]


def create_numeric_df(spark, column_names, rows):
    columns = [pa.array(values, pa.int64()) for values in zip(*rows)]
    return spark.createDataFrame(pa.table(columns, column_names.split()))


def max_partition_fraction(df):
    sizes = [n for _, n in collect_rows(df.groupBy(F.spark_partition_id()).count())]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize(
    ("arguments", "survivor"),
    [
        ({"order_by": ["t"]}, (None, None, 5)),
        ({"order_by": ["v"], "keep": "last"}, (None, 1, 9)),
        ({}, (None, 2, None)),
    ],
)
def test_deduplicate_keeps_one_intact_row_per_key(spark, arguments, survivor):
    df = create_numeric_df(
        spark, "k t v", [(None, 1, 9), (None, 2, None), (None, None, 5), (0, 0, 0)]
    )
    assert_rows_equal(deduplicate(df, ["k"], **arguments), [survivor, (0, 0, 0)])


def test_float_keys_are_compared_by_value_and_preserved(spark):
    df = spark.sql(
        "SELECT double(x), _n FROM VALUES ('-0.0', 1), ('0.0', 2), ('NaN', 3), ('NaN', 4) t(x, _n)"
    )
    actual = {n: x for x, n in collect_rows(deduplicate(df, order_by=["_n"]))}
    assert set(actual) == {1, 3} and math.copysign(1, actual[1]) == -1
    assert_rows_equal(deduplicate(df, seen=df.filter("_n IN (2, 4)")), [])


def test_deduplicate_supports_key_only_rows_and_unorderable_values(spark):
    df = spark.range(4).selectExpr("id div 2 AS k", "map('a', id div 2) AS m")
    assert_rows_equal(deduplicate(df.select("k")), [(0,), (1,)])
    assert_rows_equal(deduplicate(df, ["k"]), [(0, [("a", 0)]), (1, [("a", 1)])])


def test_deduplicate_shuffles_once_and_reads_only_target_key_columns(spark, target):
    df = spark.range(9).selectExpr("id AS a", "string(id) AS b", "id AS payload")
    df.write.parquet(target)
    plan = get_physical_plan(
        deduplicate(df, ["a", "b"], seen=spark.read.parquet(target))
    )
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 1
    assert "Join" not in plan and "ReadSchema: struct<a:bigint,b:string>" in plan


@pytest.mark.parametrize("has_memory", [True, False])
@pytest.mark.parametrize(
    "columns", [["0 AS k", "id"], ["0 AS k"], ["double(id % 1) AS k"]]
)
def test_each_task_shuffles_one_row_per_key(spark, target, columns, has_memory):
    spark.range(0, 10_000, 1, 4).selectExpr(*columns).write.parquet(target)
    duplicates_df = spark.read.parquet(target)
    deduped_df = deduplicate(
        duplicates_df, ["k"], seen=duplicates_df if has_memory else None
    )
    assert 0 < count_shuffled_rows(deduped_df) <= (8 if has_memory else 4)


def test_keys_match_across_numeric_types(either_spark):
    int_df = either_spark.range(20).selectExpr("int(id % 2) AS k")
    bigint_df = either_spark.range(1).selectExpr("id AS k")
    assert_rows_equal(
        deduplicate(int_df, seen=bigint_df.union(either_spark.range(5, 99))), [(1,)]
    )
    assert_rows_equal(lookup_join(int_df, bigint_df, ["k"], "inner"), [(0,)] * 10)


@pytest.mark.parametrize(
    ("limit", "expected"), [(3, [3, 6, None]), (2, [3, 4, 5, 6, None])]
)
def test_broadcasts_batch_only_when_count_is_within_threshold(
    spark, target, limit, expected
):
    session = spark.newSession()
    session.conf.set(SMALL_TABLE_BYTES.key, 0)
    session.conf.set(BROADCAST_KEYS.key, limit)
    keys_df = session.range(30).selectExpr("nullif(id, 0) AS k")
    keys_df.write.parquet(target)
    result_df = prefilter_by_keys(
        session.read.parquet(target), keys_df.filter("k IS NULL OR k IN (3, 6)"), ["k"]
    )
    assert_rows_equal(result_df, [(key,) for key in expected])
    assert "GreaterThanOrEqual(k,3)" in get_physical_plan(result_df)
    assert ("Broadcast" in get_physical_plan(result_df)) == (limit == 3)


def test_screen_prunes_partitions_to_batch_dates(spark, target):
    session = spark.newSession()
    session.conf.set(BROADCAST_KEYS.key, 0)
    days_df = session.range(9).selectExpr(
        "id", "DATE '2023-12-31' + int(nullif(id, 0)) AS day"
    )
    days_df.write.parquet(target, partitionBy="day")
    candidates_df, unmatched_df = screen(
        session.read.parquet(target), days_df.filter("id IN (0, 3, 6)"), ["day"]
    )
    assert_rows_equal(
        candidates_df, [(0, None), (3, date(2024, 1, 3)), (6, date(2024, 1, 6))]
    )
    assert (
        re.search(r"PartitionFilters: .* IN \(2024", get_physical_plan(candidates_df))
        and unmatched_df.count() == 6
    )


def test_screen_splits_table_without_shuffling_it(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_KEYS.key, 2_000)
    target_df = session.range(200_000).selectExpr("id", "string(nullif(id, 0)) AS k")
    batch_df = target_df.filter("id % 100 = 0")
    candidates_df, unmatched_df = screen(target_df, batch_df, ["k"])
    assert unmatched_df.filter("id % 100 = 0").isEmpty()
    assert candidates_df.count() + unmatched_df.count() == 200_000
    assert candidates_df.count() < 2_000 + 200_000 / 25
    assert count_shuffled_rows(candidates_df) < 2_000


@pytest.mark.parametrize("null_safe", [True, False])
def test_lookup_join(either_spark, null_safe):
    rows = [(key, 1) for key in KEYS * 5 + [9]]
    values = {None: 10, 0: 11, 1: 12, 9: 13, 99: 14}
    lookup_df = create_numeric_df(either_spark, "k v", values.items())
    joined_df = lookup_join(
        create_numeric_df(either_spark, "k x", rows),
        lookup_df,
        ["k"],
        null_safe=null_safe,
    )
    expected = [
        (k, x, values.get(k) if null_safe or k is not None else None) for k, x in rows
    ]
    assert_rows_equal(joined_df, expected)


def test_shuffle_lookup_join_spreads_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    skewed_df = session.range(0, 400_000, 1, 32).selectExpr(
        "if(id % 2 = 0, 0, id) AS k"
    )
    joined_df = lookup_join(
        skewed_df, session.range(400_000).selectExpr("id AS k"), ["k"], "inner"
    )
    assert len(HotKeys.find(skewed_df, ["k"]).hashes) == 1
    assert max_partition_fraction(joined_df) < 0.25


@pytest.mark.parametrize("include_current", [True, False])
def test_running_sums_accumulate_across_hot_key_slices(either_spark, include_current):
    rng = Random(1)
    rows = [(rng.choice([*KEYS, time]), time, rng.randrange(9)) for time in range(300)]
    expected = []
    for key in {row[0] for row in rows}:
        key_rows = [row for row in rows if row[0] == key]
        sums = list(accumulate(value for _, _, value in key_rows))
        sums = sums if include_current else [None, *sums]
        expected += [(*row, total) for row, total in zip(key_rows, sums)]
    df = create_numeric_df(either_spark, "k t v", rows)
    hot_keys = HotKeys.find(df, ["k"])
    total = {"total": F.col("v")}
    assert_rows_equal(
        with_running_aggregates(
            df, hot_keys, ["t"], F.sum, total, include_current=include_current
        ),
        expected,
    )


def test_as_of_join(either_spark):
    rng, times = Random(2), [None, *range(12)]
    rows = [(rng.choice(KEYS), rng.choice(times)) for _ in range(200)]
    versions = [(rng.choice(KEYS), rng.choice(times), rank) for rank in range(40)] * 2

    def get_version_as_of(key, time):
        candidates = [
            (t, rank)
            for k, t, rank in versions
            if k == key and None not in (k, t, time)
        ]
        return max(
            (version for version in candidates if version[0] <= time), default=None
        )

    left_df = create_numeric_df(either_spark, "k t", rows)
    right_df = create_numeric_df(either_spark, "k at rank", versions)
    joined_df = as_of_join(left_df, right_df, ["k"], "t", ["at", "rank"])
    assert_rows_equal(
        joined_df, [(key, time, get_version_as_of(key, time)) for key, time in rows]
    )


def test_count_in_ranges(either_spark):
    rng = Random(3)
    points = [(rng.choice(KEYS), rng.choice([None, *range(20)])) for _ in range(300)]
    ranges = [
        (i, rng.choice(KEYS), rng.randrange(20), rng.randrange(22)) for i in range(80)
    ]
    expected = []
    for range_id, key, start, end in ranges:
        matches = [
            t for k, t in points if k == key and None not in (k, t) and start <= t < end
        ]
        expected.append((range_id, key, start, end, len(matches), len(set(matches))))
    left_df = create_numeric_df(either_spark, "id k s e", ranges)
    right_df = create_numeric_df(either_spark, "k t", points)
    assert_rows_equal(
        count_in_ranges(left_df, right_df, ["k"], "s", "e", "t"), expected
    )


def test_merge_ranges_combines_overlapping_and_adjacent_ranges(either_spark):
    rng = Random(4)
    starts = [(rng.choice(KEYS), rng.randrange(150)) for _ in range(120)] * 2
    ranges = [(key, start, start + rng.randint(1, 4)) for key, start in starts]
    df = create_numeric_df(either_spark, "k s e", ranges)
    periods = collect_rows(merge_ranges(df, ["k"], "s", "e", F.count("*")))

    covered = {(key, time) for key, start, end in ranges for time in range(start, end)}
    assert sum(end - start for _, start, end, _ in periods) == len(covered)
    for key, start, end, n_ranges in periods:
        assert all((key, time) in covered for time in range(start, end))
        assert (key, start - 1) not in covered and (key, end) not in covered
        assert n_ranges == sum(k == key and start <= s < end for k, s, _ in ranges)


def test_bloom_filter_is_compact_and_has_no_false_negatives(spark, target):
    keys_df = spark.range(200_000).selectExpr(
        "id", "nullif(id % 7, 0) AS a", "string(id div 7) AS b"
    )
    PersistedBloomFilter(spark, target).build(keys_df.filter("id < 100000"), ["a", "b"])
    result_df = PersistedBloomFilter(spark, target).screen(keys_df)
    positive_counts = dict(
        collect_rows(
            result_df.groupBy(F.col("id") < 100_000).agg(F.count_if("maybe_seen"))
        )
    )
    assert positive_counts[True] == 100_000 and positive_counts[False] < 1_000
    assert (
        sum(path.stat().st_size for path in Path(target).rglob("*.parquet"))
        < 2 * 100_000
    )
    with pytest.raises(ValueError, match="types"):
        PersistedBloomFilter(spark, target).screen(
            keys_df.withColumn("a", F.col("a").cast("int"))
        )
