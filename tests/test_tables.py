"""Tests for append-only tables, updatable tables and file sinks."""

from datetime import datetime, timezone
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F

from quayside import Table, UpdatableTable
from quayside.sinks.files import put_files, write_files
from quayside.storage import Journal, scratch_folder, new_scratch_path
from tests.compare import assert_rows_equal, get_scanned_files


def create_key_value_df(spark, values):
    return spark.sql(
        f"SELECT int(k), string(v) FROM VALUES {values} AS t(k, v)"
    ).coalesce(1)


def greatest_value(rows):
    return rows.groupBy("k").agg(F.max("v").alias("v"))


@pytest.mark.parametrize("partition_by", [(), ["k"]])
@pytest.mark.parametrize("kind", [Table, UpdatableTable])
def test_create_leaves_existing_table_unchanged(spark, target, kind, partition_by):
    df = create_key_value_df(spark, "(1, 'a'), (NULL, 'b')")
    kind(spark, target, partition_by).create(df.schema)
    table = kind(spark, target)
    assert_rows_equal(table.read(), [])
    table.append(df.select("v", "k"))
    table.create(spark.range(0).schema)
    assert_rows_equal(table.read(), [(1, "a"), (None, "b")])
    assert bool(list(Path(target).rglob("k=1"))) == bool(partition_by)


@pytest.mark.parametrize("partition_by", [None, "v"])
def test_externally_written_table_keeps_partition_layout(spark, target, partition_by):
    create_key_value_df(spark, "(1, 'a')").write.parquet(
        target, partitionBy=partition_by
    )
    Table(spark, target).insert_first(
        create_key_value_df(spark, "(1, 'x'), (2, 'b')"), ["k"]
    )
    assert_rows_equal(spark.read.parquet(target), [(1, "a"), (2, "b")])


@pytest.mark.parametrize(
    ("null_safe", "again"), [(True, []), (False, [(None, "again")])]
)
def test_insert_new_appends_all_unmatched_rows_without_updates(
    either_spark, target, null_safe, again
):
    table = Table(either_spark, target)
    table.append(create_key_value_df(either_spark, "(1, 'a'), (1, 'a'), (NULL, 'n')"))
    batch_df = create_key_value_df(
        either_spark, "(1, 'changed'), (NULL, 'again')" + ", (2, 'b')" * 9
    )
    table.insert_new(batch_df, ["k"], null_safe=null_safe)
    assert_rows_equal(
        table.read(), [(1, "a"), (1, "a"), (None, "n"), *[(2, "b")] * 9, *again]
    )


def test_next_write_does_not_commit_failed_job_output(spark, target):
    table = Table(spark, target)
    df = create_key_value_df(spark, "(1, 'a')")
    table.create(df.schema)
    df.write.parquet(f"{target}/_temporary/0/task_20240101_0001_m_000000")
    table.insert_first(df, ["k"])
    assert_rows_equal(table.read(), [(1, "a")])


def test_append_rejects_extra_columns(spark, target):
    table = Table(spark, target)
    table.append(create_key_value_df(spark, "(1, 'a')"))
    with pytest.raises(ValueError, match="extra"):
        table.append(
            create_key_value_df(spark, "(2, 'b')").withColumn("extra", F.lit(1))
        )


def test_updatable_table_cannot_be_read_as_plain_parquet(spark, target):
    UpdatableTable(spark, target).append(create_key_value_df(spark, "(1, 'a')"))
    assert_rows_equal(Table(spark, target).read(), [(1, "a")])
    with pytest.raises(AnalysisException):
        spark.read.parquet(target)


@pytest.mark.parametrize("kind", [Table, UpdatableTable])
def test_merge_rewrites_only_partitions_with_matching_keys(large_spark, target, kind):
    table = kind(large_spark, target, ["v"])
    table.append(
        create_key_value_df(large_spark, "(1, 'a b%/:'), (2, 'c d%/:'), (NULL, NULL)")
    )
    snapshot_df = table.read()
    table.merge(
        create_key_value_df(large_spark, "(1, 'x'), (NULL, 'y'), (3, 'z')"),
        ["k"],
        greatest_value,
    )

    assert_rows_equal(table.read(), [(1, "x"), (2, "c d%/:"), (None, "y"), (3, "z")])
    assert len(get_scanned_files(table.read()) & get_scanned_files(snapshot_df)) == 1
    assert table.superseded_files().count() == 2
    assert_rows_equal(snapshot_df, [(1, "a b%/:"), (2, "c d%/:"), (None, None)])


def test_merge_combines_only_rows_with_matching_keys(large_spark, target):
    table = UpdatableTable(large_spark, target)
    table.append(large_spark.range(1_000).selectExpr("int(id) AS k", "'a' AS v"))
    input_row_counts = []

    def combine(rows):
        input_row_counts.append(rows.count())
        return greatest_value(rows)

    table.merge(
        create_key_value_df(large_spark, "(0, 'b'), (999, 'b')"), ["k"], combine
    )
    assert input_row_counts == [4]
    assert_rows_equal(
        table.read(), [(k, "b" if k in (0, 999) else "a") for k in range(1_000)]
    )


def test_merge_preserves_duplicates_of_unmatched_keys_at_any_table_size(
    either_spark, target
):
    table = Table(either_spark, target)
    table.append(create_key_value_df(either_spark, "(1, '1'), (1, '2'), (2, '1')"))
    table.merge(create_key_value_df(either_spark, "(2, '5')"), ["k"], greatest_value)
    assert_rows_equal(table.read(), [(1, "1"), (1, "2"), (2, "5")])


def test_uncommitted_rows_are_not_visible(spark, target):
    table = Table(spark, target, ["k"])
    table.append(create_key_value_df(spark, "(1, 'a')"))
    with pytest.raises(RuntimeError), table.appending(
        create_key_value_df(spark, "(1, 'lost')")
    ):
        raise RuntimeError("power cut")
    table.append(create_key_value_df(spark, "(1, 'b')"), "next")
    assert_rows_equal(table.read(), [(1, "a"), (1, "b")])
    assert table.superseded_files().count() == 1


def test_externally_written_table_rejects_empty_partition_value(spark, target):
    create_key_value_df(spark, "(1, 'a')").write.parquet(target, partitionBy="v")
    with pytest.raises(PySparkException, match="cannot hold an empty v"):
        Table(spark, target).append(create_key_value_df(spark, "(2, '')"))


def test_insert_new_matches_keys_against_filtered_target(spark, target):
    table = Table(spark, target)
    table.append(create_key_value_df(spark, "(1, 'old'), (2, 'new')"))
    table.insert_new(
        create_key_value_df(spark, "(1, 'x'), (2, 'x')"),
        ["k"],
        among=F.col("v") == "new",
    )
    assert_rows_equal(table.read(), [(1, "old"), (2, "new"), (1, "x")])


def test_replace_deletes_keys_without_replacement_rows(either_spark, target):
    table = UpdatableTable(either_spark, target)
    table.append(
        create_key_value_df(either_spark, "(1, 'a'), (1, 'b'), (2, 'c'), (NULL, 'd')")
    )
    keys_df = create_key_value_df(either_spark, "(1, ''), (NULL, '')").select("k")
    table.replace(keys_df, create_key_value_df(either_spark, "(1, 'z')"))
    assert_rows_equal(table.read(), [(1, "z"), (2, "c")])


def test_writes_are_atomic_and_idempotent_by_token(spark, target):
    table = UpdatableTable(spark, target)
    for token in ("first", "first", "second"):
        table.append(create_key_value_df(spark, "(1, 'a')"), token)
    with pytest.raises(PySparkException, match="power cut"):
        table.rewrite(
            lambda rows: rows.withColumn("v", F.raise_error("power cut").cast("string"))
        )
    table.compact()
    table.append(create_key_value_df(spark, "(1, 'a')"), "second")
    assert_rows_equal(table.read(), [(1, "a")] * 2)


def test_compaction_merges_files_within_partitions_and_retains_originals(spark, target):
    table = UpdatableTable(spark, target, ["k"])
    table.create(create_key_value_df(spark, "(1, 'a')").schema)
    assert table.compact() == 0
    table.append(create_key_value_df(spark, "(1, 'a'), (2, 'b'), (NULL, 'c')"))
    table.append(create_key_value_df(spark, "(1, 'd'), (NULL, 'e')"))
    original_files = set(Path(target).rglob("*.parquet"))

    assert (table.compact(), table.compact()) == (4, 0)
    assert len(get_scanned_files(table.read())) == 3
    assert original_files < set(Path(target).rglob("*.parquet"))
    assert_rows_equal(
        table.read(), [(1, "a"), (2, "b"), (None, "c"), (1, "d"), (None, "e")]
    )


def test_write_files_preserves_bytes_and_modification_time(spark, landing):
    files_df = spark.sql(
        "SELECT *, TIMESTAMP_NTZ '2020-03-08 02:30:00' AS modified_at "
        "FROM VALUES ('a b/c.gz', X'00FF0D0A'), ('empty', X'') AS t(name, content)"
    )
    results_df = write_files(files_df, str(landing))
    assert_rows_equal(
        results_df.select("name", "n_bytes"), [("a b/c.gz", 4), ("empty", 0)]
    )
    contents_by_name = {
        path.name: path.read_bytes() for path in landing.rglob("*") if path.is_file()
    }
    assert contents_by_name == {"c.gz": b"\x00\xff\r\n", "empty": b""}
    expected_mtime = datetime(2020, 3, 8, 2, 30, tzinfo=timezone.utc)
    assert (landing / "empty").stat().st_mtime == expected_mtime.timestamp()


@pytest.mark.parametrize("write", [put_files, write_files])
def test_large_files_are_written_in_bounded_arrow_batches(
    spark, landing, monkeypatch, write
):
    repeat_counts = [0, 1 << 19, 3_000_001, 1, *range(400_000, 400_008)]
    files_df = spark.range(0, 1, 1, 1).select(
        F.explode(F.lit(repeat_counts)).alias("n")
    )
    files_df = files_df.selectExpr(
        "string(n) AS name", "repeat(if(n % 2 = 0, 'a€', 'aø'), n) AS content"
    )
    original_map_in_arrow = type(files_df).mapInArrow

    def check_batch_size(batch):
        if batch.nbytes > 5 << 20:
            raise ValueError(f"a batch of {batch.nbytes} bytes")
        return batch

    def map_with_size_check(rows, func, schema):
        return original_map_in_arrow(
            rows, lambda batches: func(map(check_batch_size, batches)), schema
        )

    monkeypatch.setattr(type(files_df), "mapInArrow", map_with_size_check)
    results_df = write(files_df, str(landing))
    expected = {str(n): (("aø" if n % 2 else "a€") * n).encode() for n in repeat_counts}
    assert {path.name for path in landing.iterdir()} == expected.keys()
    assert all(
        (landing / name).read_bytes() == content for name, content in expected.items()
    )
    if write is write_files:
        assert_rows_equal(
            results_df, [(name, len(content)) for name, content in expected.items()]
        )


@pytest.mark.parametrize(
    "name", ["../outside", "/absolute", "a/../../b", "_hidden", ""]
)
def test_write_files_rejects_path_traversal_and_hidden_names(spark, landing, name):
    files_df = spark.range(1).select(
        F.lit(name).alias("name"), F.lit("x").alias("content")
    )
    with pytest.raises(PySparkException, match="not a visible name"):
        write_files(files_df, str(landing))


def test_journal_returns_latest_record(spark, target):
    assert Journal(spark, target).latest() is None
    for i in range(11):
        Journal(spark, target).append({"ø": i})
    assert Journal(spark, target).latest() == {"ø": 10}


def test_scratch_folder_removes_only_its_own_directory_on_error(spark):
    other_dir = Path(new_scratch_path(spark, "other"))
    other_dir.mkdir(parents=True)
    with pytest.raises(RuntimeError), scratch_folder(spark, "scratch") as scratch_dir:
        Path(scratch_dir, "file").touch()
        raise RuntimeError("power cut")
    assert other_dir.exists() and not Path(scratch_dir).exists()


def test_scratch_path_uses_checkpoint_dir_and_requires_it_on_cluster(spark):
    assert new_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=cluster_context), "x")
