"""Tests for lossless round trips through text file formats."""

from pyspark.sql import functions as F

from quayside.sources.exact_text import READ_OPTIONS, WRITE_OPTIONS


def test_large_csv_round_trips_with_parallel_read(spark, target):
    remark = F.lit(["two\nlines", "", None, ' "padded" '])[F.expr("int(id % 4)")]
    input_df = spark.range(0, 250_000, 1, 1).withColumn("remark", remark)
    input_df.write.save(target, "csv", **WRITE_OPTIONS["csv"])
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 1 << 20)
    actual_df = session.read.load(target, "csv", input_df.schema, **READ_OPTIONS["csv"])
    unchanged_df = actual_df.filter(F.col("remark").eqNullSafe(remark))
    partition_sizes = [
        n for _, n in unchanged_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 250_000 and max(partition_sizes) <= 100_000
