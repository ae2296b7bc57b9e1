from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quayside.llm import repeats


@pytest.mark.parametrize("fan_out", [4096, 3])
def test_finds_duplicates_and_spreads_hot_key_across_partitions_for_any_fan_out(
    spark, monkeypatch, fan_out
):
    monkeypatch.setattr(repeats, "_FAN_OUT", fan_out)
    session = spark.newSession()
    session.conf.set(repeats.TASK_VALUES.key, 1200)
    skewed_key_sql = (
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 5 = 0 THEN id % 3000 ELSE id END"
    )
    df = session.range(0, 6000, 1, 3).selectExpr(
        f"xxhash64({skewed_key_sql}) AS hash", "id"
    )

    def extract_records(batch):
        return np.array_split(np.stack(batch.columns), 9, axis=1)

    duplicates = repeats.find_duplicate_records(df, extract_records, df.columns, 6000)
    duplicates = duplicates.select("hash", "id", F.spark_partition_id()).collect()
    hash_counts = Counter(row.hash for row in df.collect())
    assert sorted(row[:2] for row in duplicates) == sorted(
        r for r in df.collect() if hash_counts[r[0]] > 1
    )
    assert max(Counter(row[2] for row in duplicates).values()) < 1000
