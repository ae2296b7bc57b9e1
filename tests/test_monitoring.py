"""Tests for key discovery, rename suggestions and the lateness model against known results."""

from fractions import Fraction
from itertools import combinations
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quayside.monitoring import keys
from quayside.monitoring.arrivals import LatenessModel
from quayside.monitoring.drift import suggest_renames
from quayside.sources.delimited import split_records
from tests.compare import assert_rows_equal, collect_rows


@pytest.mark.parametrize("guess", [None, 0, 10**9])
def test_minimal_keys_are_exact_regardless_of_cardinality_estimates(
    spark, monkeypatch, guess
):
    rng = Random(5)
    sizes = {"a": 2, "b.x": 9, "c": 40, "d": 40}
    columns = {name: rng.choices([None, *range(n)], k=150) for name, n in sizes.items()}
    subsets = [subset for size in range(1, 5) for subset in combinations(sizes, size)]
    counts = {
        subset: len(set(zip(*(columns[name] for name in subset)))) for subset in subsets
    }
    total = counts[tuple(sizes)]
    candidates = [
        subset for subset in subsets if counts[subset] >= Fraction(9, 10) * total
    ]
    expected = [
        (s, counts[s], total)
        for s in candidates
        if not any(set(o) < set(s) for o in candidates)
    ]
    if guess is not None:
        monkeypatch.setattr(
            keys, "_estimate", lambda _, sets: dict.fromkeys(sets, guess)
        )

    df = spark.createDataFrame(pa.table(columns))
    assert_rows_equal(keys.find_minimal_keys(df.union(df), list(sizes)), expected)


def test_matches_renamed_columns_in_held_out_files(spark):
    rng = Random(6)
    generators = {
        "id": lambda: str(rng.randrange(10**8, 10**9)),
        "count": lambda: str(rng.randrange(500)),
        "price": lambda: f"{rng.uniform(1, 99):.2f}",
        "day": lambda: f"2024-01-{rng.randrange(10, 29)}",
        "mode": lambda: rng.choice(["road", "rail", "by air"]),
    }

    def generate_csv(header):
        records = [
            ",".join(generators[kind]() for kind in header.values()) for _ in range(200)
        ]
        return "\n".join([",".join(header), *records])

    renamed = {f"new{i}": name for i, name in enumerate(generators)}
    unchanged = {name: name for name in generators}
    texts = [
        generate_csv(unchanged),
        generate_csv(renamed),
        generate_csv({**unchanged, "second price": "price"}),
    ]
    files_df = spark.createDataFrame(pa.table({"file_text": texts}))
    result_df = suggest_renames(split_records(files_df), list(generators))
    assert (
        dict(
            collect_rows(
                result_df.filter("is_rename").select("new_name", "pinned_name")
            )
        )
        == renamed
    )


def test_lateness_model_learns_both_effects_and_handles_unseen_values(spark):
    df = spark.range(40_000).selectExpr(
        "id % 4 AS source",
        "int(id % 5 = 0) AS trait",
        "0.1D + 0.1 * source + 0.4 * trait AS truth",
    )
    training_df = df.withColumn("u", F.rand(1))
    model = LatenessModel.fit(training_df, "source", "trait", F.expr("u < truth"))
    errors_df = model.predict(df.distinct()).select(
        F.abs(F.col("p_late") - F.col("truth"))
    )
    assert max(collect_rows(errors_df))[0] < 0.03
    unseen_df = model.predict(spark.sql("SELECT 99L AS source, int(NULL) AS trait"))
    assert unseen_df.first().p_late == pytest.approx(0.33, abs=0.02)


def test_lateness_probability_is_half_without_training_data(spark):
    df = spark.sql("SELECT 'a' AS source, 1 AS trait")
    model = LatenessModel.fit(df.filter("false"), "source", "trait", F.lit(True))
    assert_rows_equal(model.predict(df), [("a", 1, 0.5)])


def test_finds_minimal_keys_among_many_candidates(spark):
    unique_exprs = [f"id + {i} AS u{i}" for i in range(11)]
    df = spark.range(100).selectExpr(
        *unique_exprs, "id % 10 AS a", "id div 10 AS b", "0 AS c"
    )
    result_df = keys.find_minimal_keys(df, df.columns).select("key_columns")
    assert_rows_equal(result_df, [(["a", "b"],), *(([f"u{i}"],) for i in range(11))])
