"""Schema drift detection for delimited files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.delimited import split_fields_sql
from quayside.operators.joins import lookup_join
from quayside.sources.delimited import (
    HEADER_COLUMN,
    RECORDS_COLUMN,
    unpivot_records,
    split_files,
)
from quayside.storage import materialize


def detect_header_drift(
    files: DataFrame,
    expected_columns: Sequence[str],
    delimiter: str = ",",
    text: str = "file_text",
) -> DataFrame:
    """Compare each file with ``expected_columns``, replacing its text with drift metrics.

    Adds ``missing_columns``, ``extra_columns``, ``reordered``, ``n_records`` and ``n_ragged``, the
    number of records with more or fewer fields than their header. Requires no shuffle.
    """
    expected = F.lit(list(expected_columns))
    header = F.col(HEADER_COLUMN)
    is_ragged = (
        f"size({split_fields_sql('record', delimiter)}) != size({HEADER_COLUMN})"
    )
    metrics = {
        "missing_columns": F.array_except(expected, header),
        "extra_columns": F.filter(
            header, lambda name: ~F.array_contains(expected, name)
        ),
        "reordered": F.array_intersect(header, expected)
        != F.array_intersect(expected, header),
        "n_records": F.size(RECORDS_COLUMN).cast("bigint"),
        "n_ragged": F.expr(
            f"bigint(size(filter({RECORDS_COLUMN}, record -> {is_ragged})))"
        ),
    }
    return (
        split_files(files, delimiter, text)
        .withColumns(metrics)
        .drop(HEADER_COLUMN, RECORDS_COLUMN)
    )


def suggest_renames(
    records: DataFrame, pinned_columns: Sequence[str], min_similarity: float = 0.75
) -> DataFrame:
    """Match each header name not in ``pinned_columns`` to the pinned column it most likely replaces.

    Each column is profiled by the distribution of a few features of its values. ``similarity`` is
    the Bhattacharyya coefficient of two such distributions, from 0 to 1. A renamed column should
    not co-occur with its old name, so similarity is discounted by ``together``, the fraction of the
    new column's values from files that also have the pinned column. ``is_rename`` is true if the
    discounted score is at least ``min_similarity``. All-null columns cannot be scored and are
    omitted.
    """
    pinned_names = list(pinned_columns)
    feature_counts = materialize(_count_value_features(records, pinned_names), "traits")
    name, count = F.col("column_name"), F.col("count")
    # Pivot the pinned columns into arrays so each feature value joins to at most one row.
    pinned_counts = _conditional_sums(
        [name == pinned_name for pinned_name in pinned_names]
    )
    cooccurrence_counts = _conditional_sums(
        [F.col("beside")[index] for index in range(len(pinned_names))]
    )
    pinned_profiles = feature_counts.groupBy("trait", "value").agg(
        pinned_counts.alias("known")
    )
    new_profiles = (
        feature_counts.filter(~name.isin(pinned_names))
        .groupBy("column_name", "trait", "value")
        .agg(F.sum(count).alias("count"), cooccurrence_counts.alias("beside"))
    )
    scores = [
        _rename_score(index, pinned_name)
        for index, pinned_name in enumerate(pinned_names)
    ]
    return (
        lookup_join(new_profiles, pinned_profiles, ["trait", "value"])
        .withColumn("totals", feature_counts.agg(pinned_counts).scalar())
        .groupBy(name.alias("new_name"))
        .agg(
            F.sum(F.when(F.col("trait") == 0, count)).alias("n_values"),
            F.array_max(F.array(*scores)).alias("best"),
        )
        .select(
            *(
                "new_name",
                "best.pinned_name",
                "n_values",
                "best.similarity",
                "best.together",
            ),
            (F.col("best.score") >= min_similarity).alias("is_rename"),
        )
    )


def _count_value_features(
    records: DataFrame, pinned_columns: Sequence[str]
) -> DataFrame:
    """Count non-null values by column, co-occurring pinned columns (``beside``) and feature.

    The features are a value's pattern of letters, digits and symbols, its length and first digit.
    """
    pattern = F.regexp_replace(F.regexp_replace("text", r"\p{L}+", "a"), "[0-9]", "9")
    features = [
        pattern,
        F.length("text").cast("string"),
        F.regexp_extract("text", "[0-9]", 0),
    ]
    pinned_in_header = F.array(
        *(F.array_contains(HEADER_COLUMN, name) for name in pinned_columns)
    )
    return (
        unpivot_records(records.withColumn("beside", pinned_in_header))
        .filter("text IS NOT NULL")
        .select(
            "column_name",
            "beside",
            F.posexplode(F.array(*features)).alias("trait", "value"),
        )
        .groupBy("column_name", "beside", "trait", "value")
        .count()
    )


def _conditional_sums(conditions: Sequence[Column]) -> Column:
    return F.array(
        *(
            F.sum(F.when(condition, F.col("count")).otherwise(0))
            for condition in conditions
        )
    )


def _rename_score(index: int, pinned_name: str) -> Column:
    """Build the aggregate expression that scores a new column as a rename of ``pinned_name``."""
    count = F.col("count")
    pinned_frequency = F.zeroifnull(
        F.try_divide(F.col("known")[index], F.col("totals")[index])
    )
    similarity = F.round(
        F.sum(F.sqrt(count * pinned_frequency)) / F.sqrt(F.sum(count)), 6
    )
    cooccurrence_rate = F.sum(F.col("beside")[index]) / F.sum(count)
    return F.struct(
        (similarity * (1 - cooccurrence_rate)).alias("score"),
        similarity.alias("similarity"),
        F.lit(pinned_name).alias("pinned_name"),
        cooccurrence_rate.alias("together"),
    )
