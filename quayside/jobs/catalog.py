"""Catalog jobs that preview the initial load and serving view of feeds awaiting onboarding."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.names import METADATA_PREFIX, clean_name_expr
from quayside.jobs.archive import read_archive
from quayside.operators.joins import lookup_join
from quayside.serving.types import FALLBACK_TYPE, SERVING_TYPES


def clean_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored name of every column, flagging those that come out empty or collide.

    A load refuses such names, so they are best raised with the sender beforehand. Names collide
    within a feed if they differ in case only.
    """
    collision_key = ["feed_id", "folded"]
    columns = (
        read_archive(spark, data_dir, "feed_columns")
        .select(
            "column_id",
            "feed_id",
            "raw_name",
            clean_name_expr(F.col("raw_name")).alias("clean_name"),
        )
        .withColumns(
            {
                "renamed": F.expr("clean_name != raw_name"),
                "folded": F.lower("clean_name"),
            }
        )
    )
    collisions = columns.groupBy(*collision_key).count().filter("count > 1")
    problem = F.when(F.col("clean_name") == "", "empty").when(
        F.col("count") > 1, "collision"
    )
    return (
        lookup_join(columns, collisions, collision_key)
        .withColumn("problem", problem)
        .drop("folded", "count")
    )


def plan_feed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's key columns, merge condition and whether name cleaning changes the key.

    A feed without a declared key defaults to all of its non-metadata columns. A feed whose
    ``key_source`` is ``none`` cannot be loaded.
    """
    columns = read_archive(spark, data_dir, "feed_columns")
    is_declared = F.col("is_key")
    is_business = ~F.col("raw_name").startswith(METADATA_PREFIX)
    key_source = (
        F.when(F.bool_or(is_declared), "declared")
        .when(F.bool_or(is_business), "default")
        .otherwise("none")
    )
    key_sources = columns.groupBy("feed_id").agg(key_source.alias("key_source"))
    is_key_column = F.when(F.col("key_source") == "declared", is_declared).otherwise(
        is_business
    )

    key_names = F.col("key_names")
    predicates = F.transform(
        key_names, lambda key: F.format_string("data.%s = newData.%s", key, key)
    )
    return (
        lookup_join(columns, key_sources, ["feed_id"], "inner")
        .groupBy("feed_id", "key_source")
        .agg(
            _collect_in_feed_order(F.when(is_key_column, F.col("raw_name"))).alias(
                "key_names"
            )
        )
        .select(
            "*",
            F.when(F.size(key_names) > 0, F.array_join(predicates, " and ")).alias(
                "match_condition"
            ),
            F.exists(key_names, lambda key: clean_name_expr(key) != key).alias(
                "key_renamed"
            ),
        )
    )


def serving_view_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's view schema and the number of columns that fall back to a string type.

    The schema uses the ``with(name TYPE, ...)`` syntax expected by a SQL engine that queries files.
    """
    type_map = F.map_from_arrays(
        F.lit(list(SERVING_TYPES)), F.lit(list(SERVING_TYPES.values()))
    )
    sql_type = F.try_element_at(type_map, "type_name")
    column_def = F.concat_ws(
        " ",
        clean_name_expr(F.col("raw_name")),
        F.coalesce(sql_type, F.lit(FALLBACK_TYPE.upper())),
    )
    column_defs = F.array_join(_collect_in_feed_order(column_def), ", ")
    return (
        read_archive(spark, data_dir, "feed_columns")
        .groupBy("feed_id")
        .agg(
            F.format_string("with(%s)", column_defs).alias("view_schema"),
            F.count("*").alias("n_columns"),
            F.count_if(sql_type.isNull()).alias("n_fallback"),
        )
    )


def _collect_in_feed_order(value: Column) -> Column:
    """Collect a feed's values in column order, dropping nulls before they are buffered."""
    entry = F.struct("ordinal", "column_id", value.alias("value"))
    return F.sort_array(F.collect_list(F.when(value.isNotNull(), entry)))["value"]
