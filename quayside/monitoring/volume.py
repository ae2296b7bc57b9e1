"""Daily volume anomaly detection per source, to catch missing or duplicate deliveries."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.quoting import quote_identifiers


def score_daily_volume(
    df: DataFrame,
    by: Sequence[str],
    day: Column,
    first_day: date,
    n_fitted: int,
    n_scored: int,
) -> DataFrame:
    """Fit a linear volume trend per group on ``n_fitted`` days and score the next ``n_scored``.

    Returns ``day``, ``n_rows``, ``expected_rows``, ``spread`` (the RMSE of the fit) and
    ``is_unusual`` (absolute error above ``3 * spread + 0.5``). ``expected_rows`` and ``spread`` are
    at least 1. A day without rows has volume 0, and scored days never influence the fit.

    Rows are counted per day first, so each group collects only one count per day.
    """
    if n_fitted < 2 or n_scored < 1:
        raise ValueError("a line needs two days to be fitted to and one to be scored")
    group_columns = quote_identifiers(by)
    max_offset = n_fitted + n_scored - 1
    # Map out-of-range days to -1 so that groups with no rows in range are still scored.
    offset = F.datediff(day, F.lit(first_day))
    offset = F.when(offset.between(0, max_offset), offset).otherwise(-1)
    x_mean = (n_fitted - 1) / 2
    x_sum_squares = n_fitted * (n_fitted**2 - 1) / 12

    def get_volume(x: Column) -> Column:
        return F.coalesce(F.try_element_at("volumes", x), F.lit(0))

    def predict_volume(x: Column) -> Column:
        return F.col("mean") + F.col("slope") * (x - x_mean)

    def sum_over_fit_days(term: Callable[[Column], Column]) -> Column:
        days = F.sequence(F.lit(0), F.lit(n_fitted - 1))
        return F.aggregate(days, F.lit(0.0), lambda acc, x: acc + term(x))

    rmse = F.sqrt(
        sum_over_fit_days(lambda x: (get_volume(x) - predict_volume(x)) ** 2) / n_fitted
    )
    return (
        df.groupBy(*group_columns, offset.alias("x"))
        .count()
        .groupBy(*group_columns)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("x", "count"))).alias("volumes")
        )
        .withColumn("mean", sum_over_fit_days(get_volume) / n_fitted)
        .withColumn(
            "slope",
            sum_over_fit_days(lambda x: (x - x_mean) * get_volume(x)) / x_sum_squares,
        )
        .withColumn("spread", F.greatest(rmse, F.lit(1.0)))
        .withColumn("x", F.explode(F.sequence(F.lit(n_fitted), F.lit(max_offset))))
        .select(
            *group_columns,
            F.date_add(F.lit(first_day), "x").alias("day"),
            get_volume(F.col("x")).alias("n_rows"),
            F.greatest(predict_volume(F.col("x")), F.lit(1.0)).alias("expected_rows"),
            "spread",
        )
        .withColumn(
            "is_unusual", F.expr("abs(n_rows - expected_rows) > 3 * spread + 0.5")
        )
    )
