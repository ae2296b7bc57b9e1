"""Late-arrival statistics for sizing an extract's lookback and deciding when a window is complete."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.quoting import column, quote_identifiers
from quayside.functions.times import MICROS_PER_SECOND, micros_between, int_div
from quayside.operators.joins import lookup_join
from quayside.storage import materialize

# Smoothing pseudocounts: the weight, in rows, given to the estimate from the parent level.
_SOURCE_PRIOR_ROWS = 0.5
_FEATURE_PRIOR_ROWS = 200
_CELL_PRIOR_ROWS = 100


def compute_lag_quantiles(
    df: DataFrame,
    by: Sequence[str],
    event_time: str,
    arrival_time: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute ``n_rows`` and the named quantiles of arrival lag, in whole seconds, per group.

    Each task shuffles one sketch per group, and the rank error is at most 0.001. Rows with a null
    in either timestamp are excluded.
    """
    lag = int_div(
        micros_between(column(event_time), column(arrival_time)), MICROS_PER_SECOND
    )
    estimates = F.percentile_approx("lag", list(quantiles.values()), 1000)
    return (
        df.filter(column(event_time).isNotNull() & column(arrival_time).isNotNull())
        .select(*quote_identifiers(by), lag.alias("lag"))
        .groupBy(*quote_identifiers(by))
        .agg(
            F.count("*").alias("n_rows"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


@dataclass(frozen=True)
class LatenessModel:
    """Estimates the probability that a row arrives late from its source and a feature (``trait``).

    The estimate is hierarchical: the global late rate, the per-source rate, the feature's additive
    effect across all sources, and the rate for each source and feature pair. Each level is shrunk
    toward the previous one, so rare and unseen values fall back to a coarser estimate.

    Attributes:
        cells: The entire fitted state: counts ``n`` and ``n_late`` per source and feature value.
    """

    source: str
    trait: str
    cells: DataFrame

    @classmethod
    def fit(
        cls, df: DataFrame, source: str, feature: str, is_late: Column
    ) -> LatenessModel:
        """Fit the model to ``df`` in a single aggregation."""
        counts = [F.count("*").alias("n"), F.count_if(is_late).alias("n_late")]
        cells = df.groupBy(column(source), column(feature)).agg(*counts)
        return cls(source, feature, materialize(cells, "lateness"))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``p_late``, which is never null."""
        source = column(self.source)
        feature = column(self.trait)
        n, n_late = F.col("n"), F.col("n_late")
        global_rate = self.cells.agg(
            F.coalesce(F.sum(n_late) / F.sum(n), F.lit(0.5))
        ).scalar()
        source_rates = (
            self.cells.groupBy(source)
            .agg(F.sum(n).alias("n"), F.sum(n_late).alias("n_late"))
            .select(
                source,
                _smoothed_rate(n_late, n, global_rate, _SOURCE_PRIOR_ROWS).alias(
                    "p_source"
                ),
            )
        )
        residual = F.sum(n_late - n * F.col("p_source"))
        feature_effects = (
            lookup_join(self.cells, source_rates, [self.source], null_safe=True)
            .groupBy(feature)
            .agg(
                _smoothed_rate(
                    residual, F.sum(n), F.lit(0.0), _FEATURE_PRIOR_ROWS
                ).alias("p_added")
            )
        )
        scored = lookup_join(df, source_rates, [self.source], null_safe=True)
        scored = lookup_join(
            scored,
            materialize(feature_effects, "lateness"),
            [self.trait],
            null_safe=True,
        )
        scored = lookup_join(
            scored, self.cells, [self.source, self.trait], null_safe=True
        )
        prior = F.coalesce("p_source", global_rate) + F.zeroifnull("p_added")
        p_late = _smoothed_rate(
            F.zeroifnull(n_late), F.zeroifnull(n), prior, _CELL_PRIOR_ROWS
        )
        clamped = F.greatest(F.lit(0.0), F.least(p_late, F.lit(1.0)))
        return scored.select(*quote_identifiers(df.columns), clamped.alias("p_late"))


def _smoothed_rate(
    n_events: Column, n: Column, prior: Column, prior_rows: float
) -> Column:
    return (n_events + prior * prior_rows) / (n + prior_rows)
