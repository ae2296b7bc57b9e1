"""Training utilities shared by the classifiers: bounded document sampling and an optimiser."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.quoting import column
from quayside.llm.texts import encode_utf8

_HASH_RANGE = 1 << 52


def sample_texts(
    docs: DataFrame, labels: DataFrame, key: str, text: str, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` keys with their ``text``, ``label`` and sampling rank (``draw``).

    ``labels`` has ``key`` and a low-cardinality ``label``. Classes are sampled evenly for as long
    as each has keys left. Sampling is hash-based, so it does not depend on partitioning. Only the
    sampled keys are broadcast: the corpus is scanned but not shuffled. Rows with a null key, label
    or text are dropped. A duplicate key gets its largest label and one of its texts.
    """
    labels = labels.select(column(key).alias("key"), "label").dropna()
    class_counts = labels.groupBy("label").agg(F.approx_count_distinct("key")).collect()
    class_size = F.coalesce(
        *(F.when(F.col("label") == label, n) for label, n in class_counts), F.lit(0)
    )
    # Approximate rank of each key within its class.
    sample_rank = (
        F.pmod(F.xxhash64("key"), _HASH_RANGE) / _HASH_RANGE * class_size
    ).alias("draw")
    distinct_keys = (
        labels.groupBy("key")
        .agg(F.max("label").alias("label"))
        .select("*", sample_rank)
    )
    # Filter before the limit so the many tasks of a large table do not each emit max_rows keys.
    sampled_keys = distinct_keys.filter(F.col("draw") < 2 * max_rows).orderBy(
        "draw", "key"
    )
    texts = (
        docs.filter(column(text).isNotNull())
        .select(column(key), encode_utf8(text))
        .toDF("key", "text")
    )
    return (
        texts.join(F.broadcast(sampled_keys.limit(max_rows)), "key")
        .groupBy("draw", "key", "label")
        .agg(F.max("text").alias("text"))
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Updates the parameter arrays in place."""

    def __init__(self, parameters: list[np.ndarray], learning_rate: float) -> None:
        self._parameters = parameters
        self._rate = learning_rate
        self._n_steps = 0
        self._moments = [
            (np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]

    def step(self, gradients: list[np.ndarray]) -> None:
        self._n_steps += 1
        step_size = (
            self._rate * (1 - 0.999**self._n_steps) ** 0.5 / (1 - 0.9**self._n_steps)
        )
        for param, gradient, (exp_avg, exp_avg_sq) in zip(
            self._parameters, gradients, self._moments
        ):
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.001 * (gradient * gradient - exp_avg_sq)
            param -= step_size * exp_avg / (np.sqrt(exp_avg_sq) + 1e-8)
