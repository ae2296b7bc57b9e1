"""Text quality classifier using positive-unlabelled (PU) learning, which needs no negative labels.

Training minimises the non-negative unbiased risk of Kiryo, Niu, du Plessis and Sugiyama (2017). The
class prior (the fraction of high-quality text in the unlabelled data) comes from the best-bin
estimator of Garg et al. (2021).
"""

from __future__ import annotations

import string
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.quoting import column
from quayside.llm.arrays import offsets_to_segment_ids
from quayside.llm.ngrams import TokenizedTexts, hash_shingles
from quayside.llm.texts import TextBuffer, make_translation_table, with_text_columns
from quayside.llm.training import Adam, sample_texts, sigmoid

_WHITESPACE_TRANSLATION = make_translation_table(b"\t\n\v\f\r")
# Byte classes whose relative frequencies in a text are used as features.
_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    "\n",
    ".",
    ",;:",
    "!?",
    "\"'()-",
    "#$%&*+<=>@^~",
    "/[\\]_`{|}",
)
_BYTE_CLASS_MATRIX = np.array(
    [[chr(b) in byte_class for byte_class in _BYTE_CLASSES] for b in range(256)], float
)
_INITIAL_PRIOR = 0.25
_STEPS, _RATE, _WEIGHT_DECAY = 400, 0.05, 1e-3

# Maps margins (positive for correct predictions) to their losses and derivatives.
LossFn = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class QualityModel:
    """A logistic model on :func:`extract_text_features`, with the estimated class prior."""

    weights: np.ndarray
    bias: float
    prior: float

    def score(self, texts: list[bytes]) -> np.ndarray:
        has_words = np.array([bool(text.strip()) for text in texts])
        return (
            sigmoid(extract_text_features(texts) @ self.weights + self.bias) * has_words
        )


def train_quality_model(
    docs: DataFrame,
    trusted: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    max_rows: int = 10_000,
) -> QualityModel:
    """Train a quality classifier on ``docs``, using rows with a ``key`` in ``trusted`` as positives.

    Samples up to ``max_rows`` trusted documents as positives and up to ``max_rows`` of all documents
    as the unlabelled set. Only their features are collected to the driver. Documents with a null key
    or text are excluded from training. Without any positives, the model scores every text 0.5.
    """

    def collect_features(keys: DataFrame) -> np.ndarray:
        keys = keys.select(column(key), F.lit(0).alias("label"))
        features_df = with_text_columns(
            sample_texts(docs, keys, key, text, max_rows),
            "text",
            "features array<double>",
            lambda: lambda texts: [extract_text_features(texts).tolist()],
        )
        table = features_df.select("draw", "key", "features").toArrow()
        return np.array(table.sort_by("draw")["features"].to_pylist())

    return fit_quality_model(collect_features(trusted), collect_features(docs))


def score_quality(
    docs: DataFrame, model: QualityModel, *, text: str = "text"
) -> DataFrame:
    """Add ``quality_score``, the probability that each document's full text is high quality.

    Null, empty and blank texts score 0. All rows are preserved, including duplicates. Empty input
    gives an empty result.
    """
    schema = "quality_score double"
    return with_text_columns(
        docs, text, schema, lambda: lambda texts: [model.score(texts)]
    )


def extract_text_features(texts: list[bytes]) -> np.ndarray:
    """Return byte class frequencies, repetition ratios and log bytes per word for each text."""
    tokens = TokenizedTexts.of(TextBuffer.join(texts, _WHITESPACE_TRANSLATION))
    text_indices = offsets_to_segment_ids(tokens.offsets)
    n_words = np.diff(tokens.offsets).clip(1)
    byte_counts = np.array(
        [np.bincount(np.frombuffer(t, np.uint8), minlength=256) for t in texts]
    )
    n_bytes = byte_counts.sum(axis=1).clip(1)

    def compute_repetition_ratio(n: int) -> np.ndarray:
        n_distinct = np.bincount(
            hash_shingles(tokens, n)[0], minlength=len(texts)
        ).clip(1)
        return 1 - n_distinct / (n_words - n + 1).clip(1)

    is_adjacent_duplicate = (tokens.hashes[1:] == tokens.hashes[:-1]) & (
        text_indices[1:] == text_indices[:-1]
    )
    return np.column_stack(
        [
            byte_counts @ _BYTE_CLASS_MATRIX / n_bytes[:, None],
            np.bincount(text_indices[1:][is_adjacent_duplicate], minlength=len(texts))
            / n_words,
            *(compute_repetition_ratio(n) for n in (1, 2, 5)),
            np.log(n_bytes / n_words),
        ]
    )


def fit_quality_model(positives: np.ndarray, unlabelled: np.ndarray) -> QualityModel:
    """Fit a model to the positive and unlabelled feature matrices."""
    if not len(positives) or not len(unlabelled):
        return QualityModel(np.zeros_like(extract_text_features([b""])[0]), 0.0, 0.5)
    mean = unlabelled.mean(axis=0)
    stddev = unlabelled.std(axis=0).clip(1e-2)
    x_positive, x_unlabelled = (
        np.column_stack([(features - mean) / stddev, np.ones(len(features))])
        for features in (positives, unlabelled)
    )
    # A low initial prior ranks the texts well enough to refine the estimate. The final fit uses a
    # bounded loss, so an error in the prior has little effect on the decision boundary.
    prior = _INITIAL_PRIOR
    weights = np.zeros(x_positive.shape[1])
    for _ in range(2):
        weights = _minimise_risk(
            x_positive, x_unlabelled, prior, _logistic_loss, weights
        )
        prior = estimate_prior(x_positive @ weights, x_unlabelled @ weights)
    *weights, bias = _minimise_risk(
        x_positive, x_unlabelled, prior, _sigmoid_loss, weights
    )
    return QualityModel(weights / stddev, bias - weights / stddev @ mean, prior)


def estimate_prior(positive_scores: np.ndarray, unlabelled_scores: np.ndarray) -> float:
    """Estimate the fraction of positives in the unlabelled set from the scores of both sets.

    Above a threshold that no negative reaches, the ratio of the unlabelled tail fraction to the
    positive tail fraction equals the prior. The threshold is chosen by an upper confidence bound.
    """
    thresholds = np.unique(positive_scores)
    positive_tail, unlabelled_tail = (
        1 - np.searchsorted(np.sort(s), thresholds) / len(s)
        for s in (positive_scores, unlabelled_scores)
    )
    error_bound = sum(
        np.sqrt(np.log(40) / (2 * len(scores)))
        for scores in (positive_scores, unlabelled_scores)
    )
    best_idx = np.argmin((unlabelled_tail + error_bound) / positive_tail)
    return float(
        np.clip(unlabelled_tail[best_idx] / positive_tail[best_idx], 0.01, 0.99)
    )


def _minimise_risk(
    positives: np.ndarray,
    unlabelled: np.ndarray,
    prior: float,
    loss_fn: LossFn,
    initial_weights: np.ndarray,
) -> np.ndarray:
    """Minimise the non-negative PU risk with Adam, starting from ``initial_weights``."""
    weights = initial_weights.copy()
    optimiser = Adam([weights], _RATE)

    def compute_risk(features: np.ndarray, label: int) -> tuple[float, np.ndarray]:
        losses, derivatives = loss_fn(label * (features @ weights))
        return losses.mean(), label * derivatives @ features / len(features)

    for _ in range(_STEPS):
        # The negative-class risk is the unlabelled risk minus the prior-weighted risk on positives.
        (unlabelled_risk, unlabelled_grad), (positive_risk, positive_grad) = (
            compute_risk(unlabelled, -1),
            compute_risk(positives, -1),
        )
        gradient = unlabelled_grad - prior * positive_grad
        if unlabelled_risk >= prior * positive_risk:
            gradient += prior * compute_risk(positives, 1)[1]
        else:
            gradient = -gradient
        optimiser.step([gradient + _WEIGHT_DECAY * weights])
    return weights


def _logistic_loss(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.logaddexp(0, -margins), -sigmoid(-margins)


def _sigmoid_loss(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    losses = sigmoid(-margins)
    return losses, losses * (losses - 1)
