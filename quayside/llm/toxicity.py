"""A bag-of-subwords toxicity classifier (Joulin, Grave, Bojanowski and Mikolov, 2017).

Each text is represented by the mean embedding of its words' character n-grams, which feeds a linear
softmax layer. Both layers are trained jointly. A misspelling shares most of its n-grams with the
original word, so the model generalises to unseen misspellings.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.quoting import column
from quayside.llm.ngrams import iter_subword_hashes
from quayside.llm.texts import TextBuffer, make_translation_table, with_text_columns
from quayside.llm.training import Adam, sample_texts, sigmoid
from quayside.storage import cached

_ALPHANUMERIC_TRANSLATION = make_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)
_NGRAM_ORDERS = (4, 6, 8)
_BUCKET_BITS = 21
_N_EMBEDDED, _DIMENSIONS = 512, 8
_UNIT = 1000
_STEPS, _RATE, _WEIGHT_DECAY = 300, 0.05, 1e-4


@dataclass(frozen=True)
class ToxicityModel:
    """A trained toxicity classifier.

    ``embeddings[i]`` is the embedding of the n-grams that hash to ``buckets[i]``; all other n-grams
    have a zero embedding. ``output`` and ``bias`` map a mean embedding to the logits of the
    non-toxic and toxic classes.
    """

    buckets: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def score(self, texts: list[bytes]) -> np.ndarray:
        # The output layer is linear, so it can be applied before the embeddings are averaged.
        bucket_weights = np.zeros(1 << _BUCKET_BITS, np.float32)
        bucket_weights[self.buckets] = self.embeddings @ (
            self.output[:, 1] - self.output[:, 0]
        )
        sums, ngram_counts = np.zeros((2, len(texts)))
        for text_indices, buckets in _iter_ngram_buckets(texts):
            sums += np.bincount(text_indices, bucket_weights[buckets], len(texts))
            ngram_counts += np.bincount(text_indices, minlength=len(texts))
        return sigmoid(sums / ngram_counts.clip(1) + (self.bias[1] - self.bias[0]))


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    max_rows: int = 8_000,
    max_bytes: int = 32 << 20,
) -> ToxicityModel:
    """Train on the documents that have a ``label`` of 0 or 1 in ``labels``, joined on ``key``.

    The model is fitted on the driver to a sample of whole texts, capped at ``max_rows`` rows and
    ``max_bytes`` bytes. Rows with a null key, text or label are ignored, and a key with both labels
    is treated as toxic. With no training examples, the model scores every text 0.5.
    """
    int_labels = labels.select(column(key), column(label).cast("int").alias("label"))
    candidates = sample_texts(
        docs, int_labels.filter("label IN (0, 1)"), key, text, max_rows
    )
    with cached(candidates.filter(F.length("text") <= max_bytes // 4)) as examples:
        cumulative_bytes = F.sum(F.length("text")).over(Window.orderBy("draw"))
        within_limit = examples.select("draw", cumulative_bytes.alias("n")).filter(
            F.col("n") <= max_bytes
        )
        cutoff = within_limit.agg(F.max("draw")).first()[0]
        sample = examples.filter(F.col("draw") <= cutoff).toArrow().sort_by("draw")
    return fit_toxicity_model(sample["text"].to_pylist(), sample["label"].to_numpy())


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, *, text: str = "text"
) -> DataFrame:
    """Add ``toxicity_score``, the probability that the text as a whole is toxic.

    Null and empty texts have no n-grams and get the same score as a text with no known n-grams.
    All rows are preserved, including duplicates, and empty input produces empty output.
    """
    schema = "toxicity_score double"
    return with_text_columns(
        docs, text, schema, lambda: lambda texts: [model.score(texts)]
    )


def fit_toxicity_model(texts: list[bytes], labels: np.ndarray) -> ToxicityModel:
    """Jointly fit the embeddings and output layer with a class-balanced cross-entropy loss."""
    buckets, llr_scores = _select_informative_buckets(texts, labels)
    bucket_to_feature = np.full(1 << _BUCKET_BITS, len(buckets), np.int16)
    bucket_to_feature[buckets] = np.arange(len(buckets))
    frequencies = np.zeros((len(texts), len(buckets)), np.float32)
    for row, text in zip(frequencies, texts, strict=True):
        text_buckets = _get_ngram_buckets(text)
        row[:] = np.bincount(
            bucket_to_feature[text_buckets], minlength=len(buckets) + 1
        )[:-1] / max(len(text_buckets), 1)
    # Relative n-gram frequencies are tiny, so scale them up, weighted by log-likelihood ratio.
    scales = llr_scores / llr_scores.max(initial=1) * _UNIT
    inputs = frequencies * scales.astype(np.float32)

    embeddings = np.zeros((len(buckets), _DIMENSIONS), np.float32)
    output = (
        np.random.default_rng(0).normal(0, 0.3, (_DIMENSIONS, 2)).astype(np.float32)
    )
    bias = np.zeros(2, np.float32)
    optimiser = Adam([embeddings, output, bias], _RATE)
    sample_weights = (0.5 / np.bincount(labels, minlength=2)[labels]).astype(np.float32)
    for _ in range(_STEPS):
        hidden = inputs @ embeddings
        logits = hidden @ output + bias
        residuals = (
            sigmoid(logits[:, 1] - logits[:, 0]) - (labels == 1)
        ) * sample_weights
        grad_logits = np.column_stack([-residuals, residuals])
        optimiser.step(
            [
                inputs.T @ (grad_logits @ output.T) + _WEIGHT_DECAY * embeddings,
                hidden.T @ grad_logits + _WEIGHT_DECAY * output,
                grad_logits.sum(axis=0),
            ]
        )
    return ToxicityModel(buckets, embeddings * scales[:, None], output, bias)


def _select_informative_buckets(
    texts: list[bytes], labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets whose presence best predicts the label, and their log-likelihood ratios.

    Only these buckets get an embedding. Including the rest would let the model overfit.
    """
    doc_freq = np.zeros((2, 1 << _BUCKET_BITS), np.int32)
    for text, label in zip(texts, labels, strict=True):
        doc_freq[label, _get_ngram_buckets(text)] += 1
    seen_buckets = np.flatnonzero(doc_freq.any(axis=0))
    class_counts = np.bincount(labels, minlength=2)[:, None]
    observed = np.stack(
        [doc_freq[:, seen_buckets], class_counts - doc_freq[:, seen_buckets]]
    )
    expected = observed.sum(axis=1, keepdims=True) * class_counts / max(len(texts), 1)
    llr_scores = (observed * np.log(observed.clip(1) / expected.clip(1e-9))).sum(
        axis=(0, 1)
    )
    top_indices = np.argsort(-llr_scores, kind="stable")[:_N_EMBEDDED]
    return seen_buckets[top_indices], llr_scores[top_indices]


def _iter_ngram_buckets(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for text_indices, hashes in iter_subword_hashes(
        TextBuffer.join(texts, _ALPHANUMERIC_TRANSLATION), _NGRAM_ORDERS
    ):
        yield text_indices, (hashes >> (64 - _BUCKET_BITS)).view(np.int64)


def _get_ngram_buckets(text: bytes) -> np.ndarray:
    return np.concatenate([buckets for _, buckets in _iter_ngram_buckets([text])])
