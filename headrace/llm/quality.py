"""Text quality classifier: a support vector machine with naive Bayes features (NBSVM).

Features are binary n-gram indicators scaled by their log-count ratio between high- and low-quality
texts. A linear model with hinge loss is fitted by dual coordinate descent, and a sigmoid fitted to
cross-validated margins (Platt scaling) converts its margin to a probability.

There are two n-gram families, each L2-normalized: tokens (words, numbers and runs of symbols) and
token shapes, which generalize to out-of-vocabulary words.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from headrace.llm.arrays import (
    RaggedArray,
    distinct,
    hash64,
    sizes_to_offsets,
    parent_indices,
    sigmoid,
)
from headrace.llm.frames import Columns, add_computed_columns, sanitize_text
from headrace.llm.sampling import filter_binary_labels, labelled_sample
from headrace.llm.words import TextBuffer, is_letter
from headrace.operators.evaluation import repartition_if_small

FAMILY_BITS = 19
SLOTS = 2 << FAMILY_BITS
TOKEN_GRAMS, SHAPE_GRAMS = 2, 3
FOLDS, MAX_EPOCHS, TOLERANCE = 3, 30, 0.05
# Character classes. CAPITAL is LETTER with an extra bit set.
SPACE = 0
LETTER = 1
DIGIT = 2
SIGN = 3
CAPITAL = 5


class QualityModel(NamedTuple):
    """Log-count ratios and weights per hashed feature slot. The score is ``sigmoid(slope * margin + shift)``."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0

    def margins(self, features: RaggedArray) -> np.ndarray:
        products = (
            _scale_features(features, self.ratios) * self.weights[features.values]
        )
        return self.bias + np.bincount(
            parent_indices(features.sizes), products, len(features.sizes)
        )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    cost: float = 1.0,
    max_rows: int = 6_000,
    max_bytes: int = 12_000_000,
) -> QualityModel:
    """Train on a sample of the labelled documents, limited to ``max_rows`` untruncated texts and ``max_bytes`` bytes.

    ``cost`` is the penalty for margin violations (the SVM's C parameter). Labels other than 0 and 1 are
    ignored. If either class is missing, the model predicts the smoothed positive rate for every text.
    """
    column_args = {"id_col": id_col, "text_col": text_col, "label_col": label_col}
    valid_labels = filter_binary_labels(labels, id_col, label_col)
    sample = labelled_sample(
        docs, valid_labels, **column_args, max_rows=max_rows, max_bytes=max_bytes
    )
    is_positive = sample.labels == 1
    if is_positive.all() or not is_positive.any():
        zeros = np.zeros(SLOTS, np.float32)
        return QualityModel(
            zeros,
            zeros,
            float(np.log((is_positive.sum() + 1) / ((~is_positive).sum() + 1))),
        )

    feature_batches = [ngram_slots(texts) for texts in sample.parts()]
    fold_ids = np.argsort(np.argsort(is_positive, kind="stable")) % FOLDS
    margins = np.zeros(len(is_positive))
    for holdout_fold in range(FOLDS):
        model = _fit_margin(
            feature_batches, is_positive, np.flatnonzero(fold_ids != holdout_fold), cost
        )
        margins = np.where(
            fold_ids == holdout_fold,
            np.concatenate([model.margins(batch) for batch in feature_batches]),
            margins,
        )
    slope, shift = _fit_sigmoid(
        margins, is_positive, sample.weights / sample.weights.mean()
    )
    return _fit_margin(
        feature_batches, is_positive, np.arange(len(is_positive)), cost
    )._replace(slope=slope, shift=shift)


def score_quality(
    docs: DataFrame, model: QualityModel, *, text_col: str = "text"
) -> DataFrame:
    """Add a ``score`` column with the probability that the full text is high quality.

    Rows are scored independently, including duplicates. A null or empty text has no n-grams and is scored
    from the model's bias alone. An existing ``score`` column is overwritten; other columns pass through.
    Empty input returns an empty DataFrame.
    """
    return add_computed_columns(
        repartition_if_small(docs),
        [sanitize_text(text_col)],
        partial(_score, model),
        "score double",
    )


def ngram_slots(column: pa.Array) -> RaggedArray:
    """Return the distinct hashed feature slots of each text. Shape n-grams use the upper half of the slot range."""
    texts = TextBuffer(column)
    char_classes = texts.kinds(_classify_char)
    tokens = texts.runs(char_classes & SIGN)
    hashes = tokens.hashes()
    doc_idx = parent_indices(tokens.counts)
    shapes = char_classes[tokens.starts] | char_classes[tokens.ends - 1] << 3
    for lag, bit in ((1, 64), (2, 128)):
        shapes[lag:][
            (hashes[lag:] == hashes[:-lag]) & (doc_idx[lag:] == doc_idx[:-lag])
        ] |= bit

    keys = []
    for family, (unigrams, max_n) in enumerate(
        [(hashes, TOKEN_GRAMS), (hash64(shapes), SHAPE_GRAMS)]
    ):
        ngrams = unigrams
        for n in range(1, max_n + 1):
            start_doc = doc_idx[: len(ngrams)]
            end_doc = doc_idx[n - 1 :]
            slots = (ngrams >> (64 - FAMILY_BITS)).view(
                np.int64
            ) | family << FAMILY_BITS
            keys.append(distinct((start_doc * SLOTS + slots)[start_doc == end_doc]))
            ngrams = hash64(ngrams[:-1], unigrams[n:])
    doc_idx, slots = np.divmod(distinct(np.concatenate(keys)), SLOTS)
    return RaggedArray(
        slots.astype(np.int32),
        sizes_to_offsets(np.bincount(doc_idx, minlength=len(column))),
    )


def _classify_char(character: str) -> int:
    if is_letter(character):
        return CAPITAL if character.isupper() else LETTER
    return SPACE if character.isspace() else DIGIT if character.isdigit() else SIGN


def _scale_features(features: RaggedArray, ratios: np.ndarray) -> np.ndarray:
    values = ratios[features.values]
    norm_group = 2 * parent_indices(features.sizes) + (features.values >> FAMILY_BITS)
    return (
        values / np.sqrt(np.bincount(norm_group, values**2) + 1e-12)[norm_group]
    ).astype(np.float32)


def _fit_margin(
    feature_batches: list[RaggedArray],
    is_positive: np.ndarray,
    train_indices: np.ndarray,
    cost: float,
) -> QualityModel:
    """Fit the log-count ratios, then the linear SVM, on the texts at ``train_indices``."""
    slots = [
        row
        for batch in feature_batches
        for row in np.split(batch.values, batch.offsets[1:-1])
    ]
    counts = np.zeros((2, SLOTS), np.float32)
    for doc_idx in train_indices:
        counts[int(is_positive[doc_idx]), slots[doc_idx]] += 1
    seen = counts.any(axis=0)
    smoothed_probs = (counts + 1) / (
        counts.sum(axis=1, keepdims=True) + np.float32(seen.sum() + 1)
    )
    ratios = np.log(smoothed_probs[1] / smoothed_probs[0]) * seen
    values = [
        row
        for batch in feature_batches
        for row in np.split(_scale_features(batch, ratios), batch.offsets[1:-1])
    ]

    weights = np.zeros(SLOTS, np.float32)
    bias = 0.0
    duals = [0.0] * len(is_positive)
    signs = np.where(is_positive, 1, -1).tolist()
    rng = np.random.default_rng(0)
    for _ in range(MAX_EPOCHS):
        max_violation = 0.0
        for doc_idx in rng.permutation(train_indices).tolist():
            row, sign = values[doc_idx], signs[doc_idx]
            gradient = sign * (float(weights.take(slots[doc_idx]) @ row) + bias) - 1
            step = (
                min(max(duals[doc_idx] - gradient / (float(row @ row) + 1), 0), cost)
                - duals[doc_idx]
            )
            if step:
                duals[doc_idx] += step
                weights[slots[doc_idx]] += step * sign * row
                bias = bias + step * sign
                max_violation = max(max_violation, abs(gradient))
        if max_violation < TOLERANCE:
            break
    return QualityModel(ratios, weights, bias)


def _fit_sigmoid(
    margins: np.ndarray, is_positive: np.ndarray, sample_weights: np.ndarray
) -> tuple[float, float]:
    """Fit Platt scaling by Newton's method, with weak L2 regularization towards the uncalibrated margin."""
    targets = np.where(
        is_positive,
        (is_positive.sum() + 1) / (is_positive.sum() + 2),
        1 / ((~is_positive).sum() + 2),
    )
    inputs = np.stack([margins, np.ones_like(margins)], axis=1)
    prior = np.array([1.0, 0.0])
    params, l2_penalty = prior.copy(), 0.1
    for _ in range(50):
        scores = sigmoid(inputs @ params)
        gradient = inputs.T @ (sample_weights * (scores - targets)) + l2_penalty * (
            params - prior
        )
        hessian = (
            inputs.T * (sample_weights * scores * (1 - scores))
        ) @ inputs + l2_penalty * np.eye(2)
        params -= np.linalg.solve(hessian, gradient).clip(-1, 1)
    return float(params[0]), float(params[1])


def _score(model: QualityModel, column: pa.Array) -> Columns:
    return {
        "score": sigmoid(model.slope * model.margins(ngram_slots(column)) + model.shift)
    }
