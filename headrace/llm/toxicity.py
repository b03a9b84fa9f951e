"""Toxicity scoring with multiple-instance learning: train on document labels and score individual sentences.

Sentence toxicity is a logistic model over word features. A document is toxic if any of its sentences
is, or through an unobserved cause (a leaky noisy-or). The sentence model is trained by maximising the
likelihood of the document labels, and is then used to identify the offending sentences.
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
    find_in_sorted,
    hash64,
    sizes_to_offsets,
    run_start_mask,
    run_offsets,
    sigmoid,
)
from headrace.llm.frames import Columns, add_computed_columns, sanitize_text
from headrace.llm.sampling import Sample, filter_binary_labels, labelled_sample
from headrace.llm.words import WHITE_SPACE, TextBuffer, tokenize_normalized
from headrace.operators.evaluation import repartition_if_small

SCORE_SCHEMA = (
    "score double, offending array<struct<sentence: int, score: double, text: string>>"
)
STEM_BYTES = range(4, 9)
# A cue must be MIN_LIFT times as frequent in toxic texts as in clean ones, with a z-score of at least MIN_Z_SCORE.
MIN_LIFT, MIN_Z_SCORE, MAX_CUES = 3.0, 3.3, 20_000
STEPS, STEP_SIZE = 300, 0.2
# Cap the bias so that the mere presence of a low-weight cue does not inflate the score.
MAX_BIAS = -6.0


class ToxicityModel(NamedTuple):
    """Model weights for the sorted feature hashes in ``cues``. A sentence without a cue is never toxic."""

    cues: np.ndarray
    weights: np.ndarray
    bias: float
    leak: float


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    penalty: float = 0.15,
    max_rows: int = 12_000,
    max_bytes: int = 24_000_000,
) -> ToxicityModel:
    """Fit a model on a sample of the labelled documents, limited to ``max_rows`` whole texts and ``max_bytes`` bytes.

    The features (cues) are words and word stems. Weights are non-negative, so benign text cannot offset
    toxic text, and an L1 ``penalty`` prunes redundant cues. Labels other than 0 and 1 are ignored.
    If either class is missing, no cues are selected and every text scores the smoothed toxic base rate.
    """
    column_kwargs = {"id_col": id_col, "text_col": text_col, "label_col": label_col}
    binary_labels = filter_binary_labels(labels, id_col, label_col)
    sample = labelled_sample(
        docs, binary_labels, **column_kwargs, max_rows=max_rows, max_bytes=max_bytes
    )
    is_toxic = sample.labels == 1
    cues = _select_cue_features(sample, is_toxic)

    cue_idx, sentence_idx, doc_idx = ([np.zeros(0, int)] for _ in range(3))
    n_sentences = n_docs = 0
    for texts in sample.parts():
        occurrences = _CueOccurrences.of(texts, cues)
        cue_idx.append(occurrences.cue)
        sentence_idx.append(occurrences.sentence + n_sentences)
        doc_idx.append(occurrences.text + n_docs)
        n_sentences = n_sentences + len(occurrences.text)
        n_docs = n_docs + len(texts)
    sample_weights = sample.weights * len(is_toxic) / max(sample.weights.sum(), 1)
    cue_idx, sentence_idx, doc_idx = map(
        np.concatenate, (cue_idx, sentence_idx, doc_idx)
    )
    params = _maximise_likelihood(
        cue_idx, sentence_idx, doc_idx, is_toxic, sample_weights, len(cues), penalty
    )
    is_active = params[2:] > 0.01
    return ToxicityModel(
        cues[is_active], params[2:][is_active], float(params[0]), float(params[1])
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    text_col: str = "text",
    sentence_threshold: float = 0.5,
) -> DataFrame:
    """Add ``score``, the probability that the whole text is toxic, and its ``offending`` sentences.

    ``offending`` lists the sentences that score at least ``sentence_threshold``, each with its zero-based
    index, score and text. A sentence ends at a newline, or at ``.``, ``!`` or ``?`` followed by whitespace.

    Rows are scored independently, including duplicates. Null or empty texts get the leak probability, which is
    near 0. Added columns overwrite those of the same name; others pass through. Empty input gives empty output.
    """
    return add_computed_columns(
        repartition_if_small(docs),
        [sanitize_text(text_col)],
        partial(_score, model, sentence_threshold),
        SCORE_SCHEMA,
    )


def _sentence_starts(texts: TextBuffer) -> np.ndarray:
    """Return the starting byte offset of each sentence, followed by the end offset of the last."""
    is_space = texts.among(WHITE_SPACE)
    is_sentence_end = texts.data == ord("\n")
    is_sentence_end[1:] |= texts.among(".!?")[:-1] & is_space[1:]
    word_starts = np.append(
        np.flatnonzero(is_space[:-1] & ~is_space[1:]) + 1, len(is_space)
    )
    return distinct(
        np.concatenate(
            [
                word_starts[word_starts.searchsorted(np.flatnonzero(is_sentence_end))],
                texts.offsets,
            ]
        )
    )


def _extract_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray, TextBuffer]:
    """Return the hash and byte offset of each word and stem, and the lowercased texts that the offsets refer to."""
    words = tokenize_normalized(column)
    stem_starts = [
        words.starts[words.ends - words.starts > size] for size in STEM_BYTES
    ]
    stem_hashes = [
        hash64(words.texts.load(starts, size))
        for starts, size in zip(stem_starts, STEM_BYTES)
    ]
    return (
        np.concatenate([words.hashes(), *stem_hashes]),
        np.concatenate([words.starts, *stem_starts]),
        words.texts,
    )


class _CueOccurrences(NamedTuple):
    """Distinct (``cue``, ``sentence``) index pairs, plus each matched sentence's ``text`` index and ``number`` in that text."""

    cue: np.ndarray
    sentence: np.ndarray
    text: np.ndarray
    number: np.ndarray

    @classmethod
    def of(cls, column: pa.Array, cues: np.ndarray) -> _CueOccurrences:
        hashes, positions, texts = _extract_features(column)
        cue_idx = find_in_sorted(cues, hashes)
        starts = _sentence_starts(texts)
        sentence_idx = starts.searchsorted(positions[cue_idx >= 0], "right") - 1
        sentence_idx, cue_idx = np.divmod(
            distinct(sentence_idx * MAX_CUES + cue_idx[cue_idx >= 0]), MAX_CUES
        )
        matched_sentences, sentence_idx = np.unique(sentence_idx, return_inverse=True)
        text_idx = texts.offsets.searchsorted(starts[matched_sentences], "right") - 1
        return cls(
            cue_idx,
            sentence_idx,
            text_idx,
            matched_sentences - starts.searchsorted(texts.offsets[text_idx]),
        )


def _features_per_text(column: pa.Array) -> np.ndarray:
    hashes, positions, texts = _extract_features(column)
    text_idx = texts.offsets.searchsorted(positions, "right")
    order = np.lexsort((text_idx, hashes))
    return hashes[order][run_start_mask(hashes[order], text_idx[order])]


def _select_cue_features(sample: Sample, is_toxic: np.ndarray) -> np.ndarray:
    """Select the features that are significantly more frequent in toxic texts than in clean ones."""
    if is_toxic.all() or not is_toxic.any():
        return np.zeros(0, np.uint64)
    toxic_features = np.sort(
        np.concatenate([_features_per_text(texts) for texts in sample.parts(is_toxic)])
    )
    bounds = run_offsets(toxic_features)
    is_recurring = np.diff(bounds) > 1
    features = toxic_features[bounds[:-1][is_recurring]]
    toxic_counts = np.diff(bounds)[is_recurring]
    clean_counts = np.zeros(len(features))
    for texts in sample.parts(~is_toxic):
        clean_counts += np.bincount(
            find_in_sorted(features, _features_per_text(texts)) + 1,
            minlength=len(features) + 1,
        )[1:]
    toxic_rate = is_toxic.mean()
    total_counts = toxic_counts + clean_counts
    z_score = (toxic_counts - toxic_rate * total_counts) / np.sqrt(
        total_counts * toxic_rate * (1 - toxic_rate)
    )
    z_score[toxic_counts / toxic_rate < MIN_LIFT * clean_counts / (1 - toxic_rate)] = 0
    top_idx = np.argsort(-z_score, kind="stable")[:MAX_CUES]
    return np.sort(features[top_idx[z_score[top_idx] >= MIN_Z_SCORE]])


def _maximise_likelihood(
    cue_idx: np.ndarray,
    sentence_idx: np.ndarray,
    doc_idx: np.ndarray,
    is_toxic: np.ndarray,
    sample_weights: np.ndarray,
    n_cues: int,
    penalty: float,
) -> np.ndarray:
    """Fit the parameters with projected Adam and return them as ``[bias, leak, *cue_weights]``."""
    params = np.concatenate([[MAX_BIAS, MAX_BIAS], np.ones(n_cues)])
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    # Scale the penalty by the weight of one toxic document, so its units do not depend on how many were sampled.
    penalty *= sample_weights[is_toxic].max(initial=0)
    for step in range(1, STEPS + 1):
        logits = params[0] + np.bincount(
            sentence_idx, params[2:][cue_idx], len(doc_idx)
        )
        # A document is clean with probability exp(-hazard).
        hazard = np.logaddexp(0, params[1]) + np.bincount(
            doc_idx, np.logaddexp(0, logits), len(is_toxic)
        )
        grad_hazard = sample_weights * np.where(
            is_toxic, np.exp(-hazard) / np.expm1(-hazard), 1
        )
        grad_logits = grad_hazard[doc_idx] * sigmoid(logits)
        # Smooth the leak with one pseudo-document that has a soft label of 0.1.
        grad_leak = (grad_hazard.sum() + 1) * sigmoid(params[1]) - 0.1
        gradient = np.concatenate(
            [
                [grad_logits.sum(), grad_leak],
                np.bincount(cue_idx, grad_logits[sentence_idx], n_cues) + penalty,
            ]
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        learning_rate = STEP_SIZE * min(1, 2 * (1 - step / STEPS))
        params -= (
            learning_rate
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-9)
        )
        params[0], params[2:] = min(params[0], MAX_BIAS), np.maximum(params[2:], 0)
    return params


def _score(model: ToxicityModel, threshold: float, column: pa.Array) -> Columns:
    occurrences = _CueOccurrences.of(column, model.cues)
    logits = model.bias + np.bincount(
        occurrences.sentence, model.weights[occurrences.cue], len(occurrences.text)
    )
    hazard = np.logaddexp(0, model.leak) + np.bincount(
        occurrences.text, np.logaddexp(0, logits), len(column)
    )

    is_offending = sigmoid(logits) >= threshold
    text_idx = occurrences.text[is_offending]
    sentence_numbers = occurrences.number[is_offending]
    offending_rows, inverse_idx = np.unique(text_idx, return_inverse=True)
    texts = TextBuffer(column.take(offending_rows))
    starts = _sentence_starts(texts)
    sentence_idx = starts.searchsorted(texts.offsets[inverse_idx]) + sentence_numbers
    sentences = pa.array(
        [
            sentence.strip()
            for sentence in texts.strings(
                starts[sentence_idx], starts[sentence_idx + 1]
            )
        ],
        pa.string(),
    )
    fields = {
        "sentence": sentence_numbers.astype(np.int32),
        "score": sigmoid(logits[is_offending]),
        "text": sentences,
    }
    offending = RaggedArray(
        pa.record_batch(fields).to_struct_array(),
        sizes_to_offsets(np.bincount(text_idx, minlength=len(column))),
    )
    return {"score": -np.expm1(-hazard), "offending": offending.to_arrow()}
