"""Word-level language identification with a linear-chain conditional random field (CRF).

Each word's features are its prefixes, suffixes, byte trigrams, the word itself and the set of languages
whose lexicon contains it. Learned transition weights incorporate context from neighbouring words while
still allowing code-switching. Each document has only one label, so mixed-language training chains are
synthesized by concatenating fragments of several documents.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from headrace.llm.arrays import (
    RaggedArray,
    distinct,
    find_in_sorted,
    hash64,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
)
from headrace.llm.crf import forward_backward
from headrace.llm.frames import (
    SLICE_BYTES,
    Columns,
    add_computed_columns,
    sanitize_text,
)
from headrace.llm.sampling import labelled_sample
from headrace.llm.words import TextBuffer, WordSpans, is_letter, tokenize_normalized
from headrace.operators.evaluation import repartition_if_small

UNDETERMINED = "und"
PREDICTION_SCHEMA = "lang_pred string, score double, segments array<struct<lang: string, start: long, end: long>>"

FEATURE_SLOTS = 2**17
AFFIX_BYTES, NGRAM_BYTES = (1, 2, 3, 4), 3
LEXICON_MIN_COUNT = 3
CHAIN_WORDS = 24
CHAINS_PER_STEP = 96
SWITCH_RATE = 1 / 40
EPOCHS = 2
MIN_STEPS = 100
STEP_SIZE = 0.1
TRANSITION_STEP_SIZE = 0.5
DROPOUT = 0.3


class LanguageModel(NamedTuple):
    """CRF language identifier with one weight per feature hash bucket and language.

    ``lexicon`` holds sorted word hashes, and ``listed_in`` encodes the set of languages for each word.
    """

    languages: list[str]
    lexicon: np.ndarray
    listed_in: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def features(
        self, texts: TextBuffer, starts: np.ndarray, ends: np.ndarray
    ) -> RaggedArray:
        """Return the hashed feature indices of each word."""
        sizes = ends - starts
        hashes = texts.hashes(starts, ends)
        fixed_features = [hashes, self.listed_in[find_in_sorted(self.lexicon, hashes)]]
        for size in (np.minimum(sizes, affix_bytes) for affix_bytes in AFFIX_BYTES):
            fixed_features += [texts.load(starts, size), texts.load(ends - size, size)]
        ngram_counts = np.maximum(sizes - NGRAM_BYTES + 1, 0)
        offsets = sizes_to_offsets(ngram_counts + len(fixed_features))
        values = np.empty(offsets[-1], np.uint64)
        for feature_type, feature in enumerate(fixed_features):
            values[offsets[:-1] + feature_type] = hash64(feature, feature_type + 1)
        values[concat_ranges(offsets[:-1] + len(fixed_features), ngram_counts)] = (
            hash64(texts.load(concat_ranges(starts, ngram_counts), NGRAM_BYTES))
        )
        return RaggedArray((values & (FEATURE_SLOTS - 1)).view(np.int64), offsets)

    def scores(self, features: RaggedArray) -> np.ndarray:
        return np.add.reduceat(
            self.weights.take(features.values, axis=0), features.offsets[:-1]
        )


def fit_language_model(
    docs: DataFrame,
    *,
    text_col: str = "text",
    label_col: str = "lang",
    max_rows: int = 4_000,
    max_bytes: int = 3_000_000,
) -> LanguageModel:
    """Train on a sample of at most ``max_rows`` untruncated texts and ``max_bytes`` bytes, stratified by language.

    Rows with a null label or no words are ignored. If no rows remain, the model has no languages.
    """
    column_args = {"id_col": "", "text_col": text_col, "label_col": label_col}
    sample = labelled_sample(
        docs, None, **column_args, max_rows=max_rows, max_bytes=max_bytes
    )
    label_order = np.argsort(sample.labels, kind="stable")
    words = tokenize_normalized(sample.texts.take(label_order), is_letter)
    has_words = words.counts > 0
    languages, doc_labels = np.unique(
        sample.labels[label_order][has_words], return_inverse=True
    )
    word_labels = np.repeat(doc_labels, words.counts[has_words])
    hashes = words.hashes()

    vocabularies = [
        np.unique(hashes[word_labels == label], return_counts=True)
        for label in range(len(languages))
    ]
    vocabularies = [
        unique_hashes[counts >= LEXICON_MIN_COUNT]
        for unique_hashes, counts in vocabularies
    ]
    lexicon = distinct(np.concatenate([hashes[:0], *vocabularies]))
    # Reserve the last entry for out-of-vocabulary words.
    listed_in = np.zeros(len(lexicon) + 1, np.uint64)
    for vocabulary, language_hash in zip(
        vocabularies, hash64(np.arange(len(languages)))
    ):
        listed_in[find_in_sorted(lexicon, vocabulary)] ^= language_hash

    weights, transitions = (
        np.zeros((num_rows, len(languages)), np.float32)
        for num_rows in (FEATURE_SLOTS, len(languages))
    )
    model = LanguageModel(
        [str(name) for name in languages], lexicon, listed_in, weights, transitions
    )
    if len(languages) > 1:
        _train(model, words, word_labels)
    return model


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, text_col: str = "text"
) -> DataFrame:
    """Predict each word's language with the forward-backward algorithm and aggregate the results per text.

    Adds ``lang_pred`` (the language with the highest expected fraction of words), ``score`` (that fraction)
    and ``segments`` (spans of consecutive words in the same language, as word index ranges). A word is a
    contiguous sequence of letters. Ties resolve to the first language in ``model.languages``.

    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the model has no
    languages. Rows are scored independently, including duplicates. Output columns overwrite existing
    columns of the same name; other columns pass through. Empty input yields an empty result.
    """
    target_bytes = SLICE_BYTES * 8 // max(8, len(model.languages))
    return add_computed_columns(
        repartition_if_small(docs),
        [sanitize_text(text_col)],
        partial(_predict_languages, model),
        PREDICTION_SCHEMA,
        target_bytes,
    )


def _sample_mixed_language_chains(
    language_offsets: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Sample word indices for one mini-batch of chains that occasionally switch to a random language and position."""
    is_switch = rng.random((CHAINS_PER_STEP, CHAIN_WORDS)) < SWITCH_RATE
    is_switch[:, 0] = True
    segment_sizes = np.diff(np.append(np.flatnonzero(is_switch), is_switch.size))
    labels = np.repeat(
        rng.integers(len(language_offsets) - 1, size=len(segment_sizes)), segment_sizes
    )
    return (
        language_offsets[labels]
        + concat_ranges(rng.integers(2**40, size=len(segment_sizes)), segment_sizes)
        % np.diff(language_offsets)[labels]
    )


def _train(model: LanguageModel, words: WordSpans, word_labels: np.ndarray) -> None:
    """Maximize the conditional likelihood with AdaGrad, using feature dropout to simulate unseen words."""
    rng = np.random.default_rng(0)
    language_offsets = run_offsets(word_labels)
    num_labels = len(model.languages)
    lengths = np.full(CHAINS_PER_STEP, CHAIN_WORDS)
    weight_grad_sq_sum = np.ones_like(model.weights)
    transition_grad_sq_sum = np.ones_like(model.transitions)
    for _ in range(max(MIN_STEPS, EPOCHS * len(word_labels) // lengths.sum())):
        batch_indices = _sample_mixed_language_chains(language_offsets, rng)
        features = model.features(
            words.texts, words.starts[batch_indices], words.ends[batch_indices]
        )
        keep_mask = rng.random(len(features.values)) >= DROPOUT
        keep_mask[features.offsets[:-1] + 2] = True
        features = RaggedArray(
            features.values[keep_mask], sizes_to_offsets(keep_mask)[features.offsets]
        )
        emission_grad, transition_grad = forward_backward(
            model.scores(features), lengths, model.transitions
        )

        chain_labels = word_labels[batch_indices].reshape(CHAINS_PER_STEP, CHAIN_WORDS)
        emission_grad[np.arange(len(batch_indices)), chain_labels.ravel()] -= 1
        np.subtract.at(
            transition_grad,
            (chain_labels[:, :-1].ravel(), chain_labels[:, 1:].ravel()),
            1,
        )
        buckets, bucket_indices = np.unique(features.values, return_inverse=True)
        word_indices = parent_indices(features.sizes)
        weight_grad = np.stack(
            [
                np.bincount(bucket_indices, emission_grad[word_indices, label])
                for label in range(num_labels)
            ],
            axis=1,
        )
        weight_grad_sq_sum[buckets] += weight_grad**2
        model.weights[buckets] -= (
            STEP_SIZE * weight_grad / np.sqrt(weight_grad_sq_sum[buckets])
        )
        transition_grad_sq_sum += transition_grad**2
        model.transitions[:] -= (
            TRANSITION_STEP_SIZE * transition_grad / np.sqrt(transition_grad_sq_sum)
        )


def _marginals(model: LanguageModel, words: WordSpans) -> np.ndarray:
    if len(model.languages) < 2 or not len(words.starts):
        return np.ones((len(words.starts), 1), np.float32)
    word_ids = pa.array(words.hashes()).dictionary_encode().indices.to_numpy()
    unique_indices = np.zeros(word_ids.max() + 1, int)
    unique_indices[word_ids] = np.arange(len(word_ids))
    scores = model.scores(
        model.features(
            words.texts, words.starts[unique_indices], words.ends[unique_indices]
        )
    )
    return forward_backward(
        scores.take(word_ids, axis=0), words.counts, model.transitions
    )[0]


def _predict_languages(model: LanguageModel, column: pa.Array) -> Columns:
    words = tokenize_normalized(column, is_letter)
    marginals = _marginals(model, words)
    doc_indices = parent_indices(words.counts)
    languages = pa.array(model.languages or [UNDETERMINED])
    expected_counts = np.stack(
        [np.bincount(doc_indices, probs, len(column)) for probs in marginals.T], axis=1
    )
    can_predict = pc.match_substring_regex(column, r"\pL").to_numpy(
        zero_copy_only=False
    ) & bool(model.languages)

    word_labels = marginals.argmax(axis=1)
    bounds = run_offsets(doc_indices, word_labels)
    segment_starts = bounds[:-1]
    doc_starts = words.offsets[doc_indices[bounds[:-1]]]
    segments = pa.record_batch(
        {
            "lang": languages.take(word_labels[segment_starts]),
            "start": segment_starts - doc_starts,
            "end": bounds[1:] - doc_starts,
        }
    )
    return {
        "lang_pred": pc.if_else(
            can_predict, languages.take(expected_counts.argmax(axis=1)), UNDETERMINED
        ),
        "score": np.where(
            can_predict, expected_counts.max(axis=1) / np.maximum(words.counts, 1), 0
        ).clip(0, 1),
        "segments": RaggedArray(
            segments.to_struct_array(), segment_starts.searchsorted(words.offsets)
        ).to_arrow(),
    }
