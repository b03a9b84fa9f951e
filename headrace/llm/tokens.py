"""Tokenization with the ``tokenizers`` library, using a per-worker cache to avoid re-encoding repeated words."""

from __future__ import annotations

import json
import os
import unicodedata
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from headrace.llm.arrays import RaggedArray, sizes_to_offsets, concat_ranges
from headrace.llm.words import WHITE_SPACE, TextBuffer

# Tokenizers that start a new word wherever whitespace or ASCII punctuation follows a letter, and wherever
# whitespace follows a visible ASCII character. Each is identified by its normalizer and pre-tokenizer steps.
_BYTE_LEVEL_CONFIG = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
}
_WORD_SPLIT_PATTERN = {
    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
}
WORD_CACHEABLE_PIPELINES = [
    [{**_BYTE_LEVEL_CONFIG, "use_regex": True}],
    [
        {"type": "NFC"},
        {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
        {"type": "Lowercase"},
        {
            "type": "Split",
            "pattern": _WORD_SPLIT_PATTERN,
            "behavior": "Removed",
            "invert": True,
        },
        {**_BYTE_LEVEL_CONFIG, "use_regex": False},
    ],
]

OTHER, LETTER, DIGIT, SIGN, SPACE = range(5)
MEMO_SLOTS, MEMO_IDS = 2**21, 2**23
WORDS_PER_CALL = 256


def resolve_tokenizer_path(name: str) -> Path:
    """Resolve ``name`` against the ``TOKENIZER_DIR`` environment variable, unless it is an absolute path."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), name)


class Encoder:
    """Encodes whole texts without special tokens, and appends ``end_id`` to each.

    The tokenizer file is read once and broadcast, so executors need no local copy. Special token strings
    inside a text are encoded as ordinary text, so a document cannot inject a document boundary.
    """

    def __init__(self, spark: SparkSession, tokenizer: str, end_id: int) -> None:
        definition = resolve_tokenizer_path(tokenizer).read_text(encoding="utf-8")
        self._shared = spark.sparkContext.broadcast({"definition": definition})
        self._by_word = _supports_word_cache(json.loads(definition))
        self._end_id = end_id
        max_token_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        self.dtype = np.dtype("<u2" if max_token_id < 2**16 else "<u4")

    def __call__(self, column: pa.Array) -> RaggedArray:
        # Workers retain broadcast values between tasks, so the word cache stored in this one is reused too.
        worker_state = self._shared.value
        if "memo" not in worker_state:
            worker_state["memo"] = _CachedTokenizer(worker_state["definition"])
        token_ids = (
            worker_state["memo"].by_word(column)
            if self._by_word
            else worker_state["memo"].whole(column)
        )
        ids_with_eos = np.insert(
            token_ids.values.astype(self.dtype, copy=False),
            token_ids.offsets[1:],
            self._end_id,
        )
        return RaggedArray(
            ids_with_eos, token_ids.offsets + np.arange(len(token_ids.offsets))
        )


def _supports_word_cache(config: dict) -> bool:
    steps = []
    for stage, steps_key in (
        ("normalizer", "normalizers"),
        ("pre_tokenizer", "pretokenizers"),
    ):
        if config[stage]:
            steps += config[stage].get(steps_key, [config[stage]])
    return steps in WORD_CACHEABLE_PIPELINES and all(
        token["special"] for token in config["added_tokens"]
    )


def _classify_char(character: str) -> int:
    if character in WHITE_SPACE:
        return SPACE
    if "!" <= character <= "~" and not character.isalpha():
        return DIGIT if character.isdigit() else SIGN
    # Accept only letters that are stable across Unicode versions and remain letters after normalisation.
    forms = character + unicodedata.normalize("NFC", character).lower()
    is_stable_letter = forms.isalpha() and unicodedata.ucd_3_2_0.category(
        character
    ).startswith("L")
    return LETTER if is_stable_letter else OTHER


class _CachedTokenizer:
    """A tokenizer with a fixed-size, direct-mapped cache. Each slot holds the token ids of the last word hashed to it."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._slots = np.zeros(
            MEMO_SLOTS, [("hash", "u8"), ("start", "i4"), ("size", "i4")]
        )
        self._ids = np.zeros(MEMO_IDS, np.uint32)
        self._used = 0

    def whole(self, column: pa.Array) -> RaggedArray:
        rows = [
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in column.to_pylist()
        ]
        return RaggedArray(
            np.fromiter(chain.from_iterable(rows), np.uint32),
            sizes_to_offsets([len(row) for row in rows]),
        )

    def by_word(self, column: pa.Array) -> RaggedArray:
        texts = TextBuffer(column)
        char_classes = texts.kinds(_classify_char)
        boundaries = np.zeros(len(texts.data) + 1, bool)
        prev_class = char_classes[:-1]
        next_class = char_classes[1:]
        boundaries[1:-1] = (prev_class == LETTER) & (next_class == SIGN) | (
            prev_class != OTHER
        ) & (prev_class != SPACE) & (next_class == SPACE)
        boundaries[texts.offsets] = True
        boundaries = np.flatnonzero(boundaries)
        hashes = texts.hashes(boundaries[:-1], boundaries[1:])

        if self._used > MEMO_IDS - len(texts.data) // 2:
            self._slots[:], self._used = 0, 0
        entries = self._slots.take((hashes % MEMO_SLOTS).view(np.int64))
        cache_misses = np.flatnonzero(entries["hash"] != hashes)
        new_hashes, first_idx, inverse_idx = np.unique(
            hashes[cache_misses], return_index=True, return_inverse=True
        )
        entries[cache_misses] = self._learn(
            new_hashes,
            texts.strings(
                boundaries[cache_misses[first_idx]],
                boundaries[cache_misses[first_idx] + 1],
            ),
        )[inverse_idx]
        offsets = sizes_to_offsets(entries["size"])[
            boundaries.searchsorted(texts.offsets)
        ]
        return RaggedArray(
            self._ids[concat_ranges(entries["start"], entries["size"])], offsets
        )

    def _learn(self, hashes: np.ndarray, words: list[str]) -> np.ndarray:
        entries = np.zeros(len(words), self._slots.dtype)
        token_ids = []
        for start in range(0, len(words), WORDS_PER_CALL):
            word_batch = words[start : start + WORDS_PER_CALL]
            encoded = self._tokenizer.encode(
                word_batch, is_pretokenized=True, add_special_tokens=False
            )
            token_ids += encoded.ids
            word_idx = np.array(encoded.word_ids, int)
            entries["size"][start : start + len(word_batch)] = np.bincount(
                word_idx, minlength=len(word_batch)
            )
        entries["hash"], entries["start"] = (
            hashes,
            self._used + sizes_to_offsets(entries["size"])[:-1],
        )
        end = self._used + len(token_ids)
        if end > len(self._ids):
            self._ids = np.resize(self._ids, end)
        self._ids[self._used : end], self._used = token_ids, end
        self._slots[hashes % MEMO_SLOTS] = entries
        return entries
