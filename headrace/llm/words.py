"""Vectorized tokenization and token hashing over Arrow buffers."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from headrace.llm.arrays import hash64, sizes_to_offsets, concat_ranges

WHITE_SPACE = " \t\n\v\f\r"
LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


class TextBuffer:
    """A string column stored as contiguous UTF-8 bytes. Nulls are treated as empty strings."""

    def __init__(self, column: pa.Array) -> None:
        column = column.fill_null("").cast(pa.large_binary())
        _, offsets, content = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        self.offsets = offsets - offsets[0]
        self._padded = bytes(content[offsets[0] : offsets[-1]]) + bytes(8)
        self.data = np.frombuffer(self._padded, np.uint8)[:-8]
        self._eight_bytes = np.ndarray(
            len(self.data) + 1, "<u8", self._padded, strides=1
        )

    def load(self, starts: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        """Read up to eight bytes at each start offset as a little-endian integer."""
        return self._eight_bytes[starts] & LOW_BYTE_MASKS[np.minimum(sizes, 8)]

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each byte range."""
        sizes = ends - starts
        hashes = hash64(self.load(starts, sizes), sizes)
        long_spans = np.flatnonzero(sizes > 8)
        tail_chunks = (sizes[long_spans] - 1) // 8
        chunk_idx = concat_ranges(1, tail_chunks)
        chunk_starts = np.repeat(starts[long_spans], tail_chunks) + 8 * chunk_idx
        tail_hashes = hash64(
            self.load(
                chunk_starts, np.repeat(ends[long_spans], tail_chunks) - chunk_starts
            ),
            -chunk_idx,
        )
        hashes[long_spans] = hash64(
            hashes[long_spans]
            + np.add.reduceat(tail_hashes, sizes_to_offsets(tail_chunks)[:-1])
        )
        return hashes

    def strings(self, starts: np.ndarray, ends: np.ndarray) -> list[str]:
        return [
            self._padded[start:end].decode()
            for start, end in zip(starts.tolist(), ends.tolist())
        ]

    def among(self, characters: str) -> np.ndarray:
        """Return a mask of the bytes that match any of the given ASCII characters."""
        return self._translate(
            bytes(chr(code) in characters for code in range(256))
        ).view(bool)

    def kinds(self, classify: Callable[[str], int]) -> np.ndarray:
        """Label each byte with the class (0 to 255) of the character it belongs to."""
        classes = self._translate(
            bytes(classify(chr(code)) for code in range(128)) + bytes(128)
        ).copy()
        lead_offsets = np.flatnonzero(self.data >= 0xC0)
        sizes = (
            2 + (self.data[lead_offsets] >= 0xE0) + (self.data[lead_offsets] >= 0xF0)
        )
        codes, inverse = np.unique(self.load(lead_offsets, sizes), return_inverse=True)
        code_classes = [
            classify(code.to_bytes(4, "little").decode()[0]) for code in codes.tolist()
        ]
        classes[concat_ranges(lead_offsets, sizes)] = np.repeat(
            np.array(code_classes, np.uint8)[inverse], sizes
        )
        return classes

    def runs(self, classes: np.ndarray) -> WordSpans:
        """Return the spans of consecutive same-class bytes within each text, skipping class 0."""
        is_boundary = np.zeros(len(classes) + 1, bool)
        is_boundary[1:-1] = classes[1:] != classes[:-1]
        is_boundary[self.offsets] = True
        in_token = classes != 0
        starts = np.flatnonzero(is_boundary[:-1] & in_token)
        ends = np.flatnonzero(is_boundary[1:] & in_token) + 1
        return WordSpans(self, starts, ends, starts.searchsorted(self.offsets))

    def _translate(self, table: bytes) -> np.ndarray:
        return np.frombuffer(self._padded.translate(table), np.uint8)[:-8]


class WordSpans(NamedTuple):
    """Byte ranges of the tokens in ``texts``. The spans for text ``i`` start at index ``offsets[i]``."""

    texts: TextBuffer
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        return self.texts.hashes(self.starts, self.ends)


def tokenize_whitespace(column: pa.Array) -> WordSpans:
    """Split on ASCII whitespace without normalizing the tokens."""
    texts = TextBuffer(column)
    return texts.runs(~texts.among(WHITE_SPACE))


def is_letter(character: str) -> bool:
    """Return whether the character is a Unicode letter or combining mark."""
    return unicodedata.category(character)[0] in "LM"


def is_letter_or_digit(character: str) -> bool:
    return unicodedata.category(character)[0] in "LMN"


def tokenize_normalized(
    column: pa.Array, is_word_char: Callable[[str], bool] = is_letter_or_digit
) -> WordSpans:
    """Split text in any script into lowercase tokens, dropping punctuation."""
    texts = TextBuffer(pc.utf8_lower(column))
    return texts.runs(texts.kinds(is_word_char))
