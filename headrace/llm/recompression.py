"""Recompression: a locally consistent parsing of words into symbols, so equal substrings parse the same way.

Each round merges every run of equal symbols, and every pair of a "left" and a "right" symbol, into a new
symbol. A symbol is identified by the hash of its words, which also determines its side. All tasks
therefore identify and merge symbols consistently, without shuffling a dictionary between rounds.

Whether a boundary between two symbols is retained depends on a few surrounding words, and the parse
records this context. A symbol is *interior* to a window if its entire context lies within the window.
Equal windows have the same interior symbols, regardless of the surrounding text.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

from headrace.llm.arrays import RangeHasher, hash64


class ParseResult(NamedTuple):
    """Symbol boundaries and their context. ``cuts[i]`` depends on the words from ``first[i]`` up to ``last[i]``."""

    cuts: np.ndarray
    first: np.ndarray
    last: np.ndarray


def recompress(hash_range: RangeHasher, n_words: int, rounds: int) -> ParseResult:
    """Parse a sequence of ``n_words`` words into symbols."""
    cuts = first = last = np.arange(n_words + 1)
    for level in range(rounds):
        symbol_hashes = hash_range(cuts[:-1], cuts[1:])
        is_right = (symbol_hashes >> level & 1).astype(bool)
        keep_mask = np.ones(len(cuts), bool)
        keep_mask[1:-1] = (symbol_hashes[:-1] != symbol_hashes[1:]) & (
            is_right[:-1] | ~is_right[1:]
        )
        keep_idx = np.flatnonzero(keep_mask)
        cuts = cuts[keep_idx]
        first = np.append(-1, first[:-1])[keep_idx]
        last = np.append(last[1:], n_words + 1)[keep_idx]
    return ParseResult(cuts, first, last)


def find_anchors(
    hash_range: RangeHasher, n_words: int, starts: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end word offsets of each window's anchor, a content-defined high-level symbol.

    The last level joins consecutive symbols into phrases a third of a window long, which rarely match
    by chance. Each window selects its interior phrase with the minimum hash, so neighbouring windows usually
    share an anchor. A window with no interior phrase, such as one inside a long run, is its own anchor.
    """
    # Symbols grow by a third per round. Stop when a boundary's context is about an eighth of a window on each side.
    cuts, first, last = recompress(
        hash_range, n_words, rounds=int(math.log(1 + window / 24, 4 / 3))
    )
    end_idx = cuts.searchsorted(cuts + max(1, window // 3))
    end_idx = end_idx[end_idx < len(cuts)]
    phrase_starts = cuts[: len(end_idx)]
    phrase_ends = cuts[end_idx]
    lower = first[: len(end_idx)].searchsorted(starts)
    upper = last[end_idx].searchsorted(starts + window, "right")
    window_idx = np.flatnonzero(lower < upper)
    phrase_idx = _range_argmin(
        hash64(hash_range(phrase_starts, phrase_ends)),
        lower[window_idx],
        upper[window_idx],
    )
    anchor_starts = starts.copy()
    anchor_ends = starts + window
    anchor_starts[window_idx], anchor_ends[window_idx] = (
        phrase_starts[phrase_idx],
        phrase_ends[phrase_idx],
    )
    return anchor_starts, anchor_ends


def _range_argmin(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the index of the leftmost minimum hash in each range, by covering it with two power-of-two spans."""
    minima = hashes << 32 | np.arange(len(hashes), dtype=np.uint64)
    result = np.zeros(len(starts), np.uint64)
    sizes = ends - starts
    span = 1
    while span <= sizes.max(initial=0):
        range_idx = np.flatnonzero((span <= sizes) & (sizes < 2 * span))
        result[range_idx] = np.minimum(
            minima[starts[range_idx]], minima[ends[range_idx] - span]
        )
        minima = np.minimum(minima[:-span], minima[span:])
        span = 2 * span
    return (result & 0xFFFFFFFF).astype(np.int64)
