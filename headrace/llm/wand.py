"""A BM25 inverted index with block-max WAND threshold search, vectorized across queries."""

from __future__ import annotations

import numpy as np

from headrace.llm.arrays import (
    RaggedArray,
    distinct,
    find_in_sorted,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
    run_offsets,
)

K1, B = 1.2, 0.75
BLOCK_POSTINGS = 16
# Weights are quantized to integers so upper bounds sum exactly. Each item's weights sum to this or slightly more.
FULL_SCORE = 2**24


class Bm25Index:
    """Inverted index with BM25 weights normalized by each item's score against itself.

    A query containing all of an item's terms scores 1, so one threshold works for items of any length.
    Since the threshold is known at build time, each item's lowest-weight terms (totaling at most half
    the threshold) are pruned from the posting lists and assumed to match during candidate generation.
    They still count toward the exact score.
    """

    def __init__(self, items: RaggedArray, threshold: float) -> None:
        """Build the index from one row of token hashes per item."""
        self.size = len(items.sizes)
        self.vocabulary = distinct(items.values)
        self._terms = len(self.vocabulary)
        self._threshold = int(threshold * FULL_SCORE)
        keys = parent_indices(items.sizes) * self._terms + find_in_sorted(
            self.vocabulary, items.values
        )
        keys, term_freq = np.unique(keys, return_counts=True)
        item_ids, term_ids = np.divmod(keys, max(self._terms, 1))
        doc_freq = np.bincount(term_ids)[term_ids]
        idf = np.log(1 + (self.size - doc_freq + 0.5) / (doc_freq + 0.5))
        relative_length = items.sizes[item_ids] * self.size / max(len(items.values), 1)
        weights = (
            idf
            * term_freq
            * (K1 + 1)
            / (term_freq + K1 * (1 - B + B * relative_length))
        )
        weights = np.ceil(
            FULL_SCORE * weights / np.bincount(item_ids, weights)[item_ids]
        ).astype(np.int64)

        order = np.lexsort((weights, item_ids))
        term_ids = term_ids[order]
        weights = weights[order]
        offsets = sizes_to_offsets(np.bincount(item_ids, minlength=self.size))
        self._item_terms = RaggedArray(term_ids, offsets)
        self._item_weights = RaggedArray(weights, offsets)
        prefix_sums = sizes_to_offsets(weights)
        unpruned = np.flatnonzero(
            prefix_sums[1:] - prefix_sums[offsets[item_ids]] > self._threshold // 2
        )
        unpruned = unpruned[np.lexsort((item_ids[unpruned], term_ids[unpruned]))]
        self._build_postings(term_ids[unpruned], item_ids[unpruned], weights[unpruned])

    def _build_postings(
        self, term_ids: np.ndarray, item_ids: np.ndarray, weights: np.ndarray
    ) -> None:
        self._term, self._item, self._weight = term_ids, item_ids, weights
        self._keys = term_ids * (self.size + 1) + item_ids
        self._firsts = sizes_to_offsets(np.bincount(term_ids, minlength=self._terms))
        list_offsets = run_offsets(term_ids)
        block_offsets = run_offsets(
            term_ids, concat_ranges(0, np.diff(self._firsts)) // BLOCK_POSTINGS
        )
        self._list_max = np.repeat(
            np.maximum.reduceat(weights, list_offsets[:-1]), np.diff(list_offsets)
        )
        self._block_max = np.repeat(
            np.maximum.reduceat(weights, block_offsets[:-1]), np.diff(block_offsets)
        )
        self._block_end = np.repeat(
            item_ids[block_offsets[1:] - 1] + 1, np.diff(block_offsets)
        )

    def search(
        self, query_ids: np.ndarray, term_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query ID, item ID and score of every pair scoring at or above the threshold.

        Queries are passed as parallel arrays of query IDs and term indices into ``vocabulary``.
        """
        query_keys = distinct(query_ids * self._terms + term_ids)
        query_ids, item_ids = self._candidates(
            *np.divmod(query_keys, max(self._terms, 1))
        )
        terms = self._item_terms.take(item_ids)
        weights = self._item_weights.take(item_ids)
        matches = (
            find_in_sorted(
                query_keys,
                np.repeat(query_ids, terms.sizes) * self._terms + terms.values,
            )
            >= 0
        )
        scores = np.diff(sizes_to_offsets(weights.values * matches)[terms.offsets])
        is_hit = scores >= self._threshold
        return (
            query_ids[is_hit],
            item_ids[is_hit],
            np.minimum(scores[is_hit] / FULL_SCORE, 1),
        )

    def _seek(
        self, cursors: np.ndarray, item_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each cursor to the first posting at or after its target item, and flag whether one exists."""
        term_ids = self._term[cursors]
        next_cursors = self._keys.searchsorted(term_ids * (self.size + 1) + item_ids)
        has_posting = next_cursors < self._firsts[term_ids + 1]
        return np.where(has_posting, next_cursors, cursors), has_posting

    def _candidates(
        self, query_ids: np.ndarray, term_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Generate candidates with block-max WAND. Each iteration advances every query that still has a pivot."""
        min_score = self._threshold - self._threshold // 2
        is_indexed = self._firsts[term_ids] < self._firsts[term_ids + 1]
        query_ids = query_ids[is_indexed]
        cursors = self._firsts[term_ids[is_indexed]]
        candidate_queries = [query_ids[:0]]
        candidate_items = [query_ids[:0]]
        while len(query_ids):
            cursors = cursors[
                np.argsort(query_ids * self.size + self._item[cursors], kind="stable")
            ]
            item_ids = self._item[cursors]
            query_offsets = run_offsets(query_ids)
            cumulative_bounds = sizes_to_offsets(self._list_max[cursors])
            # The pivot is the first item where the cumulative upper bound reaches the threshold.
            pivots = (
                cumulative_bounds.searchsorted(
                    cumulative_bounds[query_offsets[:-1]] + min_score
                )
                - 1
            )
            has_pivot = np.repeat(pivots < query_offsets[1:], np.diff(query_offsets))
            pivots = item_ids[pivots[pivots < query_offsets[1:]]]
            query_ids = query_ids[has_pivot]
            cursors = cursors[has_pivot]
            item_ids = item_ids[has_pivot]
            query_idx = run_start_mask(query_ids).cumsum() - 1
            prefix = np.flatnonzero(item_ids <= pivots[query_idx])
            prefix_query_idx = query_idx[prefix]

            # Blocks spanning the pivot give an upper bound for it and every item up to the earliest block end.
            pivot_cursors, has_posting = self._seek(
                cursors[prefix], pivots[prefix_query_idx]
            )
            may_qualify = (
                np.bincount(
                    prefix_query_idx,
                    self._block_max[pivot_cursors] * has_posting,
                    len(pivots),
                )
                >= min_score
            )
            on_pivot = may_qualify[prefix_query_idx] & (
                self._item[pivot_cursors] == pivots[prefix_query_idx]
            )
            is_candidate = (
                np.bincount(
                    prefix_query_idx[on_pivot],
                    self._weight[pivot_cursors[on_pivot]],
                    len(pivots),
                )
                >= min_score
            )
            candidate_queries.append(query_ids[run_start_mask(query_ids)][is_candidate])
            candidate_items.append(pivots[is_candidate])

            item_ids[prefix] = np.where(
                has_posting, self._block_end[pivot_cursors], self.size
            )
            skip_targets = np.minimum.reduceat(item_ids, run_offsets(query_ids)[:-1])
            cursors[prefix], has_posting = self._seek(
                cursors[prefix],
                np.where(may_qualify, pivots + 1, skip_targets)[prefix_query_idx],
            )
            query_ids = np.delete(query_ids, prefix[~has_posting])
            cursors = np.delete(cursors, prefix[~has_posting])
        return np.concatenate(candidate_queries), np.concatenate(candidate_items)
