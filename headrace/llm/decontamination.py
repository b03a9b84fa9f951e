"""Benchmark decontamination: detect training documents that contain benchmark items.

A BM25 index of the items is shipped to the tasks that scan the documents. Each document passage is used
as a query, and each retrieved item is verified by the word n-gram overlap of its question and answer
with the passage. Documents are shuffled only if the items span multiple shards and there are too many
leaks to broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headrace.llm.arrays import (
    RaggedArray,
    find_in_sorted,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
)
from headrace.llm.frames import Columns, add_computed_columns, sanitize_text
from headrace.llm.wand import Bm25Index
from headrace.llm.words import tokenize_normalized
from headrace.operators.evaluation import repartition_if_small
from headrace.operators.joins import skew_safe_join, materialize_lookup
from headrace.session import materialize

LEAKS_TYPE = "array<struct<item_id: long, score: double, question_overlap: double, answer_overlap: double>>"
MIN_STRIDE = 96
ITEM_BYTES = 32


class _BenchmarkShard(NamedTuple):
    """Benchmark items and their BM25 index. The first ``question_words`` words of an item are its question."""

    ids: list[int | None]
    words: RaggedArray
    question_words: np.ndarray
    index: Bm25Index


class _MatchCriteria(NamedTuple):
    ngram_words: int
    min_overlap: float
    min_words: int


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    *,
    text_col: str = "text",
    item_col: str = "item_id",
    question_col: str = "question",
    answer_col: str | None = "answer",
    min_score: float = 0.4,
    ngram_words: int = 5,
    min_overlap: float = 0.5,
    min_words: int = 8,
    shard_bytes: int = 8_000_000,
) -> DataFrame:
    """Add a ``leaks`` column listing the benchmark items found in each text, and a ``contaminated`` flag.

    Matching ignores case and punctuation. Passages overlap by the length of the longest item, so every
    occurrence of an item is fully contained in a passage. Each leak reports the item's integer id and the
    score and overlaps of its best-matching passage.

    Args:
        min_score: Minimum BM25 score to retrieve an item, as a fraction of the item's score against itself.
            There is no top-k cutoff.
        min_overlap: Minimum fraction of a retrieved item's question or answer that shared n-grams must cover
            for it to count as a leak.
        min_words: Minimum total number of words that shared n-grams must also cover. Shorter items must be
            fully covered.
        shard_bytes: Approximate size of the item text in each index shard. Each shard requires one pass over
            the documents, so a task holds at most one shard in memory regardless of benchmark size.

    Null or blank texts are never contaminated. A null question or answer is treated as empty, and items
    with no words never match. Items are deduplicated, and those without an id are reported with a null id.
    Document rows are checked independently, including duplicates. Output columns overwrite existing columns
    of the same name; other columns pass through. An empty benchmark flags no documents, and empty ``docs``
    yields an empty result.
    """
    if not 0 < min_score <= 1:
        raise ValueError("The least score must be above 0 and at most 1.")
    answer = sanitize_text(answer_col) if answer_col else F.lit("")
    items = items.select(
        F.col(item_col).cast("long"), sanitize_text(question_col), answer
    ).toDF("id", "question", "answer")
    items = items.distinct()
    text = sanitize_text(text_col)
    total_bytes = (
        items.agg(
            F.sum(F.octet_length("question") + F.octet_length("answer") + ITEM_BYTES)
        ).first()[0]
        or 0
    )
    shards = _build_shards(items, min_score, math.ceil(total_bytes / shard_bytes))
    add_leaks = (
        _add_leaks_multi_shard if total_bytes > shard_bytes else _add_leaks_single_shard
    )
    checked_df = add_leaks(
        repartition_if_small(docs),
        text,
        shards,
        _MatchCriteria(ngram_words, min_overlap, min_words),
    )
    leaks = F.coalesce("leaks", F.array().cast(LEAKS_TYPE))
    return checked_df.withColumns(
        {"leaks": F.sort_array(leaks), "contaminated": F.size(leaks) > 0}
    )


def _add_leaks_single_shard(
    docs: DataFrame,
    text: Column,
    shards: Iterable[_BenchmarkShard],
    rule: _MatchCriteria,
) -> DataFrame:
    """Add the ``leaks`` column by searching a single shard. The column is null if ``shards`` is empty."""
    if shard := next(iter(shards), None):
        return add_computed_columns(
            docs, [text], partial(_search_shard, shard, rule), f"leaks {LEAKS_TYPE}"
        )
    return docs.withColumn("leaks", F.lit(None).cast(LEAKS_TYPE))


def _add_leaks_multi_shard(
    docs: DataFrame,
    text: Column,
    shards: Iterable[_BenchmarkShard],
    rule: _MatchCriteria,
) -> DataFrame:
    """Materialize each shard's leaks in turn, then join them to ``docs`` on text digest. Unmatched rows get null."""
    digest = F.sha2(text, 256).alias("digest")
    shard_results = []
    for shard in shards:
        contaminated_df = _add_leaks_single_shard(docs, text, [shard], rule).where(
            F.size("leaks") > 0
        )
        shard_results.append(
            materialize(contaminated_df.select(digest, "leaks").distinct(), "leaks")
        )
    if not shard_results:
        return _add_leaks_single_shard(docs, text, [], rule)
    leaks_df = (
        reduce(DataFrame.union, shard_results)
        .groupBy("digest")
        .agg(F.flatten(F.collect_list("leaks")).alias("leaks"))
    )
    joined_df = skew_safe_join(
        docs.select(F.struct("*").alias("row"), digest),
        materialize_lookup(leaks_df),
        ["digest"],
    )
    return joined_df.select(
        F.col("row").withField("leaks", F.col("leaks")).alias("row")
    ).select("row.*")


def _build_shards(
    items: DataFrame, min_score: float, num_shards: int
) -> Iterator[_BenchmarkShard]:
    for shard_id in range(num_shards):
        shard_items = items.where(
            F.pmod(F.xxhash64("*"), F.lit(num_shards)) == shard_id
        )
        shard_items = shard_items.select(
            "id", "question", F.concat_ws(" ", "question", "answer").alias("text")
        ).toArrow()
        shard_items = shard_items.sort_by([("id", "ascending"), ("text", "ascending")])
        words = tokenize_normalized(shard_items["text"].combine_chunks())
        if len(words.starts):
            hashes = RaggedArray(words.hashes(), words.offsets)
            question_words = tokenize_normalized(
                shard_items["question"].combine_chunks()
            ).counts
            yield _BenchmarkShard(
                shard_items["id"].to_pylist(),
                hashes,
                question_words,
                Bm25Index(hashes, min_score),
            )


def _search_shard(
    shard: _BenchmarkShard, rule: _MatchCriteria, column: pa.Array
) -> Columns:
    words = tokenize_normalized(column)
    hashes = words.hashes()
    max_item_words = int(shard.words.sizes.max())
    stride = max(MIN_STRIDE, max_item_words)
    passage_counts = (np.maximum(words.counts - max_item_words, 0) // stride + 1) * (
        words.counts > 0
    )
    doc_indices = parent_indices(passage_counts)
    starts = words.offsets[doc_indices] + stride * concat_ranges(0, passage_counts)
    ends = np.minimum(
        starts + stride + max_item_words - 1, words.offsets[doc_indices + 1]
    )

    term_ids = find_in_sorted(shard.index.vocabulary, hashes)
    term_offsets = sizes_to_offsets(term_ids >= 0)
    query_sizes = term_offsets[ends] - term_offsets[starts]
    hits = shard.index.search(
        parent_indices(query_sizes),
        term_ids[term_ids >= 0][concat_ranges(term_offsets[starts], query_sizes)],
    )

    best_matches = [{} for _ in range(len(column))]
    for passage, item, score in zip(*[values.tolist() for values in hits]):
        passage_hashes, item_hashes = (
            hashes[starts[passage] : ends[passage]].tolist(),
            shard.words.row(item).tolist(),
        )
        parts = (
            item_hashes[: shard.question_words[item]],
            item_hashes[shard.question_words[item] :],
        )
        covered_counts = [
            _count_covered_words(part, passage_hashes, rule.ngram_words)
            for part in parts
        ]
        overlaps = [
            count / max(len(part), 1) for count, part in zip(covered_counts, parts)
        ]
        if max(overlaps) >= rule.min_overlap and sum(covered_counts) >= min(
            rule.min_words, len(item_hashes)
        ):
            leaks = best_matches[doc_indices[passage]]
            leaks[item] = max(
                leaks.get(item, ()), (sum(covered_counts), score, *overlaps)
            )
    return {
        "leaks": [
            [(shard.ids[item], *leak[1:]) for item, leak in leaks.items()]
            for leaks in best_matches
        ]
    }


def _count_covered_words(part: list[int], passage: list[int], ngram_words: int) -> int:
    """Count the words in ``part`` covered by n-grams shared with ``passage``.

    A part shorter than ``ngram_words`` is treated as a single n-gram.
    """
    ngram_size = min(ngram_words, len(part))
    passage_ngrams, part_ngrams = (
        zip(*[words[shift:] for shift in range(ngram_size)])
        for words in (passage, part)
    )
    passage_ngrams = set(passage_ngrams)
    return len(
        {
            start + shift
            for start, ngram in enumerate(part_ngrams)
            if ngram in passage_ngrams
            for shift in range(ngram_size)
        }
    )
