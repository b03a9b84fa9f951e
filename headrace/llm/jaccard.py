"""Exact Jaccard similarity self-join of documents on their word n-grams (shingles).

1. Documents with identical shingle sets are deduplicated, with the smallest id as their representative.
2. Two similar sets must share one of their rarest shingles (prefix filtering). The smallest id with such
   a shingle is a *leader* of every set that has it, so similar sets always share a leader.
3. Each leader's sets are bucketed into bands by size, and large bands are split into blocks. A *tile*
   pairs a block with itself or with another block in the same or the next band. Each tile is processed
   by a single task.
4. Tiles are prefiltered using only a hashed bitmap of each set. Each bit that differs between two bitmaps
   implies a shingle present in only one set, which gives an upper bound on the overlap.
5. Sets in a candidate pair that can still meet the threshold are shuffled in full and intersected as
   sorted arrays.

Thousands of near-duplicates of one text would produce many tiles. Jaccard distance satisfies the triangle
inequality, so all sets within half the maximum distance of their consensus set match each other. Edges
within such a *core* are counted without pairwise comparison, and its members are compared only with sets
outside it.

Shingles are compared by 64-bit hashes, and whole sets by 128-bit digests.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headrace.llm.arrays import (
    RaggedArray,
    RangeHasher,
    find_in_sorted,
    hash64,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    duplicate_mask,
    run_start_mask,
)
from headrace.llm.components import (
    EDGE_SUMMARY_SCHEMA,
    summarize_core_edges,
    summarize_edges,
    tile_key_columns,
    with_component_ids,
)
from headrace.llm.frames import (
    Columns,
    map_groups,
    map_slices,
    deduplicate_by_id,
    sanitize_text,
    exclude_ids,
)
from headrace.llm.records import MARKER, OPEN, new_records, reduce_records
from headrace.llm.words import tokenize_whitespace
from headrace.operators.evaluation import repartition_if_small
from headrace.operators.joins import skew_safe_join
from headrace.session import materialize

BLOCK_SHINGLES = 250_000
# Core detection costs an extra pass over the texts, so it only pays off above CROWDED_BLOCKS blocks. The
# consensus is computed from a sample of about CONSENSUS_SETS sets. Neither setting affects the result.
CROWDED_BLOCKS, CONSENSUS_SETS = 8, 32
# Minimum bits per shingle for the shuffled prefilter bitmaps and for the bitmaps built during verification.
SCREENING_BITS, VERIFYING_BITS = 1.5, 4
TILE_KEYS = ["leader", "low", "high"]
# A fixed-size table ranks the most frequent shingles last. The ranking does not affect the result.
RANKED_SHINGLES, RANK_SLOTS = 500_000, 2**23

POSTING_DTYPE = np.dtype([("key", "u8"), ("doc", "i8"), ("state", "u1")])
SHARED = MARKER + 1


def jaccard_join(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_sets: int = 512,
) -> DataFrame:
    """Link all pairs of documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Texts are split on ASCII whitespace, and only ASCII letters are lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle.

    Returns:
        One row per document with its integer id, ``n_shingles``, ``n_links`` (number of directly linked
        documents), ``component_id`` (smallest id in its connected component) and ``kept`` (whether the
        document has that id).

    Null or blank texts have no shingles and are never linked. The threshold is inclusive. Rows are
    deduplicated by id, keeping the greatest text. Rows with a null id are never linked and are kept with a
    null ``component_id``. Other columns are ignored. Empty input yields an empty result.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "The threshold must be above 0 and at most 1, and a shingle needs a word."
        )
    min_similarity = Fraction(threshold).limit_denominator(10**6)
    texts = docs.select(
        F.col(id_col).cast("long").alias("doc"), sanitize_text(text_col).alias("text")
    )
    texts = deduplicate_by_id(texts, "doc", "text")

    sets_schema = "doc long, n_shingles long, digest binary, bitmap array<long>, common array<long>"
    sets = materialize(
        map_slices(
            repartition_if_small(texts),
            "text",
            partial(_summarize_sets, shingle_words),
            sets_schema,
        ),
        "sets",
    )
    can_link = (F.col("n_shingles") > 0) & F.col("doc").isNotNull()
    unique_sets = sets.where(can_link).groupBy("digest", "n_shingles")
    unique_sets = materialize(
        unique_sets.agg(F.min("doc").alias("node"), F.count("*").alias("copies")),
        "originals",
    )

    emit_postings = partial(
        _prefix_postings,
        shingle_words,
        min_similarity,
        _estimate_shingle_frequencies(sets),
    )
    estimated_postings = (
        unique_sets.agg(
            F.sum(F.col("n_shingles") * float(1 - min_similarity) + 1)
        ).first()[0]
        or 0
    )
    texts_with_id = texts.where(F.col("doc").isNotNull())
    shared = reduce_records(
        repartition_if_small(texts_with_id),
        emit_postings,
        _mark_shared_postings,
        _postings_to_columns,
        POSTING_DTYPE,
        int(estimated_postings),
        "key long, node long",
    )

    candidate_sets = _with_leaders(unique_sets.drop("digest"), shared)
    texts_with_id = texts_with_id.withColumnRenamed("doc", "node")
    core_edges = _find_core_edges(
        candidate_sets,
        texts_with_id,
        shingle_words,
        min_similarity,
        CROWDED_BLOCKS * block_sets,
    )
    tiles = _tiles(candidate_sets, core_edges, min_similarity, block_sets)
    tiles_with_bitmaps = tiles.join(
        sets.select(F.col("doc").alias("node"), "bitmap"), "node"
    )
    tiles = map_groups(
        tiles_with_bitmaps,
        TILE_KEYS,
        "bitmap",
        partial(_prefilter_tiles, min_similarity),
        tiles.schema.toNullable().toDDL(),
    )
    verify = partial(_verify_tiles, shingle_words, min_similarity)
    edge_summary = map_groups(
        tiles.join(texts_with_id, "node"),
        TILE_KEYS,
        "text",
        verify,
        EDGE_SUMMARY_SCHEMA,
    ).union(core_edges)

    columns = ["doc", "n_shingles", "n_links", "component_id"]
    linkable_df = (
        sets.where(can_link)
        .join(with_component_ids(unique_sets, edge_summary), ["digest", "n_shingles"])
        .select(columns)
    )
    unlinkable_df = sets.where(~can_link).select("doc", "n_shingles", F.lit(0), "doc")
    is_representative = F.col("doc").eqNullSafe(F.col("component_id"))
    return (
        linkable_df.union(unlinkable_df)
        .withColumn("kept", is_representative)
        .withColumnRenamed("doc", id_col)
    )


def drop_near_duplicates(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", **options
) -> DataFrame:
    """Keep only the document with the smallest id in each ``jaccard_join`` component, preserving all columns."""
    docs = deduplicate_by_id(docs, id_col, text_col)
    components_df = jaccard_join(docs, id_col=id_col, text_col=text_col, **options)
    return exclude_ids(docs, id_col, components_df.where(~F.col("kept")).select(id_col))


def shingle_sets(texts: pa.Array, shingle_words: int) -> RaggedArray:
    """Return the distinct shingle hashes of each text, in ascending order."""
    words = tokenize_whitespace(pc.ascii_lower(texts))
    counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    starts = concat_ranges(words.offsets[:-1], counts)
    ends = starts + np.repeat(np.minimum(words.counts, shingle_words), counts)
    shingles = RaggedArray(
        RangeHasher(words.hashes())(starts, ends), sizes_to_offsets(counts)
    )
    shingles.sort_rows()
    is_first = run_start_mask(shingles.values, parent_indices(counts))
    return RaggedArray(
        shingles.values[is_first], sizes_to_offsets(is_first)[shingles.offsets]
    )


def _compute_digests(sets: RaggedArray) -> np.ndarray:
    halves = [
        np.diff(sizes_to_offsets(hash64(sets.values, seed), np.uint64)[sets.offsets])
        for seed in (1, 2)
    ]
    return np.stack(halves, axis=1)


def _unique_set_indices(digests: np.ndarray, ids: np.ndarray) -> np.ndarray:
    order = np.lexsort((ids, *digests.T))
    return np.sort(order[run_start_mask(*digests[order].T)])


def _summarize_sets(shingle_words: int, batch: pa.RecordBatch) -> Columns:
    """Compute each set's size, digest and bitmap, plus the shingles it shares with other sets in the batch."""
    sets = shingle_sets(batch["text"], shingle_words)
    digests = _compute_digests(sets)
    unique_indices = _unique_set_indices(digests, np.arange(len(batch)))
    unique_sets = sets.take(unique_indices)
    is_common = duplicate_mask(unique_sets.values)
    common_counts = np.bincount(
        unique_indices[parent_indices(unique_sets.sizes)[is_common]],
        minlength=len(batch),
    )
    return {
        "doc": batch["doc"],
        "n_shingles": sets.sizes,
        "digest": RaggedArray(
            digests.ravel(), 2 * np.arange(len(batch) + 1)
        ).to_bytes(),
        "bitmap": _build_bitmaps(sets, SCREENING_BITS).to_arrow(),
        "common": RaggedArray(
            unique_sets.values[is_common].view(np.int64),
            sizes_to_offsets(common_counts),
        ).to_arrow(),
    }


def _estimate_shingle_frequencies(sets: DataFrame) -> np.ndarray:
    """Estimate log-scaled shingle frequencies across the corpus, stored as one byte per hash bucket."""
    counts = (
        sets.select(F.explode("common").alias("shingle")).groupBy("shingle").count()
    )
    top_shingles = (
        counts.orderBy(F.desc("count"), "shingle").limit(RANKED_SHINGLES).toArrow()
    )
    levels = np.zeros(min(RANK_SLOTS, 32 * len(top_shingles) + 1), np.uint8)
    buckets = top_shingles["shingle"].to_numpy().view(np.uint64) % len(levels)
    np.maximum.at(
        levels,
        buckets,
        (4 * np.log2(top_shingles["count"].to_numpy())).astype(np.uint8),
    )
    return levels


def _prefix_postings(
    shingle_words: int, share: Fraction, levels: np.ndarray, batch: pa.RecordBatch
) -> np.ndarray:
    """Build postings for each set's prefix of rarest shingles.

    The prefix has one more shingle than another set can be missing while still reaching similarity ``share``.
    """
    sets = shingle_sets(batch["text"], shingle_words)
    ids = batch["doc"].to_numpy()
    unique_indices = _unique_set_indices(_compute_digests(sets), ids)
    ranked = RaggedArray(
        levels[sets.values % len(levels)].astype(np.uint64) << 56 | sets.values >> 8,
        sets.offsets,
    )
    ranked.sort_rows()
    sizes = sets.sizes[unique_indices]
    prefix_lengths = np.minimum(
        sizes, sizes * (share.denominator - share.numerator) // share.denominator + 1
    )
    keys = ranked.values[concat_ranges(sets.offsets[unique_indices], prefix_lengths)]
    return _mark_shared_postings(
        new_records(
            POSTING_DTYPE,
            key=keys,
            doc=np.repeat(ids[unique_indices], prefix_lengths),
            state=OPEN,
        )
    )


def _mark_shared_postings(postings: np.ndarray) -> np.ndarray:
    """Mark ``OPEN`` postings with a duplicate key as ``SHARED``, leaving one ``MARKER`` record per such key."""
    is_duplicate = (postings["state"] <= MARKER) & duplicate_mask(postings["key"])
    is_open = postings["state"] == OPEN
    duplicate_keys = np.unique(postings["key"][is_duplicate])
    markers = new_records(
        POSTING_DTYPE,
        key=duplicate_keys,
        doc=np.zeros_like(duplicate_keys),
        state=MARKER,
    )
    postings["state"][is_duplicate & is_open] = SHARED
    return np.concatenate([postings[~is_duplicate | is_open], markers])


def _postings_to_columns(shared: np.ndarray) -> Columns:
    return {"key": shared["key"].astype(np.int64), "node": shared["doc"].copy()}


def _with_leaders(unique_sets: DataFrame, shared: DataFrame) -> DataFrame:
    """Return the sets that share a prefix shingle with another set, adding a sorted ``leaders`` array."""
    shared = materialize(shared.join(unique_sets, "node", "left_semi"), "shared")
    key_leaders = shared.groupBy("key").agg(
        F.min("node").alias("leader"), F.count("*").alias("holders")
    )
    key_leaders = materialize(
        key_leaders.where("holders > 1").drop("holders"), "holders"
    )
    node_leader_pairs = (
        skew_safe_join(shared, key_leaders, ["key"], "inner")
        .select("node", "leader")
        .distinct()
    )
    leaders = node_leader_pairs.groupBy("node").agg(
        F.sort_array(F.collect_list("leader")).alias("leaders")
    )
    return materialize(leaders.join(unique_sets, "node"), "leaders")


def _find_core_edges(
    candidate_sets: DataFrame,
    texts: DataFrame,
    shingle_words: int,
    share: Fraction,
    size_threshold: int,
) -> DataFrame:
    """Group sets by first leader and summarize the core edges of each group larger than ``size_threshold``.

    The smallest id in each core is used as ``parent``.
    """
    members = candidate_sets.select(
        "node", "copies", F.col("leaders")[0].alias("leader")
    )
    large_groups = (
        members.groupBy("leader").count().where(F.col("count") > size_threshold)
    )
    if large_groups.isEmpty():
        return members.toDF("node", "parent", "links").limit(0)
    members = skew_safe_join(
        members, materialize(large_groups, "crowds"), ["leader"], "inner"
    )
    members = materialize(members.join(texts, "node"), "crowded")
    sampled_members = members.where(
        F.pmod(F.xxhash64("node"), F.col("count")) < CONSENSUS_SETS
    )
    compute_consensus = partial(_compute_consensus_sets, shingle_words)
    centres = materialize(
        map_groups(
            sampled_members,
            ["leader"],
            "text",
            compute_consensus,
            "leader long, centre array<long>",
        ),
        "centres",
    )

    members_with_centres = skew_safe_join(members, centres, ["leader"], "inner")
    filter_core = partial(_filter_near_centre, shingle_words, share)
    core_members = map_slices(
        members_with_centres, "text", filter_core, "node long, copies long, leader long"
    )
    return summarize_core_edges(core_members.withColumnRenamed("leader", "core"))


def _compute_consensus_sets(
    shingle_words: int, batch: pa.RecordBatch, bounds: list[int]
) -> Columns:
    sets = shingle_sets(batch["text"], shingle_words)
    centres = []
    for start, end in zip(bounds, bounds[1:]):
        shingles, counts = np.unique(
            sets.take(np.arange(start, end)).values, return_counts=True
        )
        centres.append(shingles[2 * counts > end - start].view(np.int64))
    return {"leader": batch["leader"].take(bounds[:-1]), "centre": centres}


def _filter_near_centre(
    shingle_words: int, share: Fraction, batch: pa.RecordBatch
) -> Columns:
    sets = shingle_sets(batch["text"], shingle_words)
    centres = RaggedArray.from_arrow(batch["centre"])
    overlaps = [
        (find_in_sorted(centres.row(row).view(np.uint64), sets.row(row)) >= 0).sum()
        for row in range(len(batch))
    ]
    in_core = _meets_threshold(
        (1 + share) / 2, np.array(overlaps), sets.sizes + centres.sizes
    )
    return dict(zip(batch.column_names, batch.filter(in_core).columns))


def _tiles(
    candidate_sets: DataFrame, core_edges: DataFrame, share: Fraction, block_sets: int
) -> DataFrame:
    """Assign sets to blocks and return one row per set and tile. Each core gets separate blocks within a band."""
    # Similar sets differ in size by less than one band.
    band = F.floor(F.log("n_shingles") / (0.001 - math.log(share)))
    members = candidate_sets.join(
        core_edges.selectExpr("node", "parent AS core"), "node", "left"
    )
    members = members.withColumn("kind", F.struct(band.alias("band"), "core"))
    members = members.withColumn("leader", F.explode("leaders"))
    load_factor = F.greatest(
        F.count("*") / block_sets, F.sum("n_shingles") / BLOCK_SHINGLES
    )
    num_blocks = F.least(F.ceil(load_factor), F.count("*"))
    leader_window = Window.partitionBy("leader")
    groups = members.groupBy("leader", "kind").agg(
        F.count("*").alias("sets"), num_blocks.alias("blocks")
    )
    groups = groups.withColumn(
        "first", F.sum("blocks").over(leader_window.orderBy("kind")) - F.col("blocks")
    )
    adjacent_groups = F.collect_list(F.struct("kind.core", "first", "blocks")).over(
        leader_window.orderBy("kind.band").rangeBetween(-1, 1)
    )

    def get_partner_blocks(other: Column) -> Column:
        skip_comparison = (other["core"] == F.col("kind.core")) | (
            other["first"] == F.col("first")
        ) & (F.col("sets") == 1)
        return F.when(skip_comparison, F.array()).otherwise(
            F.sequence(other["first"], other["first"] + other["blocks"] - 1)
        )

    groups = groups.withColumn("near", adjacent_groups).withColumn(
        "partners", F.flatten(F.transform("near", get_partner_blocks))
    )
    assignments = members.join(
        materialize(groups.drop("near"), "bands"), ["leader", "kind"]
    )
    block = F.col("first") + F.pmod(F.xxhash64("node"), F.col("blocks"))
    assignments = assignments.select(
        "*", block.alias("block"), F.explode("partners").alias("partner")
    )
    return assignments.select(
        *candidate_sets.columns,
        "leader",
        "block",
        *tile_key_columns(F.col("block"), F.col("partner")),
    )


def _build_bitmaps(sets: RaggedArray, bits_per_shingle: float) -> RaggedArray:
    """Hash each set into a bitmap of 64-bit words. Widths are powers of two, so bitmaps can be OR-folded to match."""
    widths = 2 ** np.ceil(
        np.log2(np.maximum(bits_per_shingle * sets.sizes, 64))
    ).astype(np.int64)
    bit_offsets = sizes_to_offsets(widths)
    bits = np.zeros(bit_offsets[-1], bool)
    bits[
        np.repeat(bit_offsets[:-1], sets.sizes)
        + (sets.values.view(np.int64) & np.repeat(widths - 1, sets.sizes))
    ] = True
    return RaggedArray(np.packbits(bits).view(np.int64), bit_offsets // 64)


def _meets_threshold(
    share: Fraction, overlap: np.ndarray, total_size: np.ndarray
) -> np.ndarray:
    return share.denominator * overlap >= share.numerator * (total_size - overlap)


def _candidates(
    share: Fraction, bitmaps: RaggedArray, batch: pa.RecordBatch, bounds: list[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each row index with the candidates in its tile whose bitmap overlap bound meets the threshold."""
    leaders = RaggedArray.from_arrow(batch["leaders"])
    sizes, block, leader, low, high = (
        batch[name].to_numpy() for name in ("n_shingles", "block", *TILE_KEYS)
    )
    for start, end in zip(bounds, bounds[1:]):
        rows = np.arange(start, end)
        tile_bitmaps = bitmaps.take(rows)
        folded = np.zeros((len(rows), tile_bitmaps.sizes.min()), np.uint64)
        fold_indices = (
            parent_indices(tile_bitmaps.sizes),
            concat_ranges(0, tile_bitmaps.sizes) % folded.shape[1],
        )
        np.bitwise_or.at(folded, fold_indices, tile_bitmaps.values.view(np.uint64))
        high_rows = rows[block[rows] == high[start]]
        for row in rows[block[rows] == low[start]].tolist():
            candidates = (
                high_rows[high_rows > row] if low[row] == high[row] else high_rows
            )
            total_size = sizes[row] + sizes[candidates]
            hamming_distances = np.bitwise_count(
                folded[row - start] ^ folded[candidates - start]
            ).sum(axis=1, dtype=np.int64)
            candidates = candidates[
                _meets_threshold(
                    share, (total_size - hamming_distances) // 2, total_size
                )
            ]
            # Emit each pair only under its smallest common leader to avoid double counting.
            if len(candidates) and len(
                smaller_leaders := leaders.row(row)[leaders.row(row) < leader[row]]
            ):
                candidates = candidates[
                    _intersection_sizes(smaller_leaders, leaders.take(candidates)) == 0
                ]
            if len(candidates):
                yield row, candidates


def _prefilter_tiles(
    share: Fraction, batch: pa.RecordBatch, bounds: list[int]
) -> Columns:
    has_candidate = np.zeros(len(batch), bool)
    for row, candidates in _candidates(
        share, RaggedArray.from_arrow(batch["bitmap"]), batch, bounds
    ):
        has_candidate[row] = has_candidate[candidates] = True
    return dict(zip(batch.column_names, batch.filter(has_candidate).columns))


def _verify_tiles(
    shingle_words: int, share: Fraction, batch: pa.RecordBatch, bounds: list[int]
) -> Columns:
    sets = shingle_sets(batch["text"], shingle_words)
    left = [np.zeros(0, int)]
    right = [np.zeros(0, int)]
    sizes = sets.sizes
    for row, candidates in _candidates(
        share, _build_bitmaps(sets, VERIFYING_BITS), batch, bounds
    ):
        candidates = candidates[
            _meets_threshold(
                share,
                _intersection_sizes(sets.row(row), sets.take(candidates)),
                sizes[row] + sizes[candidates],
            )
        ]
        left.append(np.full(len(candidates), row))
        right.append(candidates)
    ids = batch["node"].to_numpy()
    copies = batch["copies"].to_numpy()
    return summarize_edges(ids, copies, np.concatenate(left), np.concatenate(right))


def _intersection_sizes(sorted_values: np.ndarray, sets: RaggedArray) -> np.ndarray:
    return np.diff(
        sizes_to_offsets(find_in_sorted(sorted_values, sets.values) >= 0)[sets.offsets]
    )
