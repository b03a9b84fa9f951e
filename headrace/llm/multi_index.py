"""Find near-duplicate vectors with an inverted multi-index.

Unit vectors are split into two halves, each with its own codebook, and a pair of centroids identifies a cell.
Each vector is assigned to its nearest (primary) cell and probes the next nearest ones, in multi-sequence
order, up to the radius required by the target recall. Candidate pairs in a cell are verified by exact
cosine similarity.

No grid can separate thousands of near-duplicates of one vector. By the triangle inequality for angles,
all vectors within half the threshold angle of their mean match each other. The edges in such a *core* are
counted without pairwise comparison, and its members are compared only with vectors outside it.
"""

from __future__ import annotations

import logging
import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headrace.llm.arrays import (
    RaggedArray,
    find_in_sorted,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
)
from headrace.llm.components import (
    EDGE_SUMMARY_SCHEMA,
    summarize_core_edges,
    summarize_edges,
    tile_key_columns,
    with_component_ids,
)
from headrace.llm.frames import (
    SLICE_BYTES,
    Columns,
    map_groups,
    map_slices,
    deduplicate_by_id,
)
from headrace.operators.joins import skew_safe_join
from headrace.session import materialize

log = logging.getLogger(__name__)

CELL_VECTORS = 16
VECTORS_PER_CENTROID = 16
KMEANS_PASSES = 10
# Bin width of the probe radius histogram. Squared distances between unit vectors and cells are below 6.
PROBE_RADIUS_STEP = 0.001
# Approximate sample size per cell for finding dense clusters, and minimum samples per cluster. Neither reduces recall.
VOTERS, MIN_VOTES = 256, 8
# Well above the rounding error of cosine similarity, so no pair in a core falls below the threshold.
CORE_MARGIN = 1e-9
CELL_KEYS = ["group", "cell"]


class MultiIndex(NamedTuple):
    """Codebooks for the first (``front``) and second (``back``) halves of the vectors."""

    front: np.ndarray
    back: np.ndarray

    @property
    def width(self) -> int:
        return self.front.shape[1] + self.back.shape[1]

    @property
    def slice_bytes(self) -> int:
        """Slice size in bytes, scaled so that the vector-to-centroid distance matrices also stay small."""
        return (
            SLICE_BYTES * self.width // max(self.width, len(self.front), len(self.back))
        )

    def distances(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Return, per half, each vector's squared distance to every centroid minus that to its nearest centroid."""
        halves = np.split(vectors, [self.front.shape[1]], axis=1)
        return [
            _excess_distances(half, centroids) for half, centroids in zip(halves, self)
        ]

    def traverse(self, vectors: np.ndarray, probe_radius: float) -> RaggedArray:
        """Return, per vector, the cells at most ``probe_radius`` farther than its primary cell, nearest first.

        This is a vectorized multi-sequence algorithm. With both halves' centroids sorted by
        distance, the next cell is the first unvisited one in some row of the grid.
        """
        front, back = self.distances(vectors)
        front_order = front.argsort(axis=1, kind="stable")
        back_order = back.argsort(axis=1, kind="stable")
        front = np.sort(front, axis=1)
        back = np.pad(np.sort(back, axis=1), [(0, 0), (0, 1)], constant_values=np.inf)
        visited = np.zeros(front.shape, np.int32)
        active = np.arange(len(vectors))
        vector_indices = []
        cells = []
        while len(active):
            n_rows = len(cells) + 1
            frontier = (
                front[active, :n_rows] + back[active[:, None], visited[active, :n_rows]]
            )
            in_radius = frontier.min(axis=1) <= probe_radius
            active = active[in_radius]
            row = frontier.argmin(axis=1)[in_radius]
            vector_indices.append(active)
            cells.append(
                front_order[active, row] * len(self.back)
                + back_order[active, visited[active, row]]
            )
            visited[active, row] += 1
        order = np.concatenate(vector_indices).argsort(kind="stable")
        return RaggedArray(
            np.concatenate(cells)[order], sizes_to_offsets(visited.sum(axis=1))
        )


def find_embedding_duplicates(
    rows: DataFrame,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    group_col: str | None = None,
    threshold: float = 0.98,
    target_recall: float = 0.999,
    sample_values: int = 2_000_000,
    recall_queries: int = 256,
    block_vectors: int = 512,
) -> DataFrame:
    """Link vectors whose double-precision cosine similarity is at least ``threshold``, with no false positives.

    Args:
        group_col: Vectors are compared only if they have the same non-null value in this column.
        target_recall: Fraction of matching pairs to find. It is met both for the true pairs of ``recall_queries``
            vectors, found by brute force against all rows, and for synthetic pairs exactly at the threshold.
        sample_values: Maximum number of scalar values in the codebook training sample. Every row is still indexed.
        block_vectors: A cell with more vectors than this is split into blocks, and the block pairs are distributed
            across tasks. A cell that is the primary cell of more vectors than this is also searched for cores.

    Returns:
        One row per vector with its integer id, ``n_links`` (number of directly linked vectors), ``component_id``
        (the smallest id in its connected component) and ``kept`` (whether it has that id).

    Vectors that are null, empty or zero, or that contain a null or non-finite value, are never linked, and
    neither are pairs with different dimensions. Identical vectors are always linked. Rows are deduplicated by
    id, keeping the greatest vector. A row with a null id is kept, with no links and a null component id.
    Other columns are ignored. Empty input returns an empty DataFrame.
    """
    if not 0 < threshold <= 1 or not 0 < target_recall <= 1:
        raise ValueError(
            "The threshold and the target recall must be above 0 and at most 1."
        )
    vector, label = F.col("vector"), F.col("label")
    rows = rows.select(
        F.col(id_col).cast("long"),
        F.col(vector_col),
        F.col(group_col) if group_col else F.lit(0),
    )
    rows = deduplicate_by_id(rows.toDF("id", "vector", "label"), "id", "vector")
    is_valid_vector = F.forall(vector, lambda x: F.abs(x) < math.inf) & F.exists(
        vector, lambda x: x != 0
    )
    can_link = F.coalesce(
        F.col("id").isNotNull() & label.isNotNull() & is_valid_vector, F.lit(False)
    )
    digest = F.array(
        *[F.xxhash64(F.lit(seed), label, vector) for seed in (1, 2)]
    ).alias("digest")

    unique_vectors = (
        rows.where(can_link)
        .groupBy(label, vector)
        .agg(F.min("id").alias("node"), F.count("*").alias("copies"))
    )
    group = F.xxhash64(label, F.size(vector)).alias("group")
    unique_vectors = materialize(
        unique_vectors.select("node", "copies", group, vector, digest), "vectors"
    )
    group_stats = unique_vectors.groupBy("group").agg(
        F.count("*").alias("vectors"), F.max(F.size(vector)).alias("width")
    )
    n_vectors, max_group_size, width = group_stats.agg(
        F.sum("vectors"), F.max("vectors"), F.max("width")
    ).first()

    result = rows.where(~can_link).selectExpr(
        "id", "0L AS n_links", "id AS component_id"
    )
    if n_vectors:
        sample = _sample_vectors(
            unique_vectors, n_vectors, max(1, sample_values // width)
        )
        index = _fit_index(
            unit_vectors(sample["vector"], width), max_group_size, threshold
        )
        probe_radius = _calibrate_probe_radius(
            index, unique_vectors, sample, recall_queries, threshold, target_recall
        )
        indexed = _with_cells(unique_vectors.drop("digest"), index, probe_radius)
        cores = _find_core_edges(indexed, width, threshold, block_vectors)
        tiles = _tiles(indexed, cores, block_vectors)
        verify = partial(_verify_tiles, index, threshold)
        edge_summary = map_groups(
            tiles, [*CELL_KEYS, "low", "high"], "vector", verify, EDGE_SUMMARY_SCHEMA
        ).union(cores)
        components = with_component_ids(
            unique_vectors.select("digest", "node", "copies"), edge_summary
        )
        result = (
            rows.where(can_link)
            .select("id", digest)
            .join(components, "digest")
            .select(result.columns)
            .union(result)
        )
    return result.withColumn(
        "kept", F.col("id").eqNullSafe(F.col("component_id"))
    ).withColumnRenamed("id", id_col)


def unit_vectors(column: pa.Array, width: int) -> np.ndarray:
    """Return L2-normalized double-precision vectors, zero-padded to ``width``."""
    values = RaggedArray.from_arrow(column)
    vectors = np.zeros((len(column), width))
    vectors[parent_indices(values.sizes), concat_ranges(0, values.sizes)] = (
        values.values
    )
    return _l2_normalize(vectors / np.abs(vectors).max(axis=1, keepdims=True))


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(1e-300)


def _excess_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    distances = (centroids**2).sum(axis=1) - 2 * vectors @ centroids.T
    return distances - distances.min(axis=1, keepdims=True)


def _sample_vectors(
    unique_vectors: DataFrame, n_vectors: int, size: int
) -> pa.RecordBatch:
    hash_bucket = F.pmod(F.xxhash64("node"), F.lit(n_vectors))
    sampled = (
        unique_vectors.where(hash_bucket < 2 * size + 32)
        .orderBy(hash_bucket, "node")
        .limit(size)
    )
    return (
        sampled.select("node", "group", "vector")
        .toArrow()
        .combine_chunks()
        .to_batches()[0]
    )


def _fit_index(sample: np.ndarray, max_group_size: int, threshold: float) -> MultiIndex:
    """Run k-means on each half. The grid grows with the largest group to keep cells small."""
    n_centroids = max(
        1,
        min(
            math.ceil(math.sqrt(max_group_size / CELL_VECTORS)),
            len(sample) // VECTORS_PER_CENTROID,
        ),
    )
    codebooks = []
    for half in np.split(sample, [sample.shape[1] // 2], axis=1):
        centroids = _init_centroids(half, n_centroids, 2 - 2 * threshold)
        blocks = np.array_split(half, 1 + len(half) * n_centroids // 2**20)
        for _ in range(KMEANS_PASSES):
            nearest = np.concatenate(
                [_excess_distances(block, centroids).argmin(axis=1) for block in blocks]
            )
            sums = np.zeros_like(centroids)
            counts = np.bincount(nearest, minlength=len(centroids))[:, None]
            np.add.at(sums, nearest, half)
            np.divide(sums, counts, out=centroids, where=counts > 0)
        codebooks.append(centroids)
    return MultiIndex(*codebooks)


def _init_centroids(
    points: np.ndarray, max_centroids: int, min_sq_distance: float
) -> np.ndarray:
    """Greedily select initial centroids whose pairwise squared distances exceed ``min_sq_distance``.

    This gives a cluster of near-duplicates one centroid. With several, each of its vectors would probe all their cells.
    """
    seeds, count = points[:max_centroids].copy(), 1
    for point in points[1:]:
        if count == max_centroids:
            break
        if ((seeds[:count] - point) ** 2).sum(axis=1).min() > min_sq_distance:
            seeds[count], count = point, count + 1
    return seeds[:count]


def _required_probe_steps(
    index: MultiIndex,
    queries: np.ndarray,
    others: np.ndarray,
    one: np.ndarray,
    other: np.ndarray,
) -> np.ndarray:
    """Return the radius, in steps, at which either of ``queries[one]`` and ``others[other]`` probes the other's primary cell."""
    forward = backward = 0
    for query_distances, other_distances in zip(
        index.distances(queries), index.distances(others)
    ):
        forward = forward + query_distances[one, other_distances.argmin(axis=1)[other]]
        backward = (
            backward + other_distances[other, query_distances.argmin(axis=1)[one]]
        )
    return np.ceil(np.minimum(forward, backward) / PROBE_RADIUS_STEP).astype(np.int64)


def _calibrate_probe_radius(
    index: MultiIndex,
    unique_vectors: DataFrame,
    sample: pa.RecordBatch,
    n_queries: int,
    threshold: float,
    target: float,
) -> float:
    """Return the smallest probe radius that meets the target recall."""
    vectors = unit_vectors(sample["vector"][: 32 * n_queries], index.width)
    queries = vectors[:n_queries].copy()
    nodes, groups = (
        sample[name].to_numpy()[:n_queries, None].copy() for name in ("node", "group")
    )

    def count_true_pairs(batch: pa.RecordBatch) -> Columns:
        others = unit_vectors(batch["vector"], index.width)
        comparable = (groups == batch["group"].to_numpy()) & (
            nodes != batch["node"].to_numpy()
        )
        pairs = np.nonzero(comparable & (queries @ others.T >= threshold))
        return dict(
            zip(
                ["detour", "pairs"],
                np.unique(
                    _required_probe_steps(index, queries, others, *pairs),
                    return_counts=True,
                ),
            )
        )

    all_vectors = unique_vectors.select("node", "group", "vector")
    histogram = map_slices(
        all_vectors,
        "vector",
        count_true_pairs,
        "detour long, pairs long",
        index.slice_bytes,
    )
    histogram = np.array(
        sorted(histogram.groupBy("detour").sum("pairs").collect()) or [(0, 0)]
    )
    step_bins = histogram[:, 0]
    cumulative_pairs = histogram[:, 1].cumsum()

    noise = np.random.default_rng(0).standard_normal(vectors.shape)
    orthogonal = _l2_normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    neighbours = threshold * vectors + math.sqrt(1 - threshold**2) * orthogonal
    blocks = np.array_split(
        np.arange(len(vectors)), math.ceil(len(vectors) / n_queries)
    )
    synthetic_steps = [
        _required_probe_steps(
            index, vectors[rows], neighbours[rows], rows - rows[0], rows - rows[0]
        )
        for rows in blocks
    ]
    synthetic_quantile = np.quantile(
        np.concatenate(synthetic_steps), target, method="higher"
    )

    steps = max(
        synthetic_quantile,
        step_bins[cumulative_pairs.searchsorted(target * cumulative_pairs[-1])],
    )
    log.info(
        "The index finds %d of the %d pairs of the recall queries.",
        histogram[step_bins <= steps, 1].sum(),
        cumulative_pairs[-1],
    )
    return float(steps * PROBE_RADIUS_STEP)


def _with_cells(
    unique_vectors: DataFrame, index: MultiIndex, probe_radius: float
) -> DataFrame:
    """Add a ``cells`` column with each vector's primary cell followed by the other cells it probes."""

    def assign_cells(batch: pa.RecordBatch) -> Columns:
        cells = index.traverse(unit_vectors(batch["vector"], index.width), probe_radius)
        return dict(zip(batch.column_names, batch.columns), cells=cells.to_arrow())

    ddl = f"{unique_vectors.schema.toDDL()}, cells array<long>"
    return materialize(
        map_slices(unique_vectors, "vector", assign_cells, ddl, index.slice_bytes),
        "visits",
    )


def _find_core_edges(
    indexed: DataFrame, width: int, threshold: float, dense_cell_threshold: int
) -> DataFrame:
    """Summarize the edges within each core.

    Each vector is assigned to the largest cluster in its cells whose centre is close enough.
    """
    assignments = indexed.select(
        "node", "vector", "group", F.col("cells")[0].alias("cell")
    )
    dense_cells = materialize(
        assignments.groupBy(*CELL_KEYS)
        .count()
        .where(F.col("count") > dense_cell_threshold),
        "crowded",
    )
    if dense_cells.isEmpty():
        return indexed.selectExpr("node", "node AS parent", "0L AS links").limit(0)
    sampled = skew_safe_join(assignments, dense_cells, CELL_KEYS, "inner").where(
        F.pmod(F.xxhash64("node"), F.col("count")) < VOTERS
    )
    ddl = "group long, cell long, crowd struct<size: long, name: long>, centre array<double>"
    centres = materialize(
        map_groups(
            sampled,
            CELL_KEYS,
            "vector",
            partial(_find_cluster_centres, width, threshold),
            ddl,
        ),
        "centres",
    )

    def filter_near_centre(batch: pa.RecordBatch) -> Columns:
        cosines = (
            unit_vectors(batch["vector"], width) * unit_vectors(batch["centre"], width)
        ).sum(axis=1)
        in_core = cosines >= math.sqrt((1 + threshold) / 2) + CORE_MARGIN
        return dict(zip(batch.column_names, batch.filter(in_core).columns))

    candidates = skew_safe_join(
        indexed.withColumn("cell", F.explode("cells")).drop("cells"),
        centres,
        CELL_KEYS,
        "inner",
    )
    core_members = map_slices(
        candidates,
        "vector",
        filter_near_centre,
        candidates.select("node", "copies", "crowd").schema.toDDL(),
    )
    return summarize_core_edges(
        core_members.groupBy("node", "copies").agg(F.max("crowd")["name"].alias("core"))
    )


def _find_cluster_centres(
    width: int, threshold: float, batch: pa.RecordBatch, bounds: list[int]
) -> Columns:
    """Greedily cluster each cell's sample, densest first. A cluster is a vector and its neighbours, centred on their mean."""
    vectors = unit_vectors(batch["vector"], width)
    node = batch["node"].to_numpy()
    cell_sizes = batch["count"].to_numpy()
    seed_rows, clusters, centres = [], [], []
    for start, end in zip(bounds, bounds[1:]):
        sample_rows = start + node[start:end].argsort()
        adjacency = vectors[sample_rows] @ vectors[sample_rows].T >= threshold
        while (degrees := adjacency.sum(axis=1)).max() >= MIN_VOTES:
            members = np.flatnonzero(adjacency[degrees.argmax()])
            seed_rows.append(sample_rows[degrees.argmax()])
            clusters.append(
                {
                    "size": cell_sizes[start] * len(members) // len(sample_rows),
                    "name": node[seed_rows[-1]],
                }
            )
            centres.append(vectors[sample_rows[members]].mean(axis=0))
            adjacency[members] = adjacency[:, members] = False
    cells = {name: batch[name].take(np.array(seed_rows, int)) for name in CELL_KEYS}
    return {**cells, "crowd": clusters, "centre": centres}


def _tiles(indexed: DataFrame, cores: DataFrame, block_vectors: int) -> DataFrame:
    """Return one row per vector and tile, for the vector's primary cell and every other cell it probes.

    A small cell is a single tile. A large cell has separate blocks for the vectors assigned to it (``resident``),
    for those that only probe it, and for each core. Two blocks form a tile if either contains assigned vectors,
    unless both belong to the same core.
    """
    probes = indexed.join(cores.selectExpr("node", "parent AS core"), "node", "left")
    probes = probes.withColumn("cell", F.explode("cells"))
    probes = probes.withColumn(
        "kind", F.struct((F.col("cell") == F.col("cells")[0]).alias("resident"), "core")
    )

    cell_window = Window.partitionBy(*CELL_KEYS)
    block_ranges = (
        probes.groupBy(*CELL_KEYS, "kind")
        .count()
        .withColumn("total", F.sum("count").over(cell_window))
    )
    block_ranges = block_ranges.where(F.col("total") > block_vectors).withColumn(
        "blocks", F.ceil(F.col("count") / block_vectors)
    )
    block_ranges = block_ranges.withColumn(
        "first", F.sum("blocks").over(cell_window.orderBy("kind")) - F.col("blocks")
    )
    block_ranges = block_ranges.withColumn(
        "others",
        F.collect_list(F.struct("kind.*", "first", "blocks")).over(cell_window),
    )

    def should_compare(other: Column) -> Column:
        is_different_core = F.coalesce(other["core"] != F.col("kind.core"), F.lit(True))
        return (other["resident"] | F.col("kind.resident")) & is_different_core

    block_ranges = block_ranges.select(
        *CELL_KEYS,
        "kind",
        "first",
        "blocks",
        F.filter("others", should_compare).alias("others"),
    )
    tiled = skew_safe_join(
        probes, materialize(block_ranges, "blocks"), [*CELL_KEYS, "kind"]
    )
    block = F.coalesce(
        F.col("first") + F.pmod(F.xxhash64("node"), F.col("blocks")), F.lit(0)
    )
    paired_blocks = F.transform(
        "others",
        lambda other: F.sequence(other["first"], other["first"] + other["blocks"] - 1),
    )
    paired_block = F.explode(F.coalesce(F.flatten(paired_blocks), F.array(F.lit(0))))
    # Treat a vector that belongs to no core as a singleton core.
    core = F.coalesce("core", "node").alias("core")
    tiled = tiled.select(
        *indexed.columns,
        "cell",
        core,
        block.alias("block"),
        paired_block.alias("partner"),
    )
    return tiled.select("*", *tile_key_columns(F.col("block"), F.col("partner"))).drop(
        "partner"
    )


def _verify_tiles(
    index: MultiIndex, threshold: float, batch: pa.RecordBatch, bounds: list[int]
) -> Columns:
    vectors = unit_vectors(batch["vector"], index.width)
    cells = RaggedArray.from_arrow(batch["cells"])
    node, cell, low, high = (
        batch[name].to_numpy() for name in ("node", "cell", "low", "high")
    )
    core = batch["core"].to_numpy()
    block = batch["block"].to_numpy()
    primary_cell = cells.values[cells.offsets[:-1]]
    left_parts, right_parts = [], []
    for start, end in zip(bounds, bounds[1:]):
        assigned_rows = start + np.flatnonzero(primary_cell[start:end] == cell[start])
        side = core if low[start] == high[start] else block
        is_candidate = side[assigned_rows, None] != side[start:end]
        left, right = np.nonzero(
            is_candidate & (vectors[assigned_rows] @ vectors[start:end].T >= threshold)
        )
        left_parts.append(assigned_rows[left])
        right_parts.append(start + right)
    left = np.concatenate(left_parts)
    right = np.concatenate(right_parts)

    # If two vectors probe each other's primary cells, count the pair only in the primary cell of the smaller id.
    n_cells = len(index.front) * len(index.back)
    is_mutual = (
        find_in_sorted(
            np.sort(parent_indices(cells.sizes) * n_cells + cells.values),
            left * n_cells + primary_cell[right],
        )
        >= 0
    )
    should_count = ~is_mutual | (node[left] < node[right])
    return summarize_edges(
        node, batch["copies"].to_numpy(), left[should_count], right[should_count]
    )
