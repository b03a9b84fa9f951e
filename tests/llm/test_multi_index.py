from __future__ import annotations

import math

import numpy as np

from headrace.llm import multi_index
from headrace.llm.multi_index import MultiIndex, find_embedding_duplicates
from tests.llm.corpus import find_connected_components, documents
from tests.support import assert_same_rows

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def test_traversal_visits_cells_within_distance_margin_nearest_first():
    rng = np.random.default_rng(1)
    index = MultiIndex(rng.normal(size=(6, 3)), rng.normal(size=(6, 4)))
    vectors = rng.normal(size=(50, 7))
    centroids = np.array(
        [[*front, *back] for front in index.front for back in index.back]
    )
    for margin in (0, 3, 1000):
        visited_cells = index.traverse(vectors, margin)
        for i, vector in enumerate(vectors):
            distances = ((centroids - vector) ** 2).sum(axis=1)
            n_within_margin = (distances <= distances.min() + margin).sum()
            assert (
                visited_cells.row(i).tolist()
                == distances.argsort()[:n_within_margin].tolist()
            )


def test_recall_against_brute_force_with_skewed_cell(spark):
    rng = np.random.default_rng(2)
    centers = rng.normal(size=(700, 32))
    neighbors = [
        centers[:300] + 0.19 * rng.normal(size=(300, 32)),
        centers[0] + 0.14 * rng.normal(size=(300, 32)),
    ]
    vectors = np.concatenate([centers, *neighbors, centers[[1] * 50]])
    labels = rng.random(len(vectors)) < 0.1
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    true_edges = np.argwhere(
        np.triu((normalized @ normalized.T >= 0.98) & (labels[:, None] == labels), 1)
    ).tolist()
    expected = find_connected_components(range(len(vectors)), true_edges)

    df = documents(
        spark,
        zip(range(len(vectors)), vectors.tolist(), labels.astype(int).tolist()),
        VECTOR_SCHEMA,
    )
    actual = find_embedding_duplicates(
        df, group_col="label", block_vectors=64
    ).collect()
    assert len(actual) == len(vectors) and all(
        row.n_links <= expected[row.vec_id][0] for row in actual
    )
    assert sum(row.n_links for row in actual) >= 0.99 * 2 * len(true_edges)
    assert sum(row.component_id != expected[row.vec_id][1] for row in actual) <= 3
    assert all(row.kept == (row.vec_id == row.component_id) for row in actual)


def test_near_duplicate_clusters_are_counted_without_pairwise_comparison(
    spark, monkeypatch
):
    rng = np.random.default_rng(3)
    centers = rng.normal(size=(1500, 32))
    clusters = [
        centers[n] + noise * rng.normal(size=(size, 32))
        for n, noise, size in [(0, 0.04, 1200), (1, 0.04, 200)]
    ]
    border_points = centers[0] + 0.17 * rng.normal(size=(12, 32))
    vectors = rng.permutation(
        np.concatenate([centers, *clusters, clusters[0][:40], border_points])
    )
    labels = rng.random(len(vectors)) < 0.1
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    true_edges = np.argwhere(
        np.triu((normalized @ normalized.T >= 0.98) & (labels[:, None] == labels), 1)
    ).tolist()

    make_tiles, tiles = multi_index._tiles, []
    monkeypatch.setattr(
        multi_index, "_tiles", lambda *args: tiles.append(make_tiles(*args)) or tiles[0]
    )
    df = documents(
        spark,
        zip(range(len(vectors)), vectors.tolist(), labels.astype(int).tolist()),
        VECTOR_SCHEMA,
    )
    actual = find_embedding_duplicates(
        df, group_col="label", block_vectors=16
    ).collect()
    assert {
        row.vec_id: (row.n_links, row.component_id) for row in actual
    } == find_connected_components(range(len(vectors)), true_edges)
    # Pairwise comparison within the large cluster would put each of its vectors into over 60 tiles per cell.
    assert tiles[0].where("core != node").count() < 1200 * 30


def test_initializes_one_centroid_per_cluster():
    points = np.array([[0.0], [0.1], [1.0], [0.05], [1.1], [2.0], [3.0]])
    assert multi_index._init_centroids(points, 3, 0.04).ravel().tolist() == [0, 1, 2]
    assert multi_index._init_centroids(points, 6, 0.04).ravel().tolist() == [0, 1, 2, 3]


def test_invalid_or_incomparable_vectors_have_no_duplicates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [(10 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (1, [1.0, 1.0], 1),
        (1, [1.0, 1.0], 1),
        (1, None, 1),
        (2, [1e300, 1e300], 1),
        (3, [1.0, 1.0], 1),
    ]
    rows += [
        (4, [1.0, 1.0], 2),
        (5, [1.0, 1.0], None),
        (6, [1.0, 1.0], None),
        (7, [1.0, 1.0, 0.0], 1),
        (8, [1.0], 1),
    ]
    result_df = find_embedding_duplicates(
        documents(spark, [*rows, (None, [1.0, 1.0], 1)], VECTOR_SCHEMA),
        group_col="label",
    )
    singletons = [
        (vec_id, 0, vec_id, True) for vec_id in [None, *range(4, 9), *range(10, 22)]
    ]
    assert_same_rows(
        result_df, [(1, 2, 1, True), (2, 2, 1, False), (3, 2, 1, False), *singletons]
    )
    assert (
        find_embedding_duplicates(documents(spark, [], VECTOR_SCHEMA)).collect() == []
    )
