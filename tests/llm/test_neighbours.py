"""Tests for the k-means tree and nearest-neighbour search, checked against brute force."""

import math

import numpy as np
import pytest

from rollcall.llm import neighbours
from rollcall.llm.kmeans_tree import KMeansTree
from rollcall.llm.neighbours import TreeIndex
from tests.llm.support import with_conflicting_columns
from tests.support import create_df, collect_sorted_rows


def embeddings(spark, records):
    return with_conflicting_columns(
        create_df(spark, "vec_id long, embedding array<double>", records)
    )


def brute_force_knn(points: np.ndarray, query_stride: int, k: int) -> list[tuple]:
    results = []
    for query_id in range(0, len(points), query_stride):
        distances = np.sqrt(np.square(points - points[query_id]).sum(axis=1))
        nearest = [
            vec_id
            for vec_id in np.argsort(distances, kind="stable")
            if vec_id != query_id
        ][:k]
        results += [
            (query_id, rank, vec_id, distances[vec_id])
            for rank, vec_id in enumerate(nearest, 1)
        ]
    return results


def test_traversal_starts_at_assigned_leaf_and_visits_every_leaf_once():
    points = np.random.default_rng(0).standard_normal((500, 6))
    tree = KMeansTree.fit(points, branching=4, leaf_size=10)
    leaves = tree.leaves_of(points)

    assert np.bincount(leaves).max() <= 10
    assert [next(tree.best_bins(point)) for point in points] == list(leaves)
    assert sorted(tree.best_bins(points[0])) == sorted(set(leaves))


@pytest.mark.parametrize("n_clusters, most_visited", [(1, 0.9), (60, 0.1)])
def test_recall_generalizes_beyond_probe_queries_and_training_sample(
    spark, n_clusters, most_visited
):
    rng = np.random.default_rng(0)
    centres = 4 * rng.standard_normal((n_clusters, 24))
    points = rng.choice(centres, 6000) + rng.standard_normal((6000, 24))
    embeddings_df = embeddings(spark, list(enumerate(points.tolist())))
    index = TreeIndex.build(embeddings_df, leaf_size=64, max_sample_numbers=24 * 2000)
    queries_df = embeddings_df.filter("vec_id % 15 = 0")
    exact_pairs = {
        (query_id, vec_id) for query_id, _, vec_id, _ in brute_force_knn(points, 15, 10)
    }
    approx_pairs = collect_sorted_rows(
        index.search(queries_df, n_probes=100)["query_id", "vec_id"]
    )

    assert index.leaf_sizes.sum() == 6000 and len(approx_pairs) == len(exact_pairs)
    assert len(exact_pairs.intersection(approx_pairs)) >= 0.9 * len(exact_pairs)
    assert index.calibrate(queries_df).n_visits <= most_visited * np.count_nonzero(
        index.leaf_sizes
    )


def test_ranking_is_exact_for_duplicate_vectors_far_from_origin(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_BLOCK_ROWS", 32)
    points = 1e7 + np.random.default_rng(0).integers(0, 4, (600, 3)) / 8
    points[::3] = points[0]
    embeddings_df = embeddings(spark, list(enumerate(points.tolist())))
    neighbours_df = TreeIndex.build(embeddings_df, leaf_size=50).search(
        embeddings_df.filter("vec_id % 4 = 0"), recall=1
    )

    assert collect_sorted_rows(neighbours_df) == brute_force_knn(points, 4, 10)


def test_ignores_invalid_rows_and_returns_all_candidates_when_fewer_than_k(any_spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0] * 3,
    ]
    records = [
        (0, [1.0, 1.0]),
        (0, [1.0, 1.0]),
        (-1, [4.0, 5.0]),
        (2, [1.0, 1.0]),
        (None, [1.0, 2.0]),
    ]
    embeddings_df = embeddings(
        any_spark, records + list(enumerate(invalid_vectors, 10))
    )

    neighbours_df = TreeIndex.build(embeddings_df, leaf_size=1).search(
        embeddings_df.filter("vec_id NOT IN (-1, 2)")
    )
    assert collect_sorted_rows(neighbours_df) == [(0, 1, 2, 0.0), (0, 2, -1, 5.0)]
