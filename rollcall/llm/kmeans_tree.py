"""Hierarchical k-means tree with best-bin-first search (Muja and Lowe, 2009)."""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np

_LLOYD_STEPS = 15


def squared_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances with one matrix product; fast, but loses some precision."""
    distances = points @ other_points.T
    distances *= -2
    distances += np.square(points).sum(axis=1)[:, None]
    distances += np.square(other_points).sum(axis=1)
    return distances


@dataclass(frozen=True)
class KMeansTree:
    """A tree of centroids. Node 0 is the root, and leaves have an empty ``children`` range."""

    centres: np.ndarray
    children: list[range]

    @classmethod
    def fit(
        cls, sample: np.ndarray, branching: int, leaf_size: int, seed: int = 0
    ) -> Self:
        """Split with k-means until each leaf has at most ``leaf_size`` points or only duplicates."""
        rng = np.random.default_rng(seed)
        centres = [np.zeros(sample.shape[1])]
        members = [np.arange(len(sample))]
        children = []
        while len(children) < len(members):
            indices = members[len(children)]
            first_child = len(members)
            if len(indices) > leaf_size:
                n_clusters = min(branching, math.ceil(len(indices) / leaf_size))
                centroids, labels = _k_means(sample[indices], n_clusters, rng)
                if len(clusters := np.unique(labels)) > 1:
                    centres += list(centroids[clusters])
                    members += [indices[labels == cluster] for cluster in clusters]
            children.append(range(first_child, len(members)))
        return cls(np.array(centres), children)

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Assign each point to a leaf by greedily descending to the nearest child."""
        leaves = np.zeros(len(points), np.int32)
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, indices = stack.pop()
            leaves[indices] = node
            if child_ids := self.children[node]:
                centres = self.centres[child_ids.start : child_ids.stop]
                labels = squared_distances(points[indices], centres).argmin(axis=1)
                stack += [
                    (child_ids[cluster], indices[labels == cluster])
                    for cluster in np.unique(labels)
                ]
        return leaves

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order.

        The search descends to the nearest child and pushes its siblings onto a priority queue keyed
        by distance. After reaching a leaf, it resumes from the nearest queued branch.
        """
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            while child_ids := self.children[node]:
                distances = np.square(
                    self.centres[child_ids.start : child_ids.stop] - query
                ).sum(axis=1)
                (_, node), *siblings = sorted(zip(distances.tolist(), child_ids))
                for branch in siblings:
                    heapq.heappush(queue, branch)
            yield node


def _k_means(
    points: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm with k-means++ initialization and return the centroids and labels."""
    centroids = points[rng.integers(len(points), size=1)]
    min_sq_distances = np.square(points - centroids[0]).sum(axis=1)
    while len(centroids) < k and 0 < min_sq_distances.sum() < np.inf:
        centroids = np.vstack(
            [centroids, rng.choice(points, p=min_sq_distances / min_sq_distances.sum())]
        )
        min_sq_distances = np.minimum(
            min_sq_distances, np.square(points - centroids[-1]).sum(axis=1)
        )
    for _ in range(_LLOYD_STEPS):
        labels = squared_distances(points, centroids).argmin(axis=1)
        for cluster in np.unique(labels):
            centroids[cluster] = points[labels == cluster].mean(axis=0)
    return centroids, squared_distances(points, centroids).argmin(axis=1)
