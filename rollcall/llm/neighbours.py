"""Approximate nearest neighbour search by Euclidean distance, calibrated to a target recall.

A k-means tree is fitted on a bounded sample, and each vector is assigned to a leaf. A search first
computes exact neighbours for a sample of the queries by brute force, then increases the number of
leaves visited until that sample reaches the target recall. All queries then visit that many leaves
in best-bin-first order. Each leaf's vectors and queries are split into blocks to avoid task skew.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    desc,
    explode,
    expr,
    lit,
    pmod,
    size,
    xxhash64,
)

from rollcall.llm.kmeans_tree import KMeansTree, squared_distances
from rollcall.operators.ordering import validate_top_k, top_k
from rollcall.storage.workspace import materialize, release

_BLOCK_ROWS = 4096
_QUERIES_AT_ONCE = 128
_FEWEST_SAMPLED_PER_LEAF = 8
# Fraction of leaf visits made in the first pass, whose distances prune second-pass candidates.
_FIRST_WAVE = 1 / 16
_FOUND_SCHEMA = "query_id long, id long, leaf int, distance double"


class Calibration(NamedTuple):
    """The number of leaves to visit per query and the recall measured at that setting."""

    n_visits: int
    recall: float


@dataclass(frozen=True)
class TreeIndex:
    """A vector index keyed by k-means tree leaf. Ids are integers; other columns are ignored.

    Rows are dropped if the id is null, or if the vector is null, is all zeros, contains a null or
    non-finite value, or lacks the most common dimension. Duplicate ids keep the smallest vector.
    """

    tree: KMeansTree
    entries: DataFrame
    leaf_sizes: np.ndarray
    id_column: str
    vector_column: str

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        leaf_size: int = 128,
        branching: int = 16,
        max_sample_numbers: int = 1 << 22,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ) -> Self:
        """Build the index, fitting the tree on a sample of ``max_sample_numbers`` scalar values."""
        valid = _filter_valid_vectors(vectors, id_column, vector_column)
        length_counts = valid.groupBy(size("vector").alias("length")).count()
        dimensions, n_rows = length_counts.orderBy(desc("count"), "length").first() or (
            1,
            1,
        )
        valid = valid.filter(size("vector") == dimensions)
        sample_size = max(max_sample_numbers // dimensions, 1)
        sample = _to_matrix(_sample_rows(valid, n_rows, sample_size), dimensions)
        sample_leaf_size = max(
            leaf_size * len(sample) // n_rows, min(leaf_size, _FEWEST_SAMPLED_PER_LEAF)
        )
        tree = KMeansTree.fit(sample, branching, sample_leaf_size)

        def assign_leaves(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.append_column(
                    "leaf", tree.leaves_of(_to_matrix(batch, dimensions))
                )

        schema = "id long, vector array<double>, leaf int"
        entries = materialize(
            _deduplicate_by_id(valid).mapInArrow(assign_leaves, schema)
        )
        leaf_sizes = _count_by_leaf(entries, tree)
        return cls(tree, entries, leaf_sizes, id_column, vector_column)

    def search(
        self, queries: DataFrame, k: int = 10, recall: float = 0.95, n_probes: int = 256
    ) -> DataFrame:
        """Return the approximate ``k`` nearest neighbours of each query.

        Output columns are ``query_id``, ``rank``, the neighbour's id and ``distance``. Distances
        are exact, and ties are broken by ascending id. A query never matches its own id, and gets
        fewer than ``k`` results only if the index is too small. Queries are filtered and
        deduplicated in the same way as indexed rows.
        """
        n_visits = self.calibrate(queries, k, recall, n_probes).n_visits
        route_batches = partial(_route_queries, self.tree, self.leaf_sizes, k, n_visits)
        schema = (
            "query_id long, vector array<double>, first array<int>, later array<int>"
        )
        routes = materialize(self._queries(queries).mapInArrow(route_batches, schema))
        first_pass = routes.select(
            "query_id", "vector", lit(math.inf).alias("bound"), "first"
        )
        candidates = materialize(
            _select_top_neighbours(self._visit(first_pass, "first", k), k)
        )
        bounds = candidates.filter(col("rank") == k).selectExpr(
            "query_id", "distance AS bound"
        )
        second_pass = materialize(routes.drop("first").join(bounds, "query_id"))
        release(routes)
        neighbours = _select_top_neighbours(
            candidates.drop("rank").unionByName(self._visit(second_pass, "later", k)), k
        )
        return neighbours.select(
            "query_id", "rank", col("id").alias(self.id_column), "distance"
        )

    def calibrate(
        self, queries: DataFrame, k: int = 10, recall: float = 0.95, n_probes: int = 256
    ) -> Calibration:
        """Find the fewest leaf visits that reach ``recall`` on ``n_probes`` sampled queries."""
        validate_top_k(k)
        if not 0 < recall <= 1:
            raise ValueError(f"recall must be above 0 and at most 1, not {recall}")
        probes = self._queries(queries).orderBy(xxhash64("query_id")).limit(n_probes)
        probes = probes.withColumn("bound", lit(math.inf)).toArrow()
        candidates = self.entries.mapInArrow(
            lambda batches: (_search_nearest(probes, batch, k) for batch in batches),
            _FOUND_SCHEMA,
        )
        ground_truth = dict(
            _select_top_neighbours(candidates, k)
            .groupBy("query_id")
            .agg(collect_list("leaf"))
            .collect()
        )
        searches = [
            (
                ground_truth[probe["query_id"]],
                _iter_nonempty_leaves(self.tree, self.leaf_sizes, probe["vector"]),
            )
            for probe in probes.to_pylist()
            if probe["query_id"] in ground_truth
        ]
        n_expected = sum(map(len, ground_truth.values()))
        n_found = 0
        n_visits = 0
        while n_found < recall * n_expected:
            n_found += sum(
                leaves.count(next(leaf_iter)) for leaves, leaf_iter in searches
            )
            n_visits += 1
        return Calibration(n_visits, n_found / n_expected if n_expected else 1.0)

    def _queries(self, queries: DataFrame) -> DataFrame:
        valid = _filter_valid_vectors(queries, self.id_column, self.vector_column)
        compatible = valid.filter(size("vector") == self.tree.centres.shape[1])
        return _deduplicate_by_id(compatible).withColumnRenamed("id", "query_id")

    def _visit(self, queries: DataFrame, leaves_column: str, k: int) -> DataFrame:
        """Search each leaf in ``leaves_column``, cogrouping all pairs of query and entry blocks."""
        visits = queries.select(
            "query_id", "vector", "bound", explode(leaves_column).alias("leaf")
        )
        row_counts = {
            "n_across": self.leaf_sizes,
            "n_down": _count_by_leaf(visits, self.tree),
        }
        block_counts = {
            name: -(-sizes // _BLOCK_ROWS) for name, sizes in row_counts.items()
        }
        grid = pa.table(
            {"leaf": np.arange(len(self.leaf_sizes), dtype=np.int32), **block_counts}
        )
        # Safe to broadcast: the tree, and therefore this table, is bounded by the sample size.
        grid = broadcast(
            queries.sparkSession.createDataFrame(grid).filter("n_down > 0")
        )
        query_blocks = visits.join(grid, "leaf").select(
            *visits.columns,
            _assign_block("query_id", "down"),
            _explode_blocks("across"),
        )
        entry_blocks = self.entries.join(grid, "leaf").select(
            *self.entries.columns,
            _explode_blocks("down"),
            _assign_block("id", "across"),
        )
        group_keys = "leaf", "down", "across"
        return (
            query_blocks.groupBy(*group_keys)
            .cogroup(entry_blocks.groupBy(*group_keys))
            .applyInArrow(
                lambda left, right: pa.table(_search_nearest(left, right, k)),
                _FOUND_SCHEMA,
            )
        )


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    typed = df.select(
        col(id_column).cast("long").alias("id"),
        col(vector_column).cast("array<double>").alias("vector"),
    )
    finite = typed.filter(
        "id IS NOT NULL AND forall(vector, x -> abs(x) < double('inf'))"
    )
    return finite.filter("exists(vector, x -> x != 0)")


def _deduplicate_by_id(df: DataFrame) -> DataFrame:
    return df.groupBy("id").agg(F.min("vector").alias("vector"))


def _sample_rows(df: DataFrame, n_rows: int, sample_size: int) -> pa.Table:
    """Sample up to ``sample_size`` rows deterministically, regardless of partitioning."""
    hash_bucket = pmod(xxhash64("id"), lit(n_rows))
    sampled = _deduplicate_by_id(df.filter(hash_bucket < sample_size))
    return sampled.orderBy(hash_bucket, "id").limit(sample_size).toArrow()


def _count_by_leaf(df: DataFrame, tree: KMeansTree) -> np.ndarray:
    counts = df.groupBy("leaf").count().toArrow()
    sizes = np.zeros(len(tree.children), np.int64)
    sizes[counts["leaf"].to_numpy()] = counts["count"].to_numpy()
    return sizes


def _assign_block(id_column: str, axis: str) -> Column:
    return pmod(xxhash64(id_column), f"n_{axis}").alias(axis)


def _explode_blocks(axis: str) -> Column:
    return explode(expr(f"sequence(0, n_{axis} - 1)")).alias(axis)


def _select_top_neighbours(candidates: DataFrame, k: int) -> DataFrame:
    return top_k(candidates, ["distance", "id"], k, ["query_id"])


def _to_matrix(batch: pa.Table | pa.RecordBatch, dimensions: int) -> np.ndarray:
    return pc.list_flatten(batch["vector"]).to_numpy().reshape(-1, dimensions)


def _iter_nonempty_leaves(
    tree: KMeansTree, leaf_sizes: np.ndarray, query: np.ndarray
) -> Iterator[int]:
    return (leaf for leaf in tree.best_bins(query) if leaf_sizes[leaf])


def _route_queries(
    tree: KMeansTree,
    leaf_sizes: np.ndarray,
    k: int,
    n_visits: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split each query's leaves into two search passes.

    Where possible, the first pass covers at least ``k`` vectors other than the query itself.
    """
    for batch in batches:
        leaves_by_pass: dict[str, list[list[int]]] = {"first": [], "later": []}
        for query in _to_matrix(batch, tree.centres.shape[1]):
            leaf_iter = _iter_nonempty_leaves(tree, leaf_sizes, query)
            first_pass = []
            n_candidates = 0
            for leaf in leaf_iter:
                first_pass.append(leaf)
                n_candidates += leaf_sizes[leaf]
                if n_candidates > k and len(first_pass) >= n_visits * _FIRST_WAVE:
                    break
            second_pass = islice(leaf_iter, max(n_visits - len(first_pass), 0))
            leaves_by_pass["first"].append(first_pass)
            leaves_by_pass["later"].append(np.fromiter(second_pass, np.int32))
        for name, leaves in leaves_by_pass.items():
            batch = batch.append_column(name, pa.array(leaves, pa.list_(pa.int32())))
        yield batch


def _search_nearest(
    queries: pa.Table, entries: pa.Table | pa.RecordBatch, k: int
) -> pa.RecordBatch:
    """Return up to ``k`` exact nearest entries within each query's distance ``bound``."""
    dimensions = len(entries["vector"][0])
    vectors = _to_matrix(entries, dimensions)
    ids = entries["id"].to_numpy()
    query_vectors = _to_matrix(queries, dimensions)
    query_ids = queries["query_id"].to_numpy()
    sq_bounds = np.square(queries["bound"].to_numpy())
    # The fast squared distances only select candidates, with a tolerance for floating-point error.
    tolerance = 1e-12 * (
        np.square(query_vectors).sum(axis=1) + np.square(vectors).sum(axis=1).max()
    )
    results = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    for start in range(0, len(query_vectors), _QUERIES_AT_ONCE):
        chunk = slice(start, start + _QUERIES_AT_ONCE)
        sq_distances = squared_distances(query_vectors[chunk], vectors)
        for row in np.flatnonzero(
            sq_distances.min(axis=1) <= sq_bounds[chunk] + tolerance[chunk]
        ):
            query_index = start + row
            # Keep k + 1 candidates because the query itself may be among the entries.
            cutoff = (
                np.partition(sq_distances[row], k)[k] if len(vectors) > k else np.inf
            )
            in_range = (
                sq_distances[row]
                <= min(cutoff, sq_bounds[query_index]) + tolerance[query_index]
            )
            candidates = np.flatnonzero(in_range & (ids != query_ids[query_index]))
            distances = np.sqrt(
                np.square(vectors[candidates] - query_vectors[query_index]).sum(axis=1)
            )
            nearest = np.lexsort((ids[candidates], distances))[:k]
            results.append(
                (
                    np.full(len(nearest), query_index),
                    candidates[nearest],
                    distances[nearest],
                )
            )
    query_indices, entry_indices, distances = map(np.concatenate, zip(*results))
    return pa.record_batch(
        {
            "query_id": query_ids[query_indices],
            "id": ids[entry_indices],
            "leaf": entries["leaf"].to_numpy()[entry_indices],
            "distance": distances,
        }
    )
