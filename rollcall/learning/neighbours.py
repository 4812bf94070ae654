"""Approximate nearest neighbour search by cosine similarity, with a target recall.

Vectors are first sorted by their random projection signatures (SimHash; Charikar, 2002) and
searched in blocks. Recall is estimated against a brute-force search for a random sample of probe
vectors. If it is below the target, all vectors are partitioned into cells around k-means centroids,
as in an IVF index. Each vector then queries a fixed number of its nearest cells, keeping only
candidates at least as similar as its current k-th neighbour. A pass therefore shuffles the same
number of rows per vector regardless of dataset size. Each further pass uses fewer, larger cells;
once every vector queries every cell, the search is exact.
"""

import sys
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    count_if,
    desc,
    lit,
    posexplode,
    xxhash64,
)

from rollcall.operators.joins import fits_broadcast, lookup_join
from rollcall.operators.ordering import rank_within, top_k
from rollcall.session import shuffle_partitions
from rollcall.storage.workspace import materialize, release

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SIGNATURE_BITS = 48
_ORDERS = 3
_VISITS = 12
# Index each vector in its nearest few cells, so one near a boundary is found from both sides.
_HOMES = 2
_MOST_CELLS = 4096
# Sampling is only used to fit the centroids. Every vector is still indexed and queried.
_SAMPLE_PER_CELL = 16
_FITTING_STEPS = 4
_VECTORS_PER_TILE = 16_384
_QUERIES_AT_ONCE = 256
_FOUND_SCHEMA = "key string, neighbour string, similarity double"


def nearest_neighbours(
    vectors: DataFrame,
    dimensions: int,
    k: int,
    block_size: int = 512,
    recall: float = 0.95,
    n_probes: int = 500,
) -> DataFrame:
    """Return each vector's approximate top ``k`` as ``key, rank, neighbour, similarity``.

    ``vectors`` has a string ``key`` and arrays ``axes`` and ``values``, and should be materialized.
    ``recall`` is the target fraction of true neighbours to find, measured on ``n_probes`` vectors.
    """
    thresholds = _compute_exact_thresholds(vectors, dimensions, k, n_probes)
    target_hits = recall * (thresholds.agg(F.sum("n_true")).first()[0] or 0)
    neighbours = materialize(
        _select_top_neighbours(_search_blocks(vectors, dimensions, k, block_size), k)
    )
    n_cells = min(isqrt(vectors.count()), _MOST_CELLS)
    while (
        neighbours.join(broadcast(thresholds), "key")
        .filter("similarity >= bar")
        .count()
        < target_hits
    ):
        assignments = materialize(
            _assign_cells(
                vectors, neighbours, _fit_centroids(vectors, dimensions, n_cells), k
            )
        )
        candidates = _search_cells(assignments, dimensions, k).union(
            neighbours.drop("rank")
        )
        previous = neighbours
        neighbours = materialize(_select_top_neighbours(candidates, k))
        release(previous, assignments)
        if n_cells <= _VISITS:
            break
        n_cells //= 4
    return neighbours


def _compute_exact_thresholds(
    vectors: DataFrame, dimensions: int, k: int, n_probes: int
) -> DataFrame:
    """Compute each probe's number of exact neighbours and their minimum similarity."""
    probes = vectors.orderBy(xxhash64("key")).limit(n_probes).toArrow()
    candidates = vectors.mapInArrow(
        lambda batches: (
            result_batch
            for batch in batches
            for result_batch in _search_nearest(
                probes, pa.table(batch), dimensions, k
            ).to_batches()
        ),
        _FOUND_SCHEMA,
    )
    # Allow a tolerance: another matrix product may round the same similarity differently.
    threshold = (F.min("similarity") - 2e-6).alias("bar")
    return materialize(
        _select_top_neighbours(candidates, k)
        .groupBy("key")
        .agg(count("*").alias("n_true"), threshold)
    )


def _search_blocks(
    vectors: DataFrame, dimensions: int, k: int, block_size: int
) -> DataFrame:
    signatures = vectors.mapInArrow(
        lambda batches: (_compute_signatures(batch, dimensions) for batch in batches),
        "key string, order_no long, signature long",
    )
    ranked = rank_within(signatures, "order_no", ["signature", xxhash64("key", lit(0))])
    blocks = ranked.selectExpr(
        "key", "order_no", f"(rank - 1) div {block_size} AS block"
    )
    return (
        lookup_join(blocks, vectors, "key")
        .repartition(shuffle_partitions(vectors.sparkSession), "order_no", "block")
        .groupBy("order_no", "block")
        .applyInArrow(
            lambda block: _search_nearest(block, block, dimensions, k), _FOUND_SCHEMA
        )
    )


def _fit_centroids(vectors: DataFrame, dimensions: int, n_cells: int) -> np.ndarray:
    """Fit spherical k-means centroids on a sample drawn independently of the probes."""
    sample = vectors.orderBy(xxhash64("key", lit(n_cells))).limit(
        n_cells * _SAMPLE_PER_CELL
    )
    table = sample.toArrow().combine_chunks()
    centroids = _unit_vectors(table.slice(0, n_cells), dimensions)
    for _ in range(_FITTING_STEPS):
        sums = centroids.copy()
        for batch in table.to_batches(_QUERIES_AT_ONCE):
            unit_vectors = _unit_vectors(batch, dimensions)
            np.add.at(sums, (unit_vectors @ centroids.T).argmax(axis=1), unit_vectors)
        centroids = _normalize_rows(sums)
    return centroids


def _assign_cells(
    vectors: DataFrame, neighbours: DataFrame, centroids: np.ndarray, k: int
) -> DataFrame:
    """Add the ``cells`` to query, nearest first, and the minimum similarity to keep, ``floor``."""
    thresholds = neighbours.filter(col("rank") == k).selectExpr(
        "key", "similarity AS floor"
    )
    queries = vectors.select("key", "axes", "values").join(thresholds, "key", "left")
    queries = queries.fillna({"floor": -1.0})
    return queries.mapInArrow(
        lambda batches: (
            chunk.append_column("cells", _nearest_cells(chunk, centroids))
            for batch in batches
            for chunk in pa.table(batch).to_batches(_QUERIES_AT_ONCE)
        ),
        f"{queries.schema.toDDL()}, cells array<long>",
    )


def _search_cells(assignments: DataFrame, dimensions: int, k: int) -> DataFrame:
    """Run each cell's queries against its members, salting both sides to tile skewed cells."""
    cell_vectors = assignments.select(
        "*", posexplode("cells").alias("visit", "cell")
    ).drop("cells")
    grid_sizes = cell_vectors.groupBy("cell").agg(
        ceil(count("*") / _VECTORS_PER_TILE).alias("height"),
        ceil(count_if(col("visit") < _HOMES) / _VECTORS_PER_TILE).alias("width"),
    )
    cell_vectors = cell_vectors.join(broadcast(grid_sizes.filter("width > 0")), "cell")
    queries = cell_vectors.selectExpr(
        "*",
        "false AS is_member",
        "pmod(hash(key), height) + 1 AS y",
        "explode(sequence(1, width)) AS x",
    )
    members = cell_vectors.filter(col("visit") < _HOMES).selectExpr(
        "*",
        "true AS is_member",
        "pmod(hash(key), width) + 1 AS x",
        "explode(sequence(1, height)) AS y",
    )

    def search_tile(tile: pa.Table) -> pa.Table:
        is_member = pc.field("is_member")
        return _search_nearest(
            tile.filter(~is_member), tile.filter(is_member), dimensions, k
        )

    return (
        queries.unionByName(members)
        .drop("visit", "height", "width")
        .repartition(shuffle_partitions(assignments.sparkSession), "cell", "x", "y")
        .groupBy("cell", "x", "y")
        .applyInArrow(search_tile, _FOUND_SCHEMA)
    )


def _select_top_neighbours(candidates: DataFrame, k: int) -> DataFrame:
    pairs = candidates.repartition("key").groupBy("key", "neighbour")
    deduplicated = pairs.agg(F.max("similarity").alias("similarity"))
    return top_k(deduplicated, [desc("similarity"), "neighbour"], k, ["key"])


def _unit_vectors(vectors: pa.Table | pa.RecordBatch, dimensions: int) -> np.ndarray:
    matrix = np.zeros((vectors.num_rows, dimensions))
    row_indices = np.repeat(
        np.arange(vectors.num_rows), pc.list_value_length(vectors["axes"])
    )
    matrix[row_indices, pc.list_flatten(vectors["axes"])] = pc.list_flatten(
        vectors["values"]
    )
    return _normalize_rows(matrix)


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-30)


def _nearest_cells(batch: pa.RecordBatch, centroids: np.ndarray) -> pa.Array:
    distances = -(_unit_vectors(batch, centroids.shape[1]) @ centroids.T)
    n_nearest = min(_VISITS, len(centroids))
    cells = np.argpartition(distances, n_nearest - 1, axis=1)[:, :n_nearest]
    order = np.take_along_axis(distances, cells, axis=1).argsort(axis=1)
    offsets = np.arange(batch.num_rows + 1) * n_nearest
    return pa.ListArray.from_arrays(
        offsets, np.take_along_axis(cells, order, axis=1).ravel()
    )


def _compute_signatures(batch: pa.RecordBatch, dimensions: int) -> pa.RecordBatch:
    shape = dimensions, _ORDERS * _SIGNATURE_BITS
    hyperplanes = np.random.default_rng(0).standard_normal(shape)
    bits = (_unit_vectors(batch, dimensions) @ hyperplanes > 0).reshape(
        -1, _SIGNATURE_BITS
    )
    row_indices, order_numbers = np.divmod(np.arange(len(bits)), _ORDERS)
    return pa.record_batch(
        {
            "key": batch["key"].take(row_indices),
            "order_no": order_numbers,
            "signature": bits @ (1 << np.arange(_SIGNATURE_BITS)),
        }
    )


def _search_nearest(
    queries: pa.Table, candidates: pa.Table, dimensions: int, k: int
) -> pa.Table:
    """Find each query's nearest candidates, dropping those below its optional ``floor``."""
    if not queries.num_rows or not candidates.num_rows:
        keys = pa.array([], pa.string())
        return pa.table({"key": keys, "neighbour": keys, "similarity": np.empty(0)})
    candidates = candidates.sort_by("key")
    matrix = _unit_vectors(candidates, dimensions)
    # Take k + 1 because a query may match itself. Ties are broken in favour of the smaller key.
    n_nearest = min(k + 1, len(matrix))
    tiebreaker = np.linspace(0, 1e-7, len(matrix))
    results = []
    for batch in queries.combine_chunks().to_batches(_QUERIES_AT_ONCE):
        has_thresholds = "floor" in batch.schema.names
        thresholds = (
            batch["floor"].to_numpy()
            if has_thresholds
            else np.full(batch.num_rows, -1.0)
        )
        cosines = _unit_vectors(batch, dimensions) @ matrix.T
        eligible_rows = np.flatnonzero(cosines.max(axis=1).round(6) >= thresholds)
        nearest = np.argpartition(
            tiebreaker - cosines[eligible_rows].round(6), n_nearest - 1, axis=1
        )
        rows = eligible_rows.repeat(n_nearest)
        columns = nearest[:, :n_nearest].ravel()
        similarity = cosines[rows, columns].round(6)
        arrays = [batch["key"].take(rows), candidates["key"].take(columns), similarity]
        pairs = pa.table(arrays, ["key", "neighbour", "similarity"])
        results.append(pairs.filter(similarity >= thresholds[rows]))
    matches = pa.concat_tables(results)
    return matches.filter(pc.not_equal(matches["key"], matches["neighbour"]))
