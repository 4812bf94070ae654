"""Algorithms on undirected graphs, given as an edge list with numeric vertex ids ``a`` and ``b``.

Each iteration runs a skew-safe join and an aggregation, then materializes the result.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    when,
    xxhash64,
)

from rollcall.operators.joins import (
    SkewedRows,
    lookup_join,
    numeric_table_fits_broadcast,
)
from rollcall.session import shuffle_partitions
from rollcall.storage.workspace import cached, materialize, release

_MIN_EDGES_PER_TASK = 20_000
_VERTEX_MOVE_PERCENT = 70
# Every broadcast goes through the driver, so all iterations of a run share one size limit.
_BROADCASTS_PER_RUN = 64


@dataclass(frozen=True)
class Graph:
    """A weighted graph, partitioned for iterative message passing.

    ``edges`` holds every edge in both directions (``id`` to ``target``) and a zero-weight self-loop
    per vertex. The self-loop lets a vertex receive its own state along with its neighbours'.
    """

    vertices: DataFrame
    edges: SkewedRows
    size: int
    total_strength: float
    is_small: bool

    def send(self, state: DataFrame) -> DataFrame:
        """Join each edge with its source vertex's state: ``id`` and up to five numeric columns."""
        return self.edges.join(state, small=self.is_small)


@contextmanager
def open_graph(links: DataFrame) -> Iterator[Graph]:
    """Yield a graph with its edges partitioned to suit its size and cached until exit."""
    directed_edges = materialize(
        links.selectExpr("stack(2, a, b, b, a) AS (id, target)", "weight")
    )
    vertices = materialize(
        directed_edges.groupBy("id").agg(
            F.count("*").alias("n_links"), F.sum("weight").alias("strength")
        )
    )
    [(size, n_edges, total_strength)] = vertices.selectExpr(
        "count(*)", "coalesce(sum(n_links), 0)", "coalesce(sum(strength), 1)"
    ).collect()
    edges = directed_edges.union(vertices.selectExpr("id", "id", "0"))
    if numeric_table_fits_broadcast(
        links.sparkSession, _BROADCASTS_PER_RUN * size, n_columns=6
    ):
        # Even a hub's edges fit in one task here. Partitioning by target avoids further shuffles.
        n_tasks = min(
            shuffle_partitions(links.sparkSession), n_edges // _MIN_EDGES_PER_TASK + 1
        )
        with cached(edges.repartition(n_tasks, "target")) as by_target:
            yield Graph(
                vertices,
                SkewedRows(by_target, "id"),
                size,
                total_strength,
                is_small=True,
            )
    else:
        with SkewedRows(edges, "id").pinned() as by_source:
            yield Graph(vertices, by_source, size, total_strength, is_small=False)


def pagerank(
    links: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-8,
    max_iter: int = 200,
) -> DataFrame:
    """Compute weighted PageRank as ``id, n_links, score``, within relative error ``tolerance``.

    On an undirected graph PageRank is a symmetric linear system, which the conjugate gradient
    method solves in far fewer passes over the edges than power iteration. This uses the
    Chronopoulos-Gear variant, which needs one global reduction per iteration.
    """
    with open_graph(links) as graph:
        teleport = (1 - damping) / max(graph.size, 1)
        state = graph.vertices.selectExpr(
            "id",
            "strength",
            "0D AS score",
            f"{teleport}D AS residual",
            "0D AS heading",
            "0D AS effect",
        )
        previous_norm = alpha = float("inf")
        previous_state = state
        for _ in range(max_iter):
            state = materialize(_with_residual_product(graph, state, damping))
            release(previous_state)
            previous_state = state
            [(norm, curvature, max_residual)] = state.selectExpr(
                "sum(residual * residual / strength)",
                "sum(residual * response / strength)",
                "coalesce(max(abs(residual)), 0)",
            ).collect()
            # Scores are linear and monotonic in the teleport term, so the ratio of the residual
            # to that term bounds the relative error of every score.
            if max_residual <= tolerance * teleport:
                return graph.vertices.select("id", "n_links").join(
                    state["id", "score"], "id"
                )
            beta = norm / previous_norm
            alpha = norm / (curvature - beta * norm / alpha)
            previous_norm = norm
            direction = f"(residual + {beta}D * heading)"
            direction_product = f"(response + {beta}D * effect)"
            state = state.selectExpr(
                "id",
                "strength",
                f"score + {alpha}D * {direction} AS score",
                f"residual - {alpha}D * {direction_product} AS residual",
                f"{direction} AS heading",
                f"{direction_product} AS effect",
            )
    raise RuntimeError(
        f"PageRank did not reach a tolerance of {tolerance} in {max_iter} steps"
    )


def _with_residual_product(graph: Graph, state: DataFrame, damping: float) -> DataFrame:
    """Add the matrix-residual product as ``response``: the residual minus its damped inflow."""
    self_exprs = {name: f"max(if(id = target, {name}, NULL))" for name in state.columns}
    product = f"{self_exprs['residual']} - {damping}D * sum(residual * weight / strength) AS response"
    state_cols = (F.expr(f"{expr} AS {name}") for name, expr in self_exprs.items())
    return (
        graph.send(state)
        .groupBy("target")
        .agg(*state_cols, F.expr(product))
        .drop("target")
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Assign each vertex ``id`` a component ``label``, which is the id of one of its members.

    Uses randomized contraction (Bögeholz, Brand and Todor, 2020): each vertex merges into the
    neighbour with the lowest hash, so even long paths take a logarithmic number of iterations. The
    first iteration uses the lowest id instead, which collapses stars centred on that id at once.
    """
    links = materialize(links.select("a", "b"))
    small = numeric_table_fits_broadcast(
        links.sparkSession, 2 * links.count(), n_columns=2
    )
    levels = []
    for step in count():
        neighbours = links.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (id, other)")
        label = (
            min_by("other", xxhash64("other", lit(step))) if step else F.min("other")
        )
        levels.append(materialize(neighbours.groupBy("id").agg(label.alias("label"))))
        contracted = materialize(
            _relabel(links, levels[-1], small).filter("a != b").distinct()
        )
        release(links)
        links = contracted
        if links.isEmpty():
            return _compose_labels(levels, small)


def communities(links: DataFrame, min_gain: float = 0.01) -> DataFrame:
    """Assign each vertex ``id`` a community ``label``, which is itself a vertex id.

    Uses the Louvain method: move vertices to the neighbouring community with the highest modularity
    gain, merge communities into vertices, and repeat while the gain is at least ``min_gain``. A
    final refinement pass over the original vertices corrects early merges.
    """
    links = materialize(links)
    with open_graph(links) as graph:
        labels, gain = _move_vertices(graph, min_gain)
        levels = [labels]
        while gain >= min_gain:
            merged = _relabel(links, labels, graph.is_small)
            links = materialize(
                merged.groupBy("a", "b").agg(F.sum("weight").alias("weight"))
            )
            with open_graph(links) as coarse_graph:
                labels, gain = _move_vertices(coarse_graph, min_gain)
            levels.append(labels)
        return _move_vertices(graph, min_gain, _compose_labels(levels, graph.is_small))[
            0
        ]


def _move_vertices(
    graph: Graph, min_gain: float, labels: DataFrame | None = None
) -> tuple[DataFrame, float]:
    """Run Louvain's local moving phase and return the best labels and their modularity gain.

    Starts from ``labels``, or from singleton communities. Only a random subset of the vertices
    moves in each iteration; otherwise neighbours would swap communities forever.
    """
    state = graph.vertices.select("id", "strength", col("id").alias("label"))
    if labels is not None:
        state = materialize(state.drop("label").join(labels, "id"))
    history, move_dfs = [], []
    for step in count():
        moves = materialize(_best_moves(graph, state))
        modularity, n_pending_moves = moves.agg(
            F.sum("modularity"), count_if(col("best") != col("label"))
        ).first()
        history.append((modularity or 0.0, state))
        move_dfs.append(moves)
        if not n_pending_moves or (step > 2 and modularity < history[-3][0] + min_gain):
            best_step, (modularity, best_state) = max(
                enumerate(history), key=lambda x: x[1][0]
            )
            # Keep the moves from the preceding iteration, since the best state reads from them.
            release(*(df for i, df in enumerate(move_dfs) if i != best_step - 1))
            return best_state.select("id", "label"), modularity - history[0][0]
        should_move = pmod(xxhash64("id", lit(step)), 100) < _VERTEX_MOVE_PERCENT
        label = when(should_move, col("best")).otherwise(col("label"))
        state = moves.select("id", "strength", label.alias("label"))


def _best_moves(graph: Graph, state: DataFrame) -> DataFrame:
    """Add each vertex's ``best`` community and its contribution to the current ``modularity``."""
    total = f"{graph.total_strength}D"
    volumes = state.groupBy("label").agg(F.sum("strength").alias("volume"))
    community_weights = (
        graph.send(lookup_join(state, volumes, "label", small=graph.is_small))
        .groupBy("target", "label", "volume")
        .agg(
            F.sum("weight").alias("with_loops"),
            F.expr("sum(if(id = target, 0, weight))").alias("weight"),
        )
    )
    current_labels = state.selectExpr("id AS target", "strength", "label AS own")
    gain = f"weight - strength * (volume - if(label = own, strength, 0)) / {total}"
    contribution = f"(with_loops - strength * volume / {total}) / {total}"
    return (
        lookup_join(community_weights, current_labels, "target", small=graph.is_small)
        .groupBy("target", "strength", "own")
        .agg(
            F.expr(f"max_by(label, (round({gain}, 9), label = own, -label))"),
            F.expr(f"sum(if(label = own, {contribution}, 0))"),
        )
        .toDF("id", "strength", "label", "best", "modularity")
    )


def _relabel(links: DataFrame, labels: DataFrame, small: bool) -> DataFrame:
    for side in "ab":
        relabelled = lookup_join(
            links, labels.withColumnRenamed("id", side), side, small=small
        )
        links = relabelled.drop(side).withColumnRenamed("label", side)
    return links.withColumns({"a": least("a", "b"), "b": greatest("a", "b")})


def _compose_labels(levels: list[DataFrame], small: bool) -> DataFrame:
    """Map each first-level vertex to its final label by composing the mappings of all levels."""
    labels = levels[-1]
    for level in reversed(levels[:-1]):
        joined = lookup_join(
            level, labels.toDF("label", "final"), "label", "left", small
        )
        labels = joined.select("id", coalesce("final", "label").alias("label"))
    return labels
