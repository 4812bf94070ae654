"""Cluster feeds into topics based on their entity mentions."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count_distinct,
    explode,
    from_json,
    lit,
    map_from_arrays,
    shiftleft,
    sort_array,
    sqrt,
    struct,
    to_json,
    transform,
    unwrap_udt,
)
from pyspark.sql.types import StructField, StructType

from rollcall.concurrency import run_concurrently
from rollcall.operators.joins import lookup_join, numeric_table_fits_broadcast
from rollcall.operators.matching import Matcher
from rollcall.operators.ordering import rank_all
from rollcall.storage.workspace import materialize

# k-means|| tends to pick outliers that form singleton clusters, while random initialization picks
# duplicate centroids when many feeds share a profile. Keep the run with the lowest training cost.
_INIT_MODES = ("random", "random", "k-means||")


def cluster_feeds(
    posts: DataFrame, matcher: Matcher, k: int = 8, min_percent: int = 1, seed: int = 0
) -> DataFrame:
    """Assign each feed a ``cluster_id`` below ``k`` and its ``distance`` to the cluster centroid.

    A feed's profile is an L2-normalized vector of post counts for terms found in at least
    ``min_percent`` percent of feeds. This bounds dimensionality regardless of dictionary size.
    """
    profiles, n_features = _build_feed_profiles(posts, matcher, min_percent)
    if n_features == 0:
        return profiles.selectExpr("feed_id", "0L AS cluster_id", "0D AS distance")

    def fit_kmeans(seed_offset: int, init_mode: str) -> KMeansModel:
        kmeans = KMeans(
            k=k, seed=seed + seed_offset, initMode=init_mode, maxIter=100, tol=1e-3
        )
        # The block solver fails when there are fewer distinct profiles than clusters.
        return kmeans.setSolver("row").setPredictionCol("cluster_id").fit(profiles)

    models = run_concurrently(
        posts.sparkSession,
        *(partial(fit_kmeans, *args) for args in enumerate(_INIT_MODES))
    )
    best_model = min(models, key=lambda model: round(model.summary.trainingCost, 6))
    assignments = best_model.transform(profiles)
    return _compute_centroid_distances(
        assignments,
        numeric_table_fits_broadcast(posts.sparkSession, k * n_features, n_columns=2),
    )


def _build_feed_profiles(
    posts: DataFrame, matcher: Matcher, min_percent: int
) -> tuple[DataFrame, int]:
    counts = materialize(
        matcher.held_terms(posts, "feed_id").groupBy("feed_id", "term").count()
    )
    n_feeds = counts.select(count_distinct("feed_id")).scalar()
    feeds_per_term = counts.groupBy("term").agg(F.count("*").alias("n_feeds"))
    vocabulary = feeds_per_term.filter(
        100 * col("n_feeds") >= min_percent * n_feeds
    ).select("term")
    term_indices = rank_all(vocabulary, ["term"]).selectExpr("term", "rank - 1 AS axis")
    n_features = term_indices.count()
    profiles = (
        lookup_join(counts, term_indices, "term")
        .groupBy("feed_id")
        .agg(
            sort_array(collect_list(struct("axis", "count"))).alias("cells"),
            sqrt(F.sum(F.pow("count", 2))).alias("length"),
        )
    )
    normalized_counts = transform(
        col("cells.count"), lambda count: count / col("length")
    )
    features = _sparse_vector(n_features, col("cells.axis"), normalized_counts)
    return (
        materialize(profiles.select("feed_id", features.alias("features"))),
        n_features,
    )


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse ML vector via its JSON representation to keep execution in the JVM."""
    vector = struct(
        lit(0).alias("type"),
        lit(size).alias("size"),
        indices.alias("indices"),
        values.alias("values"),
    )
    schema = StructType([StructField("vector", VectorUDT())])
    return from_json(to_json(struct(vector.alias("vector"))), schema)["vector"]


def _compute_centroid_distances(
    assignments: DataFrame, broadcast_centroids: bool
) -> DataFrame:
    """Compute distances to recomputed centroids, since the fitted ones lag by one iteration."""
    vector = unwrap_udt("features")
    feature_map = map_from_arrays(vector["indices"], vector["values"])
    feature_values = materialize(
        assignments.select(
            "feed_id",
            col("cluster_id").cast("long"),
            explode(feature_map).alias("axis", "value"),
        ).withColumn("cell", shiftleft("cluster_id", 32) + col("axis"))
    )
    # Cluster sizes and squared norms have one row per cluster, so they can always be broadcast.
    cluster_sizes = feature_values.groupBy("cluster_id").agg(
        count_distinct("feed_id").alias("size")
    )
    centroids = (
        feature_values.groupBy("cluster_id", "cell")
        .agg(F.sum("value").alias("value"))
        .join(broadcast(cluster_sizes), "cluster_id")
        .selectExpr("cluster_id", "cell", "value / size AS mean")
    )
    squared_norms = centroids.groupBy("cluster_id").agg(
        F.sum(F.pow("mean", 2)).alias("mean_squared")
    )
    # |x - m|^2 = 1 - 2 dot(x, m) + |m|^2. Round off floating-point error so singleton clusters get 0.
    squared_distance = F.round(1 - 2 * col("overlap") + col("mean_squared"), 13)
    return (
        lookup_join(
            feature_values,
            centroids.drop("cluster_id"),
            "cell",
            small=broadcast_centroids,
        )
        .groupBy("feed_id", "cluster_id")
        .agg(F.sum(col("value") * col("mean")).alias("overlap"))
        .join(broadcast(squared_norms), "cluster_id")
        .select(
            "feed_id", "cluster_id", sqrt(F.abs(squared_distance)).alias("distance")
        )
    )
