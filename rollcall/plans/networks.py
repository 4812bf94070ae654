"""Entity co-occurrence, graph analysis and feed similarity jobs."""

from pyspark.sql import DataFrame, SparkSession

from rollcall.operators import frequent_sets, network, similarity
from rollcall.plans.inputs import load_archive_and_matcher


def entity_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of terms that co-occur in posts, and compute their lift."""
    return network.cooccurring_terms(*load_archive_and_matcher(spark, data_dir))


def frequent_entity_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets of terms that co-occur in a post, with no maximum size."""
    return frequent_sets.frequent_term_sets(*load_archive_and_matcher(spark, data_dir))


def entity_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of each term in the co-occurrence graph."""
    return network.central_terms(*load_archive_and_matcher(spark, data_dir))


def entity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group terms into connected components over strong co-occurrence edges."""
    return network.term_clusters(*load_archive_and_matcher(spark, data_dir))


def entity_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect topic communities among all mentioned terms, adjusting for term popularity."""
    return network.term_communities(*load_archive_and_matcher(spark, data_dir))


def similar_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of feeds whose term sets have high Jaccard similarity, such as mirrors."""
    return similarity.similar_feeds(*load_archive_and_matcher(spark, data_dir))
