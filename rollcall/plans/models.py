"""Jobs that train a model and apply it."""

from pyspark.sql import DataFrame, SparkSession

from rollcall.learning.disambiguation import score_hits
from rollcall.learning.feed_subjects import cluster_feeds
from rollcall.learning.related import related_terms
from rollcall.learning.tagger import tag_names
from rollcall.learning.type_prediction import predict_types
from rollcall.operators.curation import find_candidate_names
from rollcall.plans.inputs import load_archive, load_archive_and_matcher, gazetteer
from rollcall.sources.tables import read_table


def mention_disambiguation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model to disambiguate dictionary matches, and score those in the holdout set."""
    return score_hits(
        *_training_and_holdout(spark, data_dir), gazetteer(spark, data_dir)
    )


def entity_tagger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a named entity tagger without a dictionary, and tag the holdout posts."""
    return tag_names(*_training_and_holdout(spark, data_dir))


def candidate_type_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each candidate name's entity type from how gazetteer entries are used in posts."""
    posts = load_archive(spark, data_dir)
    entries = gazetteer(spark, data_dir)
    return predict_types(find_candidate_names(posts, entries), posts, entries)


def feed_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster feeds into eight topics by the terms they mention."""
    return cluster_feeds(*load_archive_and_matcher(spark, data_dir))


def related_entities(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For each term, return the ``k`` terms with the most similar usage."""
    return related_terms(*load_archive_and_matcher(spark, data_dir), k)


def _training_and_holdout(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the training and holdout sets, dropping the holdout labels to prevent leakage."""
    posts = read_table(spark, data_dir, "labeled_posts")
    return posts.filter("NOT holdout AND marks IS NOT NULL"), posts.filter(
        "holdout"
    ).drop("marks")
