"""Jobs for auditing and maintaining the gazetteer."""

from pyspark.sql import DataFrame, SparkSession

from rollcall.operators import curation
from rollcall.operators.bootstrap import bootstrap_names
from rollcall.operators.dictionary import classify_entries
from rollcall.plans.inputs import load_archive, gazetteer
from rollcall.sources.tables import read_table


def typed_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every entry as one of the six entity types and add its parent type."""
    return classify_entries(gazetteer(spark, data_dir))


def dictionary_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entries that inflate counts, are ambiguous or can never match."""
    return curation.audit_entries(gazetteer(spark, data_dir))


def unused_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the entries that have no mentions, with the reason for each."""
    return curation.find_unused_entries(
        read_table(spark, data_dir, "posts"), gazetteer(spark, data_dir)
    )


def candidate_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest new entries from recurring capitalized words that are not in the gazetteer."""
    return curation.find_candidate_names(
        load_archive(spark, data_dir), gazetteer(spark, data_dir)
    )


def misspelled_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tokens at edit distance 1 from a gazetteer term."""
    return curation.find_misspellings(
        load_archive(spark, data_dir), gazetteer(spark, data_dir)
    )


def matcher_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the matcher's precision and recall against human annotations."""
    labeled_posts = read_table(spark, data_dir, "labeled_posts")
    return curation.matching_accuracy(labeled_posts, gazetteer(spark, data_dir))


def dictionary_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap new entries from the context words that precede entities of each type."""
    return bootstrap_names(load_archive(spark, data_dir), gazetteer(spark, data_dir))
