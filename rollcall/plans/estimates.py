"""Jobs that compute fast, approximate statistics for the archive."""

from pyspark.sql import DataFrame, SparkSession

from rollcall.incremental.audience import DailyAudience
from rollcall.operators import estimates
from rollcall.plans.inputs import load_archive, load_archive_and_matcher, gazetteer
from rollcall.sources.replay import pending_batches
from rollcall.storage.workspace import new_folder


def sampled_entity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many posts mention each term from a 10% random sample of the archive."""
    return estimates.sampled_term_counts(*load_archive_and_matcher(spark, data_dir))


def approx_entity_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct posts, authors and feeds that mention each term."""
    return estimates.term_reach(*load_archive_and_matcher(spark, data_dir))


def approx_rolling_audience(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate distinct authors per term over a rolling 7-day window from stored daily sketches."""
    out_dir = out_dir or new_folder(spark, "audience")
    audience = DailyAudience(gazetteer(spark, data_dir), out_dir)
    for batch in pending_batches(spark, data_dir, "posts", out_dir, count=1):
        audience.apply(*batch)
    return audience.read()


def approx_frequent_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent tokens and flag those in the gazetteer as likely common words."""
    return estimates.frequent_tokens(
        load_archive(spark, data_dir), gazetteer(spark, data_dir)
    )


def approx_post_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of post length for each feed."""
    return estimates.length_quantiles(load_archive(spark, data_dir), "feed_id")
