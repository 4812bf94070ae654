"""Jobs that analyze trends in entity mentions over time."""

from pyspark.sql import DataFrame, SparkSession

from rollcall.operators import trends
from rollcall.operators.counts import DEFAULT_TOP_K
from rollcall.plans.inputs import load_archive_and_matcher


def entity_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily mention counts per entity, with seven-day rolling and cumulative totals."""
    return trends.daily_trend(*load_archive_and_matcher(spark, data_dir))


def entity_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in each term's daily share of posts."""
    return trends.find_bursts(*load_archive_and_matcher(spark, data_dir))


def weekly_rank_moves(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return each week's top ``k`` entities with their rank in the previous week."""
    return trends.weekly_rank_moves(*load_archive_and_matcher(spark, data_dir), k)


def entity_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed where each term first appeared and how quickly it spread to other feeds."""
    return trends.term_spread(*load_archive_and_matcher(spark, data_dir))
