"""Streaming jobs that run until they have processed all available data in a table.

When rerun with the same ``out_dir``, a job resumes from its checkpoint and reads only the files
added to the table since the last run.
"""

import sys
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from rollcall.operators.counts import DEFAULT_TOP_K
from rollcall.operators.matching import Matcher
from rollcall.plans.inputs import (
    CURRENT_FOLDER,
    NEXT_FOLDER,
    load_archive,
    dictionary,
    gazetteer,
)
from rollcall.sources.tables import stream_table
from rollcall.storage.workspace import new_folder
from rollcall.streaming.alerts import FeedAlerts, download_attempts
from rollcall.streaming.counts import CrossReleaseCounts, LiveTopEntities, RunningCounts
from rollcall.streaming.ingest import FeedIngest
from rollcall.streaming.job import MatchingJob
from rollcall.streaming.notices import FirstMentions
from rollcall.streaming.windows import EntitySessions, WindowedTypeCounts

# Default cutover time from the current dictionary to the next release.
RELEASE_TIME = datetime(2025, 3, 31, tzinfo=UTC)


def stream_feed_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse incoming downloads into posts and quarantine tables, and summarize both by URL."""
    job = FeedIngest(spark, out_dir or new_folder(spark, "stream"))
    return job.catch_up(stream_table(spark, data_dir, "feed_responses")).read()


def stream_top_entities(
    spark: SparkSession,
    data_dir: str,
    k: int = DEFAULT_TOP_K,
    out_dir: str | None = None,
) -> DataFrame:
    """Maintain the top ``k`` entities by mention count across incoming downloads."""
    matcher = Matcher(dictionary(spark, data_dir))
    job = LiveTopEntities(matcher, out_dir or new_folder(spark, "stream"), k)
    return job.catch_up(stream_table(spark, data_dir, "feed_responses")).read()


def stream_entity_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain running mention counts for gazetteer entities."""
    return _run_post_stream(RunningCounts, spark, data_dir, out_dir)


def stream_first_mentions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Emit one notification per post and term, deduplicating repeated downloads of a post."""
    return _run_post_stream(FirstMentions, spark, data_dir, out_dir)


def stream_windowed_type_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count mentions per entity type in 24-hour sliding windows, separating out late posts."""
    return _run_post_stream(WindowedTypeCounts, spark, data_dir, out_dir)


def stream_entity_sessions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Group each term's mentions into session windows."""
    return _run_post_stream(EntitySessions, spark, data_dir, out_dir)


def stream_dictionary_switch(
    spark: SparkSession,
    data_dir: str,
    release_time: datetime = RELEASE_TIME,
    out_dir: str | None = None,
) -> DataFrame:
    """Count mentions with the current dictionary until the cutover, then resume with the next."""
    job_dir = out_dir or new_folder(spark, "stream")
    before_release = col("fetched_at") < lit(release_time)
    for release, time_filter in (
        (CURRENT_FOLDER, before_release),
        (NEXT_FOLDER, ~before_release),
    ):
        job = CrossReleaseCounts(Matcher(dictionary(spark, data_dir, release)), job_dir)
        job.catch_up(
            stream_table(spark, data_dir, "posts").filter(time_filter), source=release
        )
    return job.read()


def stream_feed_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Alert when a feed has three consecutive download failures, and again when it recovers."""
    job = FeedAlerts(spark, out_dir or new_folder(spark, "stream"))
    # Backlog files may be out of order, so read them as a single micro-batch for the job to sort.
    responses = stream_table(
        spark, data_dir, "feed_responses", bytes_per_batch=sys.maxsize
    )
    return job.catch_up(download_attempts(responses)).read()


def _run_post_stream(
    job_type: type[MatchingJob], spark: SparkSession, data_dir: str, out_dir: str | None
) -> DataFrame:
    matcher = Matcher(
        gazetteer(spark, data_dir), typical_posts=load_archive(spark, data_dir)
    )
    job = job_type(matcher, out_dir or new_folder(spark, "stream"))
    return job.catch_up(stream_table(spark, data_dir, "posts")).read()
