"""Jobs that backfill the incremental tables from an archive.

Each job processes the archive in batches by download time. Rerunning with the same ``out_dir``
resumes an interrupted run and ingests any new files, including late-arriving rows.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2

from rollcall.incremental.counts import LiveEntityCounts, ReleaseCounts
from rollcall.incremental.feeds import FeedSnapshot
from rollcall.incremental.log import DEFAULT_RETENTION, DownloadLog
from rollcall.incremental.posts import LatestPosts
from rollcall.plans.inputs import (
    CURRENT_FOLDER,
    NEXT_FOLDER,
    load_archive,
    dictionary,
    gazetteer,
)
from rollcall.sources.replay import pending_batches
from rollcall.storage.workspace import new_folder


def feed_snapshot_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the download log into a snapshot table of each feed's latest valid response."""
    out_dir = out_dir or new_folder(spark, "feed_snapshot")
    snapshot = FeedSnapshot(spark, out_dir)
    for batch in pending_batches(spark, data_dir, "feed_responses", out_dir):
        snapshot.apply(*batch)
    return snapshot.read().drop("body")


def download_log_retention(
    spark: SparkSession,
    data_dir: str,
    retention: timedelta = DEFAULT_RETENTION,
    out_dir: str | None = None,
) -> DataFrame:
    """Update the stored download log and prune expired rows that no report or snapshot needs."""
    out_dir = out_dir or new_folder(spark, "log")
    log = DownloadLog(spark, out_dir)
    for batch in pending_batches(spark, data_dir, "feed_responses", out_dir, count=1):
        log.apply(*batch)
    log.prune(retention)
    digest = sha2("body", 256).alias("sha256")
    return log.read().select("fetch_id", "url", "fetched_at", "reason", digest)


def post_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the archive into a table of each post's latest version."""
    out_dir = out_dir or new_folder(spark, "latest_posts")
    latest_posts = LatestPosts(spark, out_dir)
    for batch in pending_batches(spark, data_dir, "posts", out_dir):
        latest_posts.apply(*batch)
    return latest_posts.read()


def incremental_entity_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update entity counts from new and edited posts, counting each post once."""
    out_dir = out_dir or new_folder(spark, "counts")
    counts = LiveEntityCounts(gazetteer(spark, data_dir), out_dir)
    for batch in pending_batches(spark, data_dir, "posts", out_dir):
        counts.apply(*batch)
    return counts.read()


def dictionary_release_recount(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Migrate stored counts from the current dictionary release to the next and return the diff."""
    counts = ReleaseCounts(spark, out_dir or new_folder(spark, "release_counts"))
    for release in (CURRENT_FOLDER, NEXT_FOLDER):
        counts.apply(
            dictionary(spark, data_dir, release), release, load_archive(spark, data_dir)
        )
    return counts.last_changes()
