"""Ingestion jobs for raw subscription manifests, dictionary files and the download log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, get, when

from rollcall.operators import (
    dictionary,
    feed_history,
    feeds,
    issues,
    sightings,
    subscriptions,
)
from rollcall.sources.tables import read_table
from rollcall.storage.published import write_table
from rollcall.storage.workspace import materialize


def subscription_scan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate all subscription manifest entries and record invalid manifests in ``issues``."""
    entries = materialize(_load_manifest_entries(spark, data_dir))
    write_table(issues.unusable_manifests(entries), "issues", out_dir)
    return subscriptions.listed_subscriptions(entries)


def valid_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the subscriptions that have both a name and a URL."""
    return subscriptions.valid_subscriptions(_load_manifest_entries(spark, data_dir))


def subscription_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate subscriptions by URL, with subscription counts and the last download time."""
    responses = read_table(spark, data_dir, "feed_responses")
    return subscriptions.subscription_catalog(
        valid_subscriptions(spark, data_dir), responses
    )


def dictionary_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the cleaned lines of all files in the dictionary folders, even unrecognized files."""
    return dictionary.scan_lines(read_table(spark, data_dir, "dictionary_files"))


def dictionary_union(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the typed entries of every dictionary folder and record skipped files in ``issues``."""
    files = read_table(spark, data_dir, "dictionary_files")
    write_table(issues.dictionary_issues(files), "issues", out_dir)
    return dictionary.load_entries(files)


def feed_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each download into title and body arrays, which are empty for invalid downloads."""
    return _load_parsed_feeds(spark, data_dir).select(
        "fetch_id",
        feeds.count_posts().alias("n_posts"),
        coalesce("posts.title", array()).alias("titles"),
        coalesce("posts.selftext", array()).alias("selftexts"),
    )


def feed_status(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Classify each download as OK, a parse failure or a fetch failure, and quarantine failures."""
    statuses = materialize(
        _load_parsed_feeds(spark, data_dir).select(
            "fetch_id",
            "url",
            "fetched_at",
            "status",
            feeds.count_posts().alias("n_posts"),
            get("posts", 0)["title"].alias("first_title"),
            when(col("status") != feeds.OK, col("body")).alias("body"),
        )
    )
    write_table(feeds.quarantine(statuses), "quarantine", out_dir)
    return statuses.select("fetch_id", "status", "n_posts", "first_title")


def flatten_posts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one row per post in each successfully parsed download."""
    posts = feeds.flatten_posts(_load_parsed_feeds(spark, data_dir), "fetch_id", "url")
    output_df = posts.select("fetch_id", "pos", "url", "title", "selftext")
    return write_table(output_df, "downloaded_posts", out_dir)


def ingest_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of successful and failed downloads and of parsed and filtered posts."""
    return feeds.daily_ingest_counts(_load_parsed_feeds(spark, data_dir))


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feed's failure counts, last successful download and current status."""
    return feed_history.feed_health(_load_parsed_feeds(spark, data_dir))


def feed_new_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new posts in each download, to detect feeds polled too often or too rarely."""
    return feed_history.count_new_posts(_load_parsed_feeds(spark, data_dir))


def feed_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields of feed posts and their JSON types to detect schema drift."""
    return feeds.audit_fields(read_table(spark, data_dir, "feed_responses"))


def salvaged_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the valid posts from downloads rejected for containing malformed posts."""
    posts = feeds.salvage_posts(
        read_table(spark, data_dir, "feed_responses"), "fetch_id", "url"
    )
    return posts.select("fetch_id", "pos", "url", "title", "selftext", "n_unsound")


def archive_from_downloads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate downloaded posts into ``posts`` and write rejected records to ``set_aside``."""
    posts, rejected = sightings.build_archive(
        read_table(spark, data_dir, "feed_responses")
    )
    write_table(rejected, "set_aside", out_dir)
    archive_df = write_table(posts, "posts", out_dir).drop(
        "post_id", "feed_id", "author_id"
    )
    return archive_df.withColumnRenamed("fetched_at", "last_fetched_at")


def _load_manifest_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return subscriptions.parse_manifests(read_table(spark, data_dir, "manifests"))


def _load_parsed_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.parse_feeds(read_table(spark, data_dir, "feed_responses"))
