"""Compute a run's statistics and entity counts from manifest entries and one download per URL.

A URL counts once per subscription but is parsed and matched only once: its results are weighted by
its subscription count. Each feed therefore stays a single row regardless of its popularity.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    format_string,
    isnotnull,
    isnull,
    lit,
    size,
    when,
)

from rollcall.concurrency import run_concurrently
from rollcall.functions.arithmetic import floor_mean, total
from rollcall.functions.text import lower
from rollcall.operators import counts
from rollcall.operators.dictionary import check_folders, load_entries
from rollcall.operators.feeds import (
    FETCH_FAILED,
    OK,
    flatten_posts,
    latest_attempts,
    parse_feeds,
    select_responses,
    with_post_counts,
)
from rollcall.operators.joins import lookup_join
from rollcall.operators.matching import Matcher
from rollcall.operators.posts import filter_nonempty_posts
from rollcall.storage.workspace import checkpoint, materialize

NO_VALID_SUBSCRIPTIONS = "no_valid_subscriptions"
NO_VALID_POSTS = "no_valid_posts"

# Format of an entity's report label; takes the entity type and name.
ENTITY_LABEL = "[Type=%s] %s"


class ReportSections(NamedTuple):
    """The sections of a report, in display order."""

    processing: DataFrame
    top_entities: DataFrame
    types: DataFrame


def count_subscriptions_by_url(entries: DataFrame, *group_cols: str) -> DataFrame:
    """Count valid manifest entries per group and ``url`` as ``subscriptions``."""
    return (
        entries.filter("is_valid")
        .groupBy(*group_cols, "url")
        .agg(count("*").alias("subscriptions"))
    )


def with_latest_response(urls: DataFrame, responses: DataFrame) -> DataFrame:
    """Add the ``body`` and ``error`` of each URL's latest response, if any."""
    url_attempts = materialize(
        urls.join(latest_attempts(responses, "url"), "url", "left")
    )
    matched = select_responses(
        responses.select("fetch_id", "body", "error"), url_attempts
    )
    unmatched = url_attempts.filter(isnull("fetch_id"))
    return matched.unionByName(unmatched, allowMissingColumns=True).drop("fetch_id")


def subscribed_feeds(downloads: DataFrame) -> DataFrame:
    """Parse ``url, subscriptions, body, error`` rows, replacing ``body`` with ``posts, status``."""
    return parse_feeds(downloads).drop("body")


def processing_stats(feeds: DataFrame) -> DataFrame:
    """Summarize a run in one row. ``posts_failed`` is always 0: an invalid post fails its feed."""
    return _summarize(_feed_totals(feeds)).select(
        "feeds_success",
        "feeds_failed",
        "posts_success",
        lit(0).cast("long").alias("posts_failed"),
        "posts_filtered",
        "avg_chars",
    )


def entity_counts(feeds: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Count each entity's mentions in non-empty posts, weighted by subscription count."""
    posts = filter_nonempty_posts(flatten_posts(feeds, "subscriptions"))
    return Matcher(dictionary).count(posts, weight="subscriptions")


def report_sections(feeds: DataFrame, dictionary: DataFrame, k: int) -> ReportSections:
    """Build the three report sections. All are empty if no posts remain after filtering.

    ``feeds`` is read twice, so it should be materialized.
    """
    stats, mentions = run_concurrently(
        feeds.sparkSession,
        lambda: checkpoint(processing_stats(feeds)),
        lambda: checkpoint(entity_counts(feeds, dictionary)),
    )
    sections = ReportSections(
        stats, counts.top_entities(mentions, k), counts.type_summary(mentions)
    )
    if stats.filter("posts_success > posts_filtered").isEmpty():
        return ReportSections(*(section.limit(0) for section in sections))
    return sections


def report_lines(
    stats: DataFrame, top_entities: DataFrame, types: DataFrame, *group_cols: str
) -> DataFrame:
    """Union report sections into ``section, line_no, label, value`` rows, optionally per group."""
    processing = counts.unpivot_to_lines(
        stats, "line_no", "label", "value", by=group_cols
    )
    label = format_string(ENTITY_LABEL, "entity_type", "entity")
    return (
        processing.select(
            *group_cols, lit("processing").alias("section"), "line_no", "label", "value"
        )
        .union(
            top_entities.select(*group_cols, lit("top_entities"), "rank", label, "n")
        )
        .union(
            types.select(
                *group_cols, lit("types"), col("type_order") + 1, "entity_type", "n"
            )
        )
    )


def entry_outcomes(entries: DataFrame, feeds: DataFrame) -> DataFrame:
    """Add the feed's status and post counts to each valid manifest entry."""
    totals = materialize(_feed_totals(feeds).drop("subscriptions"))
    keyed_entries = entries.withColumn("url", when(col("is_valid"), col("url")))
    return lookup_join(keyed_entries, totals, "url", "left")


def manifest_stats(outcomes: DataFrame) -> DataFrame:
    """Aggregate ``entry_outcomes`` into a separate run outcome and summary for each manifest."""
    stats = _summarize(
        outcomes.withColumn("subscriptions", lit(1)), "manifest_id", "problem"
    )
    outcome = (
        when(isnotnull("problem"), col("problem"))
        .when(col("feeds_success") + col("feeds_failed") == 0, NO_VALID_SUBSCRIPTIONS)
        .when(col("posts_success") == col("posts_filtered"), NO_VALID_POSTS)
        .otherwise(OK)
    )
    return stats.withColumn("problem", outcome).withColumnRenamed("problem", "outcome")


def manifest_top_entities(
    entries: DataFrame,
    feeds: DataFrame,
    dictionary: DataFrame,
    k: int = counts.DEFAULT_TOP_K,
) -> DataFrame:
    """Return the ``k`` most mentioned entities per manifest, treating each as a separate run."""
    per_url = materialize(
        Matcher(dictionary).count(
            filter_nonempty_posts(flatten_posts(feeds, "url")), "url"
        )
    )
    per_manifest = (
        lookup_join(count_subscriptions_by_url(entries, "manifest_id"), per_url, "url")
        .groupBy("manifest_id", "entity_type", "entity")
        .agg(F.sum(col("n") * col("subscriptions")).alias("n"))
    )
    return counts.top_entities(per_manifest, k, "manifest_id")


def compare_folders(
    feeds: DataFrame, files: DataFrame, folders: Sequence[str]
) -> DataFrame:
    """Compute a run's load and match statistics for each dictionary folder in a single pass."""
    entries = load_entries(files.filter(col("folder").isin(*folders)))
    posts = filter_nonempty_posts(flatten_posts(feeds, "subscriptions"))
    term_counts = (
        Matcher(entries.select("entity"))
        .possible_terms(posts, "subscriptions")
        .groupBy("term")
        .agg(F.sum("subscriptions").alias("n"))
    )
    entities = entries.groupBy("folder", "entity_type", "entity").agg(
        count("*").alias("n_entries")
    )
    match_counts = entities.withColumn("term", lower("entity")).join(
        term_counts, "term", "left"
    )
    file_counts = check_folders(files, folders).select(
        "folder", size("loaded").alias("n_files")
    )
    return (
        match_counts.unionByName(file_counts, allowMissingColumns=True)
        .groupBy("folder")
        .agg(
            total("n_files").alias("files_loaded"),
            total("n_entries").alias("entries"),
            count("n").alias("entities_found"),
            total(col("n") * col("n_entries")).alias("mentions"),
        )
    )


def _feed_totals(feeds: DataFrame) -> DataFrame:
    return with_post_counts(feeds).drop("posts")


def _summarize(feed_totals: DataFrame, *group_cols: str) -> DataFrame:
    def weighted_sum(value: Column) -> Column:
        return total(value.cast("long") * col("subscriptions"))

    is_failed = col("status") == FETCH_FAILED
    n_posts = weighted_sum(col("n_posts"))
    n_kept = weighted_sum(col("n_kept"))
    return feed_totals.groupBy(*group_cols).agg(
        weighted_sum(~is_failed).alias("feeds_success"),
        weighted_sum(is_failed).alias("feeds_failed"),
        n_posts.alias("posts_success"),
        (n_posts - n_kept).alias("posts_filtered"),
        floor_mean(weighted_sum(col("kept_chars")), n_kept).alias("avg_chars"),
    )
