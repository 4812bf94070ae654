"""Historical per-feed metrics computed from the download log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_if,
    explode,
    lit,
    max_by,
    sha2,
    size,
    struct,
    to_json,
    transform,
    when,
)

from rollcall.functions.arithmetic import total
from rollcall.operators.feeds import ATTEMPT_ORDER, FETCH_FAILED, OK, PARSE_FAILED
from rollcall.operators.ordering import with_streaks
from rollcall.storage.workspace import materialize


def feed_health(feeds: DataFrame) -> DataFrame:
    """Return failure counts, last success time, and current and longest failure streaks per URL."""
    status = col("status")
    attempts = materialize(
        feeds.select(
            "url",
            *ATTEMPT_ORDER,
            "status",
            (status != OK).cast("long").alias("failures")
        )
    )
    streak = when(status == OK, 0).otherwise(col("streak_before") + 1)
    sort_key = struct(*ATTEMPT_ORDER)
    return (
        with_streaks(attempts, "url", ATTEMPT_ORDER)
        .groupBy("url")
        .agg(
            count("*").alias("attempts"),
            count_if(status == FETCH_FAILED).alias("fetch_failed"),
            count_if(status == PARSE_FAILED).alias("parse_failed"),
            max_by(status, sort_key).alias("last_status"),
            F.max(when(status == OK, col("fetched_at"))).alias("last_ok_at"),
            max_by(streak, sort_key).alias("failing_streak"),
            F.max(streak).alias("longest_streak"),
        )
    )


def count_new_posts(feeds: DataFrame) -> DataFrame:
    """Count the distinct posts in each parsed download, and how many are new for its URL.

    ``possible_gap`` flags a download with no overlap with earlier ones, which suggests that posts
    were missed between fetches. Posts are compared by SHA-256 digest to avoid shuffling text.
    """
    digests = transform("posts", lambda post: sha2(to_json(post), 256))
    downloads = materialize(
        feeds.filter(col("status") == OK).select(
            "url", *ATTEMPT_ORDER, array_distinct(digests).alias("digests")
        )
    )
    earliest_fetch_id = F.min(struct(*ATTEMPT_ORDER))["fetch_id"].alias("fetch_id")
    post_counts = downloads.select("fetch_id", "url", size("digests").alias("n_posts"))
    first_occurrences = (
        downloads.withColumn("digest", explode("digests"))
        .groupBy("url", "digest")
        .agg(earliest_fetch_id)
        .select("fetch_id", "url", lit(1).alias("n_new"))
    )
    first_nonempty_downloads = (
        downloads.filter(size("digests") > 0)
        .groupBy("url")
        .agg(earliest_fetch_id, lit(True).alias("is_first"))
    )
    n_posts, n_new = total("n_posts"), total("n_new")
    return (
        post_counts.unionByName(first_occurrences, allowMissingColumns=True)
        .unionByName(first_nonempty_downloads, allowMissingColumns=True)
        .groupBy("fetch_id", "url")
        .agg(
            n_posts.alias("n_posts"),
            n_new.alias("n_new"),
            ((n_posts > 0) & (n_new == n_posts) & (count("is_first") == 0)).alias(
                "possible_gap"
            ),
        )
    )
