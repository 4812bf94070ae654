"""Sampling- and sketch-based estimates for aggregations too expensive to compute exactly."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    unix_date,
)

from rollcall.functions.dates import utc_date
from rollcall.operators.matching import Matcher
from rollcall.operators.posts import post_length, post_tokens

# A sketch has 2**14 buckets: 16 KB at most, with a standard error of 0.8%.
SKETCH_PRECISION = 14


def sampled_term_counts(
    posts: DataFrame, matcher: Matcher, one_in: int = 10, seed: int = 0
) -> DataFrame:
    """Estimate the number of posts containing each term from a ``1 / one_in`` random sample."""
    matches = matcher.held_terms(posts.sample(1 / one_in, seed))
    return matches.groupBy("term").agg((count("*") * one_in).alias("n_posts"))


def term_reach(posts: DataFrame, matcher: Matcher) -> DataFrame:
    """Estimate distinct post, author and feed counts per term using HyperLogLog."""
    aliases = {"post_id": "n_posts", "author_id": "n_authors", "feed_id": "n_feeds"}
    estimates = (
        hll_sketch_estimate(_hll_sketch(key)).alias(name)
        for key, name in aliases.items()
    )
    return matcher.held_terms(posts, *aliases).groupBy("term").agg(*estimates)


def daily_author_sketches(posts: DataFrame, matcher: Matcher) -> DataFrame:
    """Build a HyperLogLog sketch of ``authors`` per term and UTC creation date."""
    valid_posts = posts.dropna(subset=["created_at", "author_id"])
    return (
        matcher.held_terms(
            valid_posts, "author_id", utc_date("created_at").alias("post_date")
        )
        .groupBy("term", "post_date")
        .agg(_hll_sketch("author_id").alias("authors"))
    )


def merge_author_sketches(sketches: DataFrame) -> DataFrame:
    """Merge sketches for the same term and day."""
    return sketches.groupBy("term", "post_date").agg(
        hll_union_agg("authors").alias("authors")
    )


def weekly_audience(sketches: DataFrame) -> DataFrame:
    """Estimate distinct authors over a trailing 7-day window per term and day with a sketch."""
    window = (
        Window.partitionBy("term").orderBy(unix_date("post_date")).rangeBetween(-6, 0)
    )
    n_authors = hll_sketch_estimate(hll_union_agg("authors").over(window))
    return sketches.select("term", "post_date", n_authors.alias("authors_7d"))


def frequent_tokens(
    posts: DataFrame, dictionary: DataFrame, min_share: float = 0.01
) -> DataFrame:
    """Return tokens found in at least ``min_share`` of posts, flagging those in the dictionary.

    Counts are exact. Map-side partial aggregation keeps common tokens from becoming hot keys.
    """
    frequent = (
        post_tokens(posts)
        .groupBy("token")
        .agg(count("*").alias("n"))
        .filter(col("n") / max(posts.count(), 1) >= min_share)
    )
    dictionary_tokens = Matcher(dictionary).terms.select(
        col("term").alias("token"), lit(True).alias("is_listed")
    )
    return frequent.join(dictionary_tokens, "token", "left").fillna(
        {"is_listed": False}
    )


def length_quantiles(posts: DataFrame, by: str, accuracy: int = 2_000) -> DataFrame:
    """Estimate p50, p90 and p99 post lengths per group, with rank error up to ``1 / accuracy``."""
    quantiles = percentile_approx(post_length(), [0.5, 0.9, 0.99], accuracy)
    columns = (quantiles[i].alias(name) for i, name in enumerate(("p50", "p90", "p99")))
    return posts.groupBy(by).agg(count("*").alias("n_posts"), *columns)


def _hll_sketch(key: str) -> Column:
    return hll_sketch_agg(key, SKETCH_PRECISION)
