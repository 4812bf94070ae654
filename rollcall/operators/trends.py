"""Entity trends by post creation time. Posts with a null ``created_at`` are excluded.

Mentions are pre-aggregated per day, week or feed. A window partition therefore has at most one row
per calendar day, regardless of how often the entity is mentioned.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    isnotnull,
    struct,
    unix_date,
    unix_micros,
    when,
)

from rollcall.functions.arithmetic import coalesce_zero, to_wide_decimal
from rollcall.functions.dates import MICROS_PER_HOUR, utc_date, utc_week_start
from rollcall.operators.counts import DEFAULT_TOP_K, top_entities
from rollcall.operators.joins import fits_broadcast, lookup_join
from rollcall.operators.matching import ALL_POSTS_TERM, Matcher
from rollcall.storage.workspace import materialize


def daily_trend(posts: DataFrame, matcher: Matcher) -> DataFrame:
    """Compute daily, rolling seven-day and cumulative mention counts for each entity."""
    window = _daily_window("entity_type", "entity")
    return matcher.count(_with_post_date(posts), "post_date").select(
        "entity_type",
        "entity",
        "post_date",
        "n",
        F.sum("n").over(window.rangeBetween(-6, 0)).alias("n_7d"),
        F.sum("n").over(window).alias("n_to_date"),
    )


def find_bursts(
    posts: DataFrame, matcher: Matcher, min_posts: int = 5, min_ratio: int = 3
) -> DataFrame:
    """Find days when a term's share of posts is at least ``min_ratio`` times its prior-week share.

    The term's prior-week count uses add-one smoothing, so the ratio is also defined for new terms.
    """
    prior_week_window = _daily_window("term").rangeBetween(-7, -1)
    is_total = col("term") == ALL_POSTS_TERM
    n = col("n")
    smoothed_baseline = col("n_before") + 1
    daily_counts = materialize(
        matcher.held_terms(_with_post_date(posts), "post_date", every_post=True)
        .groupBy("term", "post_date")
        .agg(count("*").alias("n"))
        .withColumn("n_before", coalesce_zero(F.sum(n).over(prior_week_window)))
        .filter(is_total | (n >= min_posts))
    )
    daily_totals = daily_counts.filter(is_total & (col("n_before") > 0)).select(
        "post_date", n.alias("all"), col("n_before").alias("all_before")
    )
    is_burst = (
        to_wide_decimal(n) * col("all_before")
        >= to_wide_decimal(smoothed_baseline) * col("all") * min_ratio
    )
    ratio = (n / col("all")) / (smoothed_baseline / col("all_before"))
    bursts = lookup_join(
        daily_counts.filter(~is_total), daily_totals, "post_date"
    ).filter(is_burst)
    return bursts.select("term", "post_date", "n", "n_before", ratio.alias("ratio"))


def weekly_rank_moves(
    posts: DataFrame, matcher: Matcher, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return each week's top ``k`` entities with their previous week's count and overall rank.

    To avoid a full sort, an entity's previous rank is the count of entities at or ahead of it.
    """
    posts_with_week = _with_post_date(posts).withColumn(
        "week_start", utc_week_start("created_at")
    )
    counts = materialize(matcher.count(posts_with_week, "week_start"))
    previous_counts = counts.withColumn("week_start", date_add("week_start", 7))
    join_keys = ["week_start", "entity_type", "entity"]
    top_k = materialize(
        top_entities(counts, k, "week_start").join(
            previous_counts.withColumnRenamed("n", "previous_n"), join_keys, "left"
        )
    )

    previous_sort_keys = previous_counts.select(
        "week_start",
        struct((-col("n")).alias("n"), "entity_type", "entity").alias("rival"),
    )
    sort_key = struct((-col("previous_n")).alias("n"), "entity_type", "entity")
    previously_seen = top_k.filter(isnotnull("previous_n"))
    previous_ranks = (
        lookup_join(
            previous_sort_keys,
            previously_seen,
            "week_start",
            small=fits_broadcast(top_k),
        )
        .filter(col("rival") <= sort_key)
        .groupBy("week_start", "rank")
        .agg(count("*").alias("previous_rank"))
    )
    return top_k.join(previous_ranks, ["week_start", "rank"], "left").fillna(
        {"previous_n": 0}
    )


def term_spread(posts: DataFrame, matcher: Matcher, hours: int = 168) -> DataFrame:
    """Return where and when each term first appeared and its feed counts.

    Feeds are counted both overall and within ``hours`` of the term's first appearance.
    """
    per_feed = materialize(
        matcher.held_terms(_with_post_date(posts), "feed_id", "created_at")
        .groupBy("term", "feed_id")
        .agg(
            F.min("created_at").alias("arrived_at"),
            F.max("created_at").alias("left_at"),
        )
    )
    first_seen = per_feed.groupBy("term").agg(
        F.min("arrived_at").alias("first_seen_at")
    )
    delay_micros = unix_micros("arrived_at") - unix_micros("first_seen_at")
    return (
        lookup_join(per_feed, first_seen, "term", small=matcher.is_small)
        .groupBy("term", "first_seen_at")
        .agg(
            F.max("left_at").alias("last_seen_at"),
            F.min(when(delay_micros == 0, col("feed_id"))).alias("first_feed_id"),
            count("*").alias("n_feeds"),
            count_if(delay_micros < hours * MICROS_PER_HOUR).alias(
                "n_feeds_first_week"
            ),
        )
    )


def _with_post_date(posts: DataFrame) -> DataFrame:
    return posts.filter(isnotnull("created_at")).withColumn(
        "post_date", utc_date("created_at")
    )


def _daily_window(*key: str) -> WindowSpec:
    return Window.partitionBy(*key).orderBy(unix_date("post_date"))
