"""Entity usage statistics for the post archive, by post, entity type and feed.

The archive has no row id, and exact duplicates of a download are each counted. Per-post metrics
are therefore grouped by download key and weighted by the number of copies.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_repeat,
    asc,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    lit,
    size,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from rollcall.entity_types import ENTITY_TYPES, PARENT_TYPES, normalize_entity_type
from rollcall.functions.arithmetic import floor_mean, fraction_sort_key, total
from rollcall.functions.text import lower, tokens
from rollcall.operators.joins import lookup_join
from rollcall.operators.matching import ALL_POSTS_TERM, Matcher
from rollcall.operators.ordering import top_k
from rollcall.operators.posts import DOWNLOAD_KEY, post_text
from rollcall.storage.workspace import materialize


def tag_posts(posts: DataFrame, matcher: Matcher) -> DataFrame:
    """Tag every post with its sorted ``entities`` (as ``[<type>] <name>``) and ``n_mentions``."""
    key_cols = (*DOWNLOAD_KEY, "feed_id")
    label = concat(lit("["), "entity_type", lit("] "), "entity")
    # Group duplicates per input partition so that exploding them again keeps the same parallelism.
    partition_id = spark_partition_id().alias("partition")
    tagged = (
        matcher.held_names(posts, *key_cols, partition_id, every_post=True)
        .groupBy(*key_cols, "partition")
        .agg(
            sort_array(collect_set(label)).alias("entities"),
            floor_mean(total("n_entries"), _count_post_copies()).alias("n_mentions"),
            _count_post_copies().cast("int").alias("copies"),
        )
    )
    exploded = tagged.withColumn("copy", explode(array_repeat(lit(True), "copies")))
    return exploded.select(*key_cols, "entities", "n_mentions")


def count_occurrences(posts: DataFrame, matcher: Matcher) -> DataFrame:
    """Return each term's post count and its total, in-title and maximum per-post occurrences."""
    title_token_count = size(tokens("title")).alias("title_tokens")
    per_download = (
        matcher.occurrences(posts, *DOWNLOAD_KEY, title_token_count)
        .groupBy(*DOWNLOAD_KEY, "term")
        .agg(
            size(collect_set("pos")).cast("long").alias("per_copy"),
            count("*").alias("overall"),
            count_if(col("pos") < col("title_tokens")).alias("in_titles"),
        )
    )
    return per_download.groupBy("term").agg(
        F.sum(floor_mean(col("overall"), col("per_copy"))).alias("n_posts"),
        F.sum("overall").alias("occurrences"),
        F.sum("in_titles").alias("title_occurrences"),
        F.max("per_copy").alias("max_per_post"),
    )


def latest_contexts(
    posts: DataFrame, matcher: Matcher, k: int = 3, width: int = 5
) -> DataFrame:
    """Return a snippet from each of the ``k`` latest posts that contain each term.

    A snippet has up to ``width`` tokens on either side of the term's first occurrence. Post ids
    are selected first, and the text is joined in only for those posts.
    """
    term_posts = (
        matcher.held_terms(posts, *DOWNLOAD_KEY)
        .groupBy("term", "post_id")
        .agg(F.max("fetched_at").alias("used_at"))
    )
    latest_post_keys = materialize(
        top_k(term_posts, [desc("used_at"), desc("post_id")], k, ["term"])
        .groupBy("post_id", "used_at")
        .agg(collect_list(struct("term", "rank")).alias("terms"))
    )
    matches = (
        lookup_join(posts, latest_post_keys, "post_id", "selective")
        .filter("fetched_at = used_at")
        .withColumns(
            {"written": tokens(post_text()), "lowered": tokens(lower(post_text()))}
        )
        .select("*", inline("terms"))
        .withColumn("place", array_position("lowered", col("term")).cast("int"))
    )
    start = greatest(col("place") - width, lit(1))
    snippet = array_join(
        F.slice("written", start, col("place") + width + 1 - start), " "
    )
    return matches.select(
        "term", "rank", "post_id", snippet.alias("snippet")
    ).distinct()


def roll_up_types(posts: DataFrame, matcher: Matcher) -> DataFrame:
    """Count each type's direct mentions, its mentions including subtypes, and posts with either."""
    entity_type = col("entity_type")
    per_download = (
        matcher.held_names(posts, *DOWNLOAD_KEY, every_post=True)
        .withColumn("entity_type", normalize_entity_type(entity_type))
        .groupBy(*DOWNLOAD_KEY)
        .agg(
            _count_post_copies().alias("copies"),
            *(
                total(when(entity_type == name, col("n_entries"))).alias(name)
                for name in ENTITY_TYPES
            ),
        )
    )

    def build_type_summary(name: str) -> Column:
        subtypes = (
            col(child) for child, parent in PARENT_TYPES.items() if parent == name
        )
        rollup_count = sum(subtypes, col(name))
        return struct(
            lit(name).alias("entity_type"),
            total(name).alias("n_own"),
            total(rollup_count).alias("n_total"),
            total(when(rollup_count > 0, col("copies"))).alias("n_posts"),
        )

    summaries = per_download.agg(
        array(*map(build_type_summary, ENTITY_TYPES)).alias("lines")
    )
    return summaries.select(inline("lines"))


def distinctive_terms(
    posts: DataFrame, matcher: Matcher, k: int = 5, min_posts: int = 3
) -> DataFrame:
    """Return each feed's top ``k`` terms by ``lift`` (share of feed posts / share of all posts)."""
    is_total = col("term") == ALL_POSTS_TERM
    counts = materialize(
        matcher.held_terms(posts, "feed_id", every_post=True)
        .groupBy("feed_id", "term")
        .agg(count("*").alias("n"))
    )
    term_totals = counts.groupBy("term").agg(F.sum("n").alias("n_overall"))
    feed_sizes = counts.filter(is_total).select("feed_id", col("n").alias("n_feed"))
    total_posts = feed_sizes.select(F.sum("n_feed")).scalar()

    frequent_terms = counts.filter(~is_total & (col("n") >= min_posts))
    candidates = lookup_join(
        frequent_terms, term_totals, "term", small=matcher.is_small
    )
    # Within a feed, lift is proportional to n / n_overall.
    sort_keys = [fraction_sort_key("n", "n_overall").desc(), desc("n"), asc("term")]
    lift = (col("n") / col("n_feed")) / (col("n_overall") / total_posts)
    top_terms = top_k(candidates, sort_keys, k, ["feed_id"]).join(feed_sizes, "feed_id")
    return top_terms.select("feed_id", "rank", "term", "n", lift.alias("lift"))


def _count_post_copies() -> Column:
    return count_if(col("term") == ALL_POSTS_TERM)
