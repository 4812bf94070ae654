"""Jobs that match the post archive against the gazetteer and aggregate the mentions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rollcall.operators import counts, phrases, posts, usage
from rollcall.operators.counts import DEFAULT_TOP_K
from rollcall.operators.posts import DOWNLOAD_KEY
from rollcall.plans.inputs import load_archive, load_archive_and_matcher, gazetteer
from rollcall.sources.tables import read_table, repartition_small_input
from rollcall.storage.published import write_table
from rollcall.storage.workspace import materialize


def nonempty_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posts that have a title and a non-blank body."""
    return load_archive(spark, data_dir).select(
        "post_id", "feed_id", "fetched_at", "title", "selftext"
    )


def post_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each non-empty post into its distinct lowercase tokens."""
    return posts.post_tokens(load_archive(spark, data_dir), *DOWNLOAD_KEY)


def avg_post_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's non-empty and filtered post counts and its mean non-empty post length."""
    return posts.length_stats(read_table(spark, data_dir, "posts"), "feed_id")


def entity_mentions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one row per post and matching dictionary entry."""
    posts_df, matcher = load_archive_and_matcher(spark, data_dir)
    mentions = matcher.mentions(posts_df, *DOWNLOAD_KEY, "feed_id").drop("term")
    return write_table(mentions, "mentions", out_dir)


def entity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the mentions of every entity."""
    posts_df, matcher = load_archive_and_matcher(spark, data_dir)
    return matcher.count(posts_df)


def entity_ranking(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all mentioned entities, ranked by descending mention count."""
    return write_table(
        counts.rank_entities(entity_counts(spark, data_dir)), "ranking", out_dir
    )


def type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mentions per entity type and in total, omitting types with no mentions."""
    return counts.type_counts(entity_counts(spark, data_dir))


def type_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mentions per type, rolling up subtypes (e.g. University into Organization)."""
    return usage.roll_up_types(*load_archive_and_matcher(spark, data_dir))


def tagged_posts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every non-empty post with the list of entities it mentions."""
    tagged = usage.tag_posts(*load_archive_and_matcher(spark, data_dir))
    return write_table(tagged, "tagged_posts", out_dir)


def entity_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each term's occurrences and the posts that contain it."""
    return usage.count_occurrences(*load_archive_and_matcher(spark, data_dir))


def entity_contexts(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Return context snippets from the ``k`` latest posts that contain each term."""
    return usage.latest_contexts(*load_archive_and_matcher(spark, data_dir), k)


def phrase_entity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches allowing phrases and punctuation, to show what token matching misses."""
    return phrases.count_phrases(
        repartition_small_input(load_archive(spark, data_dir)),
        gazetteer(spark, data_dir),
    )


def entity_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the text span of every entity mention, for highlighting and linking."""
    return phrases.find_spans(
        repartition_small_input(load_archive(spark, data_dir)),
        gazetteer(spark, data_dir),
    )


def feed_top_entities(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the top ``k`` entities per feed, with their share of the feed's mentions."""
    posts_df, matcher = load_archive_and_matcher(spark, data_dir)
    return counts.top_shares(
        materialize(matcher.count(posts_df, "feed_id")), "feed_id", k
    )


def type_top_entities(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the top ``k`` entities per type, with their share of the type's mentions."""
    return counts.top_shares(
        materialize(entity_counts(spark, data_dir)), "entity_type", k
    )


def feed_type_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot per-feed mention counts into one column per type, including feeds with no mentions."""
    posts_df, matcher = load_archive_and_matcher(spark, data_dir)
    mentions = matcher.held_names(posts_df, "feed_id").withColumn("n", col("n_entries"))
    all_feeds = read_table(spark, data_dir, "posts").select("feed_id")
    return counts.type_matrix(
        mentions.unionByName(all_feeds, allowMissingColumns=True), "feed_id"
    )


def feed_distinctive_entities(
    spark: SparkSession, data_dir: str, k: int = 5
) -> DataFrame:
    """Return the top ``k`` terms per feed by lift relative to the whole archive."""
    return usage.distinctive_terms(*load_archive_and_matcher(spark, data_dir), k)
