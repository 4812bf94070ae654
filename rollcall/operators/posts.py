"""Post filtering, length statistics and tokenization."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    isnull,
    octet_length,
    when,
)

from rollcall.functions import text
from rollcall.functions.arithmetic import floor_mean, total

# Identifies one download of one post. Rows that share this key are exact duplicates.
DOWNLOAD_KEY = ("post_id", "fetched_at")


def is_kept(
    title: Column | str = "title", selftext: Column | str = "selftext"
) -> Column:
    """Check for a non-empty title (whitespace counts) and a non-blank body. Treat null as false."""
    return (octet_length(title) > 0) & text.has_content(selftext)


def post_length(
    title: Column | str = "title", selftext: Column | str = "selftext"
) -> Column:
    """Return the untrimmed length of title plus body, in UTF-16 code units."""
    return text.utf16_length(concat(title, selftext))


def post_text() -> Column:
    """Concatenate title and body with a space, skipping nulls."""
    return concat_ws(" ", "title", "selftext")


def filter_nonempty_posts(posts: DataFrame) -> DataFrame:
    """Drop the posts that have no title or a blank body."""
    return posts.filter(is_kept())


def post_tokens(posts: DataFrame, *keep_cols: Column | str) -> DataFrame:
    """Return one row per post and distinct lowercase ``token``, retaining ``keep_cols``."""
    return posts.select(*keep_cols, explode(text.token_set(post_text())).alias("token"))


def post_fields(posts: DataFrame, *keep_cols: Column | str) -> DataFrame:
    """Unpivot title and body into ``field, text`` rows so they can be processed separately."""
    fields = expr("stack(2, 'title', title, 'selftext', selftext) AS (field, text)")
    return posts.select(*keep_cols, fields)


def length_stats(posts: DataFrame, *group_cols: str) -> DataFrame:
    """Compute kept and filtered post counts and the total and mean kept length, per group."""
    lengths = posts.select(*group_cols, when(is_kept(), post_length()).alias("length"))
    stats = lengths.groupBy(*group_cols).agg(
        count("length").alias("n_posts"),
        count_if(isnull("length")).alias("n_filtered"),
        total("length").alias("total_chars"),
    )
    return stats.withColumn("avg_chars", floor_mean(col("total_chars"), col("n_posts")))
