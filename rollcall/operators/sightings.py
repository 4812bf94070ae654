"""Build a deduplicated post archive from overlapping downloads.

A *sighting* is one occurrence of a post with an ID in a successfully parsed download. Posts are
keyed by feed URL and that ID.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count_if,
    explode,
    floor,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    timestamp_seconds,
    when,
    xxhash64,
)

from rollcall.functions.strict_json import json_type, json_string
from rollcall.operators.feeds import (
    ATTEMPT_ORDER,
    OK,
    flatten_posts,
    parse_feeds,
    quarantine,
)
from rollcall.storage.workspace import materialize

MISSING_ID = "missing_id"

# Creation timestamps after 2100-01-01T00:00:00Z are treated as invalid.
_MAX_EPOCH_SECONDS = 4_102_444_800


def build_archive(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each post's latest version, and the quarantined downloads and posts with a ``reason``.

    Alongside their natural keys, posts get the hashed surrogate keys ``post_id``, ``feed_id`` and
    ``author_id``, so that the archive is compatible with the ``posts`` table schema.
    """
    parsed = parse_feeds(
        responses.drop("error"),
        id=json_string,
        author=json_string,
        created_utc=_parse_epoch_timestamp,
    )
    feeds = materialize(
        parsed.withColumn("body", when(col("status") != OK, col("body")))
    )
    occurrences = flatten_posts(feeds, "fetch_id", "url", "fetched_at")
    # Deduplicate IDs so that a post repeated within a download counts as downloaded once.
    downloads = feeds.select("url", explode(array_distinct("posts.id")).alias("id"))
    content = struct(
        "author", "title", "selftext", col("created_utc").alias("created_at")
    )
    posts = (
        occurrences.unionByName(downloads, allowMissingColumns=True)
        .filter("id != ''")
        .groupBy("url", col("id").alias("post_key"))
        .agg(
            max_by(content, struct(*ATTEMPT_ORDER, "pos")).alias("last"),
            F.min("fetched_at").alias("first_fetched_at"),
            F.max("fetched_at").alias("fetched_at"),
            count_if(isnull("pos")).alias("n_downloads"),
        )
        .select(
            "url", "post_key", "last.*", "first_fetched_at", "fetched_at", "n_downloads"
        )
        .withColumns(
            {
                "post_id": xxhash64("url", "post_key"),
                "feed_id": xxhash64("url"),
                "author_id": when(isnotnull("author"), xxhash64("author")),
            }
        )
    )
    missing_id_posts = occurrences.filter("id IS NULL OR id = ''").select(
        "fetch_id",
        "url",
        "fetched_at",
        lit(MISSING_ID).alias("reason"),
        "pos",
        "title",
        "selftext",
    )
    return posts, quarantine(feeds).unionByName(
        missing_id_posts, allowMissingColumns=True
    )


def _parse_epoch_timestamp(value: Column) -> Column:
    seconds = when(json_type(value) == "number", value.try_cast("double"))
    return when(
        seconds.between(0, _MAX_EPOCH_SECONDS), timestamp_seconds(floor(seconds))
    )
