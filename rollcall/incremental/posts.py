"""Snapshot of the latest version of each post."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct

from rollcall.sources.tables import SCHEMAS
from rollcall.storage.batches import BatchStore, Table


class LatestPosts:
    """A table keyed by ``post_id`` that keeps the version with the latest ``fetched_at``."""

    def __init__(self, spark: SparkSession, folder: str):
        table = Table(
            f"{SCHEMAS['posts']}, first_fetched_at timestamp",
            _get_latest_posts,
            key="post_id",
        )
        self._store = BatchStore(spark, folder, {"posts": table})

    def apply(self, posts: DataFrame, batch_id: int | str) -> None:
        """Upsert a batch of downloaded posts."""
        versions = posts.withColumn("first_fetched_at", col("fetched_at"))
        self._store.add(batch_id, posts=_get_latest_posts(versions))

    def read(self) -> DataFrame:
        """Return the latest version of each post with its first download timestamp."""
        return self._store.read("posts")


def _get_latest_posts(versions: DataFrame) -> DataFrame:
    content = struct(
        "feed_id", "author_id", "title", "selftext", "created_at", "fetched_at"
    )
    merged = versions.groupBy("post_id").agg(
        max_by(content, "fetched_at").alias("latest"),
        F.min("first_fetched_at").alias("first_fetched_at"),
    )
    return merged.select("post_id", "latest.*", "first_fetched_at")
