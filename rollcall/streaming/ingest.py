"""Streaming ingestion of feed responses into a posts table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, when

from rollcall.functions.arithmetic import total
from rollcall.incremental.feeds import QUARANTINE
from rollcall.operators import feeds
from rollcall.operators.posts import filter_nonempty_posts, post_length
from rollcall.storage.batches import Table
from rollcall.storage.workspace import cached
from rollcall.streaming.job import StreamingJob


class FeedIngest(StreamingJob):
    """Appends non-empty posts to ``posts`` and failed or malformed responses to ``quarantine``."""

    tables = {
        "posts": Table(
            "fetch_id long, url string, fetched_at timestamp, "
            "pos long, title string, selftext string"
        ),
        "quarantine": QUARANTINE,
    }

    def transform(self, stream_df: DataFrame) -> DataFrame:
        rejected_body = when(col("status") != feeds.OK, col("body"))
        return feeds.parse_feeds(stream_df).withColumn("body", rejected_body)

    def write(self, rows: DataFrame, batch_id: str) -> None:
        with cached(rows) as parsed:
            posts = filter_nonempty_posts(
                feeds.flatten_posts(parsed, "fetch_id", "url", "fetched_at")
            )
            self.store.add(batch_id, posts=posts, quarantine=feeds.quarantine(parsed))

    def read(self) -> DataFrame:
        """Return per-URL counts of stored posts, characters and quarantined responses by reason."""
        snapshot = self.store.read_all()
        lengths_df = snapshot["posts"].select("url", post_length().alias("chars"))
        reasons_df = snapshot["quarantine"].select("url", "reason")
        return (
            lengths_df.unionByName(reasons_df, allowMissingColumns=True)
            .groupBy("url")
            .agg(
                count("chars").alias("posts_stored"),
                total("chars").alias("chars_stored"),
                count_if(col("reason") == feeds.FETCH_FAILED).alias("fetch_failed"),
                count_if(col("reason") == feeds.PARSE_FAILED).alias("parse_failed"),
            )
        )
