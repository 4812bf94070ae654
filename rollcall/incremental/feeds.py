"""Snapshot of the latest valid response body for each feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rollcall.operators.feeds import (
    OK,
    count_posts,
    latest_responses,
    parse_feeds,
    quarantine,
)
from rollcall.storage.batches import BatchStore, Table
from rollcall.storage.workspace import cached

QUARANTINE = Table(
    "fetch_id long, url string, fetched_at timestamp, reason string, body string",
    merge=lambda downloads: downloads.dropDuplicates(["fetch_id"]),
)

_RESPONSES = Table(
    "url string, fetch_id long, fetched_at timestamp, n_posts long, body string",
    merge=latest_responses,
    key="url",
)


class FeedSnapshot:
    """A table keyed by ``url``. Failed, unparsable or stale downloads never overwrite a row."""

    def __init__(self, spark: SparkSession, folder: str):
        self._store = BatchStore(
            spark, folder, {"bodies": _RESPONSES, "quarantine": QUARANTINE}
        )

    def apply(self, responses: DataFrame, batch_id: int | str) -> None:
        """Upsert the valid downloads in a batch and quarantine the rest."""
        parsed = (
            parse_feeds(responses).withColumn("n_posts", count_posts()).drop("posts")
        )
        with cached(parsed) as feeds:
            valid_feeds = feeds.filter(col("status") == OK).select(
                "url", "fetch_id", "fetched_at", "n_posts", "body"
            )
            self._store.add(
                batch_id,
                bodies=latest_responses(valid_feeds),
                quarantine=quarantine(feeds),
            )

    def read(self) -> DataFrame:
        """Return the latest valid body for each URL, with its download metadata and post count."""
        return self._store.read("bodies")

    def quarantined(self) -> DataFrame:
        """Return quarantined downloads with their rejection reasons."""
        return self._store.read("quarantine")
