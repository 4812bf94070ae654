"""Download log with retention-based pruning."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros

from rollcall.operators.feeds import OK, latest_attempts, parse_feeds, select_responses
from rollcall.sources.tables import SCHEMAS
from rollcall.storage.batches import BatchStore, Table
from rollcall.storage.workspace import materialize, release

DEFAULT_RETENTION = timedelta(days=28)


class DownloadLog:
    """Downloads keyed by ``fetch_id``. Pruning is atomic, so an interruption loses no data.

    Files written by this instance are deleted once pruning has replaced them. Obsolete files from
    earlier runs are only listed by ``unused_folders``; the folder's owner must remove them.
    """

    def __init__(self, spark: SparkSession, folder: str):
        table = Table(f"{SCHEMAS['feed_responses']}, reason string", key="fetch_id")
        self._store = BatchStore(spark, folder, {"log": table})

    def apply(self, responses: DataFrame, batch_id: int | str) -> None:
        """Append downloads whose ``fetch_id`` is not already in the log."""
        if not self._store.has_batch(batch_id):
            existing = self._store.read_unmerged("log", near=responses)
            self._store.add(
                batch_id, log=responses.join(existing, "fetch_id", "left_anti")
            )

    def prune(self, retention: timedelta = DEFAULT_RETENTION) -> None:
        """Keep only downloads matching a retention rule, recording the first match as ``reason``.

        The rules are ``recent`` (within ``retention`` of the newest download), ``latest`` (the URL's
        latest attempt, used by reports) and ``last_usable`` (the URL's latest parsable response).
        """
        log = self.read().drop("reason")
        fetched_micros = unix_micros("fetched_at")
        max_fetched_micros = log.agg(F.max(fetched_micros)).first()[0] or 0
        is_recent = fetched_micros >= max_fetched_micros - retention // timedelta(
            microseconds=1
        )
        valid_feeds = parse_feeds(log).filter(col("status") == OK)
        protected_ids = materialize(
            latest_attempts(log, "url")
            .join(
                latest_attempts(valid_feeds, "url").toDF("url", "usable_id"),
                "url",
                "left",
            )
            .selectExpr(
                "stack(2, fetch_id, 'latest', nullif(usable_id, fetch_id), 'last_usable')"
                " AS (fetch_id, reason)"
            )
            .dropna()
        )
        recent = log.filter(is_recent).withColumn("reason", lit("recent"))
        retained = recent.unionByName(
            select_responses(log.filter(~is_recent), protected_ids)
        )
        self._store.add(
            f"pruning_{self._store.count_batches()}", replace=True, log=retained
        )
        release(protected_ids)
        self._store.delete_own_unused_folders()

    def read(self) -> DataFrame:
        """Return logged downloads. ``reason`` is null for rows added since the last prune."""
        return self._store.read("log")

    def unused_folders(self) -> list[str]:
        """List folders from earlier runs that the log no longer references."""
        return self._store.unused_folders()
