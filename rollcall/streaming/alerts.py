"""Alerts for feed outages and recoveries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, max_by, when

from rollcall.operators.ordering import with_streaks
from rollcall.storage.batches import Table
from rollcall.streaming.job import StreamingJob

FAILURES_FOR_ALERT = 3


def download_attempts(responses: DataFrame) -> DataFrame:
    """Select alerting columns from batch or streaming responses. Any non-null body is a success."""
    failures = isnull("body").cast("long").alias("failures")
    return responses.select("fetch_id", "url", "fetched_at", failures)


def _open_streaks(streaks: DataFrame) -> DataFrame:
    latest_df = streaks.groupBy("url").agg(
        F.max("batch_no").alias("batch_no"),
        max_by("failures", "batch_no").alias("failures"),
    )
    return latest_df.filter("failures > 0")


class FeedAlerts(StreamingJob):
    """Emits ``down`` on a URL's third consecutive failure and ``up`` on its next success.

    Expects ``download_attempts`` with batches arriving in ``fetch_id`` order. Each URL's current
    failure streak is stored alongside the alerts rather than in per-key streaming state, which
    would force a single task to sort all attempts for a high-volume URL.
    """

    tables = {
        "alerts": Table(
            "fetch_id long, url string, fetched_at timestamp, alert string, failures long"
        ),
        "streaks": Table("url string, batch_no long, failures long", _open_streaks),
    }

    def write(self, rows: DataFrame, batch_id: str) -> None:
        # A stored streak becomes one row with a null fetch_id, so it sorts before the batch's rows.
        prior_streaks_df = self.store.read("streaks").drop("batch_no")
        history_df = rows.unionByName(prior_streaks_df, allowMissingColumns=True)
        attempts_df = with_streaks(history_df, "url", ["fetch_id"]).filter(
            isnotnull("fetch_id")
        )

        failed = col("failures") > 0
        n_prior = col("streak_before")
        alert = when(failed & (n_prior == FAILURES_FOR_ALERT - 1), "down").when(
            ~failed & (n_prior >= FAILURES_FOR_ALERT), "up"
        )
        alerts_df = attempts_df.filter(alert.isNotNull()).select(
            "fetch_id",
            "url",
            "fetched_at",
            alert.alias("alert"),
            (n_prior + col("failures")).alias("failures"),
        )
        streaks_df = (
            attempts_df.filter(failed | (n_prior > 0))
            .groupBy("url")
            .agg(
                lit(self.store.count_batches()).cast("long").alias("batch_no"),
                max_by(when(failed, n_prior + 1).otherwise(0), "fetch_id").alias(
                    "failures"
                ),
            )
        )
        self.store.add(batch_id, alerts=alerts_df, streaks=streaks_df)

    def read(self) -> DataFrame:
        """Return all alerts; ``failures`` is the length of the streak that triggered each one."""
        return self.store.read("alerts")
