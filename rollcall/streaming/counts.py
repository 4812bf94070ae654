"""Running entity counts. Late data is always counted, so no watermark is used."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from rollcall.operators import counts
from rollcall.operators.feeds import flatten_posts, parse_feeds
from rollcall.operators.matching import Matcher
from rollcall.operators.ordering import validate_top_k
from rollcall.operators.posts import filter_nonempty_posts
from rollcall.storage.batches import Table
from rollcall.storage.workspace import checkpoint
from rollcall.streaming.job import MatchingJob


def _merge_max_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("entity_type", "entity").agg(
        F.max("n").alias("n"), F.max("last_fetched_at").alias("last_fetched_at")
    )


class RunningCounts(MatchingJob):
    """Tracks each entity's mention count and latest fetch time over a stream of posts.

    The state store holds one counter per dictionary term; only changed counters are upserted.
    """

    output_mode = "update"
    tables = {
        "counts": Table(
            "entity_type string, entity string, n long, last_fetched_at timestamp",
            _merge_max_counts,
        )
    }

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return (
            self.matcher.held_terms(filter_nonempty_posts(stream_df), "fetched_at")
            .groupBy("term")
            .agg(count("*").alias("n"), F.max("fetched_at").alias("last_fetched_at"))
        )

    def write(self, rows: DataFrame, batch_id: str) -> None:
        # Checkpoint first: with an empty dictionary, Spark could skip the join and state update.
        self.store.add(batch_id, counts=self.matcher.counts_by_name(checkpoint(rows)))

    def read(self) -> DataFrame:
        """Return the current counts."""
        return self.store.read("counts")


class LiveTopEntities(MatchingJob):
    """Publishes the top ``k`` entities by total mentions after each batch of feed responses."""

    tables = {
        "counts": Table("entity_type string, entity string, n long"),
        "top": Table("rank long, entity_type string, entity string, n long"),
    }

    def __init__(self, matcher: Matcher, folder: str, k: int = counts.DEFAULT_TOP_K):
        validate_top_k(k)
        super().__init__(matcher, folder)
        self._k = k

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return filter_nonempty_posts(flatten_posts(parse_feeds(stream_df)))

    def write(self, rows: DataFrame, batch_id: str) -> None:
        totals_df = counts.add_up(
            self.store.read("counts").union(self.matcher.count(rows))
        )
        with self.store.batch(batch_id, replace=True) as write:
            write("top", counts.top_entities(write("counts", totals_df), self._k))

    def read(self) -> DataFrame:
        """Return the latest published ranking."""
        return self.store.read("top")


class CrossReleaseCounts(MatchingJob):
    """Counts mentions over a stream of posts, supporting restarts with a different dictionary.

    Each post is matched against the dictionary in use when it arrived. Counts are stored only in
    the output table, so no streaming state depends on a dictionary release.
    """

    tables = {
        "counts": Table("entity_type string, entity string, n long", counts.add_up)
    }

    def write(self, rows: DataFrame, batch_id: str) -> None:
        self.store.add(batch_id, counts=self.matcher.count(filter_nonempty_posts(rows)))

    def read(self) -> DataFrame:
        """Return the current counts, including entities no longer in the dictionary."""
        return self.store.read("counts")
