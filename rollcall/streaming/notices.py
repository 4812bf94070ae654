"""Mention notifications, deduplicated by post and term."""

from pyspark.sql import DataFrame

from rollcall.operators.posts import filter_nonempty_posts
from rollcall.storage.batches import Table
from rollcall.storage.workspace import cached
from rollcall.streaming.job import MatchingJob


class FirstMentions(MatchingJob):
    """Appends one notification per ``(post_id, term)`` pair, even if the post is redelivered.

    The ``notices`` table is the deduplication state: each batch appends only pairs that have not
    been committed. It is clustered by ``post_id``, so a batch reads only the relevant key ranges.
    """

    tables = {"notices": Table("post_id long, term string", key="post_id")}

    def write(self, rows: DataFrame, batch_id: str) -> None:
        with cached(
            self.matcher.held_terms(filter_nonempty_posts(rows), "post_id").distinct()
        ) as pairs:
            existing = self.store.read_unmerged("notices", near=pairs)
            self.store.add(
                batch_id, notices=pairs.join(existing, ["post_id", "term"], "left_anti")
            )

    def read(self) -> DataFrame:
        """Return all committed notifications."""
        return self.store.read("notices")
