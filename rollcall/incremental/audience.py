"""Daily sketches of the distinct authors mentioning each term."""

from pyspark.sql import DataFrame

from rollcall.operators import estimates
from rollcall.operators.matching import Matcher
from rollcall.operators.posts import filter_nonempty_posts
from rollcall.storage.batches import BatchStore, Table

_SKETCHES = Table(
    "term string, post_date date, authors binary", estimates.merge_author_sketches
)


class DailyAudience:
    """One bounded-size sketch per term and day. Late-arriving posts merge into their day's sketch."""

    def __init__(self, dictionary: DataFrame, folder: str):
        self._matcher = Matcher(dictionary)
        self._store = BatchStore(
            dictionary.sparkSession, folder, {"sketches": _SKETCHES}
        )

    def apply(self, posts: DataFrame, batch_id: int | str) -> None:
        """Update the author sketches with a batch of posts."""
        sketches = estimates.daily_author_sketches(
            filter_nonempty_posts(posts), self._matcher
        )
        self._store.add(batch_id, sketches=sketches)

    def read(self) -> DataFrame:
        """Estimate distinct authors per term over a trailing seven-day window from sketches only."""
        return estimates.weekly_audience(self._store.read("sketches"))
