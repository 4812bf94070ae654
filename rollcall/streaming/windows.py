"""Event-time mention counts over sliding windows and session windows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_if,
    isnotnull,
    lit,
    unix_micros,
    window,
)

from rollcall.functions.dates import MICROS_PER_HOUR
from rollcall.operators.posts import filter_nonempty_posts
from rollcall.sources.tables import SCHEMAS
from rollcall.storage.batches import Table
from rollcall.streaming.job import MatchingJob

WINDOW_HOURS = 24
SLIDE_HOURS = 6
MAX_DELAY_HOURS = 24
SESSION_GAP_HOURS = 6


def add_windows(counts: DataFrame) -> DataFrame:
    """Sum partial counts by window and entity type."""
    return counts.groupBy("window_start", "entity_type").agg(F.sum("n").alias("n"))


def join_spells(spells: DataFrame) -> DataFrame:
    """Merge each term's sessions that overlap or are separated by at most the session gap."""
    term_window = Window.partitionBy("term").orderBy("started_at", "ended_at")
    previous_end = F.max("ended_at").over(
        term_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_micros = unix_micros("started_at") - unix_micros(previous_end)
    return (
        spells.withColumn("opens", gap_micros > SESSION_GAP_HOURS * MICROS_PER_HOUR)
        .withColumn("session", count_if("opens").over(term_window))
        .groupBy("term", "session")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("n").alias("n"),
        )
        .drop("session")
    )


class WindowedTypeCounts(MatchingJob):
    """Counts mentions per entity type in sliding windows and routes late posts to ``set_aside``.

    Lateness is computed per row as the delay from ``created_at`` to ``fetched_at``. A watermark
    would make it depend on arrival order and would drop rows silently.
    """

    tables = {
        "counts": Table(
            "window_start timestamp, entity_type string, n long", add_windows
        ),
        "set_aside": Table(SCHEMAS["posts"]),
    }

    def write(self, rows: DataFrame, batch_id: str) -> None:
        delay_micros = unix_micros("fetched_at") - unix_micros("created_at")
        is_on_time = coalesce(
            delay_micros <= MAX_DELAY_HOURS * MICROS_PER_HOUR, lit(False)
        )
        slide = f"{SLIDE_HOURS} hours"
        window_duration = f"{WINDOW_HOURS} hours"
        slide_counts_df = (
            self.matcher.held_names(
                filter_nonempty_posts(rows.filter(is_on_time)), "created_at"
            )
            .groupBy(
                window("created_at", slide)["start"].alias("slide_start"), "entity_type"
            )
            .agg(F.sum("n_entries").alias("n"))
        )
        window_start = window("slide_start", window_duration, slide)["start"]
        counts_df = add_windows(
            slide_counts_df.withColumn("window_start", window_start)
        )
        self.store.add(batch_id, counts=counts_df, set_aside=rows.filter(~is_on_time))

    def read(self) -> DataFrame:
        """Return the current counts."""
        return self.store.read("counts")


class EntitySessions(MatchingJob):
    """Sessionizes posts by term, grouping consecutive posts that are at most the session gap apart.

    Spark's built-in session windows require a watermark and shuffle all rows for a term to one
    task. Here a late post can merge two sessions at any time, and posts are pre-aggregated into
    tumbling windows the size of the gap, which cannot contain a session boundary.
    """

    tables = {
        "sessions": Table(
            "term string, started_at timestamp, ended_at timestamp, n long", join_spells
        )
    }

    def write(self, rows: DataFrame, batch_id: str) -> None:
        timestamped_df = filter_nonempty_posts(rows).filter(isnotnull("created_at"))
        partial_sessions_df = (
            self.matcher.held_terms(timestamped_df, "created_at")
            .groupBy("term", window("created_at", f"{SESSION_GAP_HOURS} hours"))
            .agg(
                F.min("created_at").alias("started_at"),
                F.max("created_at").alias("ended_at"),
                count("*").alias("n"),
            )
        )
        self.store.add(batch_id, sessions=join_spells(partial_sessions_df))

    def read(self) -> DataFrame:
        """Return all sessions, including those still open."""
        return self.store.read("sessions")
