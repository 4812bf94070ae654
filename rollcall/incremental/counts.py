"""Entity counts maintained incrementally across post edits and dictionary releases."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    max_by,
    nullif,
    struct,
    when,
)

from rollcall.functions.arithmetic import coalesce_zero
from rollcall.operators.counts import add_up
from rollcall.operators.joins import lookup_join
from rollcall.operators.matching import ALL_POSTS_TERM, Matcher
from rollcall.operators.posts import DOWNLOAD_KEY, is_kept, post_text
from rollcall.storage.batches import BatchStore, Table


class LiveEntityCounts:
    """Mention counts over the latest version of every post, using a fixed dictionary.

    Each post's terms are stored alongside the counts so that an edit can retract the previous
    version's contribution. Matching runs only on the incoming batch, and reads are limited to
    stored posts with IDs close to those in the batch.
    """

    def __init__(self, dictionary: DataFrame, folder: str):
        self._matcher = Matcher(dictionary, when(is_kept(), post_text()).otherwise(""))
        tables = {
            "versions": Table(
                "post_id long, fetched_at timestamp, terms array<string>",
                _get_latest_post_terms,
                key="post_id",
            ),
            "counts": Table("entity_type string, entity string, n long", add_up),
        }
        self._store = BatchStore(dictionary.sparkSession, folder, tables)

    def apply(self, posts: DataFrame, batch_id: int | str) -> None:
        """Update counts from a batch of new and edited posts, including empty posts."""
        if self._store.has_batch(batch_id):
            return
        term = nullif(col("term"), lit(ALL_POSTS_TERM))
        versions = (
            self._matcher.held_terms(posts, *DOWNLOAD_KEY, every_post=True)
            .groupBy(*DOWNLOAD_KEY)
            .agg(collect_set(term).alias("terms"))
        )
        with self._store.batch(batch_id) as write:
            incoming = write("versions", _get_latest_post_terms(versions))
            write("counts", self._matcher.counts_by_name(self._term_changes(incoming)))

    def read(self) -> DataFrame:
        """Return current counts for entities with at least one mention."""
        return self._store.read("counts")

    def _term_changes(self, incoming: DataFrame) -> DataFrame:
        """Compute each term's post count delta ``n`` from new posts and newer post versions."""
        history = self._store.read_unmerged("versions", near=incoming)
        stored = _get_latest_post_terms(
            lookup_join(history, incoming.select("post_id"), "post_id")
        )
        updates = incoming.join(
            stored.toDF("post_id", "stored_at", "old_terms"), "post_id", "left"
        )
        return (
            updates.filter("stored_at IS NULL OR stored_at < fetched_at")
            .selectExpr("stack(2, terms, 1, old_terms, -1) AS (terms, n)")
            .select(explode("terms").alias("term"), "n")
            .groupBy("term")
            .agg(F.sum("n").alias("n"))
            .filter("n != 0")
        )


class ReleaseCounts:
    """Mention counts over a fixed archive, updated incrementally for each dictionary release.

    Every dictionary name is stored, even with no mentions, so the archive is scanned only for new
    terms. Respelled, reclassified or duplicate names that map to a known term need no rescan.
    """

    def __init__(self, spark: SparkSession, folder: str):
        schema = (
            "term string, entity_type string, entity string, "
            "n_posts long, n_entries long, n_before long, release_no long"
        )
        self._store = BatchStore(
            spark, folder, {"names": Table(schema, _get_latest_release)}
        )

    def apply(self, dictionary: DataFrame, release: str, posts: DataFrame) -> None:
        """Upsert and soft-delete stored names so that counts match a full recomputation."""
        if self._store.has_batch(release):
            return
        join_keys = ["term", "entity_type", "entity"]
        names = Matcher(dictionary).names
        stored = self._store.read("names")
        known_term_counts = stored.groupBy("term").agg(
            F.max("n_posts").alias("n_posts")
        )
        new_entities = names.join(known_term_counts, "term", "left_anti").select(
            "entity"
        )
        new_term_counts = (
            Matcher(new_entities).held_terms(posts).groupBy("term").count()
        )
        target_counts = names.join(
            known_term_counts.union(new_term_counts), "term", "left"
        )
        previous_counts = stored.select(
            *join_keys,
            col("n_posts").alias("posts_before"),
            col("n_entries").alias("entries_before"),
        )
        changes = (
            target_counts.join(previous_counts, join_keys, "full")
            .filter(coalesce_zero("n_entries") != coalesce_zero("entries_before"))
            .select(
                *join_keys,
                coalesce_zero(coalesce("n_posts", "posts_before")).alias("n_posts"),
                coalesce_zero("n_entries").alias("n_entries"),
                coalesce_zero(col("posts_before") * col("entries_before")).alias(
                    "n_before"
                ),
                lit(self._store.count_batches()).cast("long").alias("release_no"),
            )
        )
        self._store.add(release, names=changes)

    def read(self) -> DataFrame:
        """Return the nonzero entity mention counts for the latest release."""
        return self._names().filter("n > 0").select("entity_type", "entity", "n")

    def last_changes(self) -> DataFrame:
        """Return the latest release's count changes as ``added``, ``removed`` or ``recounted``."""
        old_count = col("n_before")
        new_count = col("n")
        change_type = (
            when(old_count == 0, "added")
            .when(new_count == 0, "removed")
            .otherwise("recounted")
        )
        is_latest_release = col("release_no") == self._store.count_batches() - 1
        return (
            self._names()
            .filter(is_latest_release & (old_count != new_count))
            .select(
                "entity_type",
                "entity",
                old_count.alias("n_current"),
                new_count.alias("n_next"),
                change_type.alias("change"),
            )
        )

    def _names(self) -> DataFrame:
        return self._store.read("names").withColumn(
            "n", col("n_posts") * col("n_entries")
        )


def _get_latest_post_terms(versions: DataFrame) -> DataFrame:
    return versions.groupBy("post_id").agg(
        F.max("fetched_at").alias("fetched_at"),
        max_by("terms", "fetched_at").alias("terms"),
    )


def _get_latest_release(names: DataFrame) -> DataFrame:
    """Return each name's latest state, keeping soft-deleted names to avoid a recount if re-added."""
    latest_state = F.max(
        struct("release_no", "n_posts", "n_entries", "n_before")
    ).alias("state")
    key_columns = ["term", "entity_type", "entity"]
    return names.groupBy(*key_columns).agg(latest_state).select(*key_columns, "state.*")
