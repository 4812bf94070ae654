"""End-to-end pipeline that publishes a report from subscription files and a dictionary folder."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, try_validate_utf8

from rollcall.concurrency import run_concurrently
from rollcall.operators import counts, runs
from rollcall.operators.dictionary import load_folder
from rollcall.operators.issues import dictionary_issues, run_issues
from rollcall.operators.joins import lookup_join
from rollcall.operators.ordering import validate_top_k
from rollcall.operators.subscriptions import parse_manifests
from rollcall.sources.download import DownloadOptions, download_snapshot
from rollcall.sources.files import read_dictionary_folder, read_manifests
from rollcall.storage.batches import BatchStore, Table
from rollcall.storage.workspace import checkpoint, materialize

# Takes distinct URLs and a per-run snapshot directory, and adds ``body`` and ``error`` columns.
FeedSource = Callable[[DataFrame, str], DataFrame]

_TABLES = {
    "processing": Table(
        "feeds_success long, feeds_failed long, posts_success long, posts_failed long, "
        "posts_filtered long, avg_chars long"
    ),
    "top_entities": Table("rank long, entity_type string, entity string, n long"),
    "types": Table("type_order long, entity_type string, n long"),
    "issues": Table(
        "stage string, code string, subject string, name string, url string, error string"
    ),
}


@dataclass(frozen=True)
class Report:
    """Output tables of a completed run. If there are no valid posts, only ``issues`` has rows."""

    processing: DataFrame
    top_entities: DataFrame
    types: DataFrame
    issues: DataFrame

    def lines(self) -> DataFrame:
        """Return the three sections as one DataFrame of ``section, line_no, label, value``."""
        return runs.report_lines(self.processing, self.top_entities, self.types)


def run_report(
    spark: SparkSession,
    subscription_files: str | Sequence[str],
    dictionary_dir: str,
    out_dir: str,
    k: int = counts.DEFAULT_TOP_K,
    options: DownloadOptions = DownloadOptions(),
) -> Report:
    """Download the subscribed feeds, count dictionary entity mentions and publish the report."""
    validate_top_k(k)

    def download_feeds(urls: DataFrame, snapshot_dir: str) -> DataFrame:
        body = try_validate_utf8(col("body").cast("string"))
        snapshot = download_snapshot(urls, "url", snapshot_dir, options).withColumn(
            "body", body
        )
        return lookup_join(snapshot, urls, "url")

    manifests = read_manifests(spark, subscription_files)
    folder = dictionary_dir.removesuffix("/")
    dictionary_files = checkpoint(read_dictionary_folder(spark, folder))
    return publish_report(
        manifests, dictionary_files, folder, download_feeds, out_dir, k
    )


def publish_report(
    manifests: DataFrame,
    dictionary_files: DataFrame,
    folder: str,
    source: FeedSource,
    out_dir: str,
    k: int = counts.DEFAULT_TOP_K,
) -> Report:
    """Build and publish a report from manifests, dictionary files and the given feed source.

    Invalid inputs are recorded in ``issues`` and never fail the run. The four tables atomically
    replace the previous report in ``out_dir``. An interrupted run leaves that report in place, and
    the next run reuses its completed downloads.
    """
    validate_top_k(k)
    spark = manifests.sparkSession
    store = BatchStore(spark, out_dir, _TABLES)
    run_id = store.count_batches()

    entries = materialize(parse_manifests(manifests))
    downloads = source(
        runs.count_subscriptions_by_url(entries), f"{out_dir}/snapshots/{run_id}"
    )
    feeds = materialize(runs.subscribed_feeds(downloads))

    def write_sections() -> None:
        sections = runs.report_sections(feeds, load_folder(dictionary_files, folder), k)
        run_concurrently(
            spark, *(partial(write, *item) for item in sections._asdict().items())
        )

    def write_issues() -> None:
        issues = run_issues(runs.entry_outcomes(entries, feeds))
        dictionary_file_issues = dictionary_issues(dictionary_files, [folder])
        write(
            "issues",
            issues.unionByName(dictionary_file_issues, allowMissingColumns=True),
        )

    with store.batch(run_id, replace=True) as write:
        run_concurrently(spark, write_sections, write_issues)
    return read_report(spark, out_dir)


def read_report(spark: SparkSession, out_dir: str) -> Report:
    """Read the latest complete report in ``out_dir``. Its tables are empty if none exists yet."""
    return Report(**BatchStore(spark, out_dir, _TABLES).read_all())
