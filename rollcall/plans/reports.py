"""The report pipeline and its stages, run on tables. Feeds are read from the download log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rollcall.operators import counts, runs
from rollcall.operators.counts import DEFAULT_TOP_K
from rollcall.operators.history import daily_reports
from rollcall.operators.issues import (
    DETAILS,
    dictionary_issues,
    failed_subscriptions,
    run_issues,
)
from rollcall.operators.subscriptions import parse_manifests
from rollcall.plans.inputs import CHECKED_FOLDERS, CURRENT_FOLDER, dictionary
from rollcall.report import publish_report
from rollcall.sources.tables import read_table
from rollcall.storage.published import write_table
from rollcall.storage.workspace import materialize, new_folder


def entity_report(
    spark: SparkSession,
    data_dir: str,
    k: int = DEFAULT_TOP_K,
    folder: str = CURRENT_FOLDER,
    out_dir: str | None = None,
) -> DataFrame:
    """Run the pipeline, publish the report's three sections and issues, and return its lines."""
    report = publish_report(
        read_table(spark, data_dir, "manifests"),
        read_table(spark, data_dir, "dictionary_files"),
        folder,
        lambda urls, snapshot_dir: _load_latest_responses(spark, data_dir, urls),
        out_dir or new_folder(spark, "report"),
        k,
    )
    return report.lines()


def report_lines(
    spark: SparkSession,
    data_dir: str,
    k: int = DEFAULT_TOP_K,
    folder: str = CURRENT_FOLDER,
) -> DataFrame:
    """Preview the lines of the report without publishing anything."""
    feeds = materialize(_load_subscribed_feeds(spark, data_dir))
    return runs.report_lines(
        *runs.report_sections(feeds, dictionary(spark, data_dir, folder), k)
    )


def processing_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize a run: feeds downloaded and failed, posts parsed and filtered, mean post length."""
    return runs.processing_stats(_load_subscribed_feeds(spark, data_dir))


def top_entities(
    spark: SparkSession,
    data_dir: str,
    k: int = DEFAULT_TOP_K,
    folder: str = CURRENT_FOLDER,
) -> DataFrame:
    """Return the top ``k`` entities by post count across the subscribed feeds."""
    return counts.top_entities(_entity_counts(spark, data_dir, folder), k)


def type_summary(
    spark: SparkSession, data_dir: str, folder: str = CURRENT_FOLDER
) -> DataFrame:
    """Count mentions in the subscribed feeds, overall and for each of the six entity types."""
    return counts.type_summary(_entity_counts(spark, data_dir, folder))


def ingest_issues(
    spark: SparkSession,
    data_dir: str,
    folders: Sequence[str] = CHECKED_FOLDERS,
    out_dir: str | None = None,
) -> DataFrame:
    """Write an issue, with stage and reason, for each input that a run would skip or fail on."""
    files = read_table(spark, data_dir, "dictionary_files")
    issues = _run_issues(spark, data_dir).drop(*DETAILS)
    return write_table(
        issues.union(dictionary_issues(files, folders)), "issues", out_dir
    )


def feed_warnings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a run's issues, and return each failed subscription with its error."""
    failed = failed_subscriptions(
        write_table(_run_issues(spark, data_dir), "issues", out_dir)
    )
    return failed.selectExpr(
        "bigint(manifest) AS manifest_id", "pos", "name", "url", "code", "error"
    )


def damaged_dictionary_runs(
    spark: SparkSession,
    data_dir: str,
    folders: Sequence[str] = CHECKED_FOLDERS,
    out_dir: str | None = None,
) -> DataFrame:
    """Write issues for missing dictionary folders and files, and compare run results by folder."""
    files = read_table(spark, data_dir, "dictionary_files")
    write_table(dictionary_issues(files, folders), "issues", out_dir)
    return runs.compare_folders(_load_subscribed_feeds(spark, data_dir), files, folders)


def manifest_run_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Process each subscription file as a separate run, and write its outcome and statistics."""
    outcomes = runs.entry_outcomes(*_load_entries_and_feeds(spark, data_dir))
    return write_table(runs.manifest_stats(outcomes), "run_stats", out_dir)


def manifest_top_entities(
    spark: SparkSession,
    data_dir: str,
    k: int = DEFAULT_TOP_K,
    folder: str = CURRENT_FOLDER,
) -> DataFrame:
    """Return the top ``k`` entities for each subscription file's feeds."""
    entries, feeds = _load_entries_and_feeds(spark, data_dir)
    return runs.manifest_top_entities(
        entries, feeds, dictionary(spark, data_dir, folder), k
    )


def report_backfill(
    spark: SparkSession,
    data_dir: str,
    k: int = DEFAULT_TOP_K,
    folder: str = CURRENT_FOLDER,
    out_dir: str | None = None,
) -> DataFrame:
    """Backfill the report as of the end of each day in the download log."""
    entries = parse_manifests(read_table(spark, data_dir, "manifests"))
    responses = read_table(spark, data_dir, "feed_responses")
    lines = daily_reports(entries, responses, dictionary(spark, data_dir, folder), k)
    return write_table(
        lines.orderBy("report_date", "section", "line_no"), "reports", out_dir
    )


def _load_latest_responses(
    spark: SparkSession, data_dir: str, demand: DataFrame
) -> DataFrame:
    return runs.with_latest_response(
        demand, read_table(spark, data_dir, "feed_responses")
    )


def _load_subscribed_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    entries = parse_manifests(read_table(spark, data_dir, "manifests"))
    return runs.subscribed_feeds(
        _load_latest_responses(
            spark, data_dir, runs.count_subscriptions_by_url(entries)
        )
    )


def _load_entries_and_feeds(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    entries = materialize(parse_manifests(read_table(spark, data_dir, "manifests")))
    return entries, runs.subscribed_feeds(
        _load_latest_responses(
            spark, data_dir, runs.count_subscriptions_by_url(entries)
        )
    )


def _run_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_issues(runs.entry_outcomes(*_load_entries_and_feeds(spark, data_dir)))


def _entity_counts(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    return runs.entity_counts(
        _load_subscribed_feeds(spark, data_dir), dictionary(spark, data_dir, folder)
    )
