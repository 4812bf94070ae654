"""Issues that make a run skip an input or abort, as rows of ``stage, code, subject``.

The subject is a manifest, ``<manifest>#<position>`` for one of its entries, a dictionary folder, or
``<folder>/<file name>``. Entry-level issues also include ``DETAILS`` to help users find the entry.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    concat_ws,
    explode,
    explode_outer,
    isnotnull,
    lit,
    regexp_extract,
    when,
)

from rollcall.operators.dictionary import FILE_TYPES, check_folders
from rollcall.operators.feeds import FETCH_FAILED, OK, PARSE_FAILED
from rollcall.operators.runs import (
    NO_VALID_POSTS,
    NO_VALID_SUBSCRIPTIONS,
    manifest_stats,
)
from rollcall.operators.subscriptions import MANIFEST_INVALID_JSON, MANIFEST_NOT_FOUND

SUBSCRIPTION_MALFORMED = "subscription_malformed"
DICTIONARY_DIR_MISSING = "dictionary_dir_missing"
DICTIONARY_FILE_MISSING = "dictionary_file_missing"

DETAILS = ("name", "url", "error")


def unusable_manifests(entries: DataFrame) -> DataFrame:
    """Return issues for missing or invalid manifests, given their parsed entries."""
    return _build_issues(
        entries.filter(isnotnull("problem")), col("problem"), col("manifest_id")
    )


def run_issues(outcomes: DataFrame) -> DataFrame:
    """Return the issues in ``runs.entry_outcomes``, treating each manifest as a separate run."""
    status = col("status")
    outcome = col("outcome")
    failed_entries = outcomes.filter(isnotnull("pos") & ~status.eqNullSafe(OK))
    entry_issues = _build_issues(
        failed_entries,
        when(col("is_valid"), status).otherwise(SUBSCRIPTION_MALFORMED),
        concat_ws("#", "manifest_id", "pos"),
        *DETAILS,
    )
    # A missing or invalid manifest also has no valid subscriptions, so report both codes.
    codes = when(
        outcome.isin(MANIFEST_NOT_FOUND, MANIFEST_INVALID_JSON),
        array(outcome, lit(NO_VALID_SUBSCRIPTIONS)),
    ).otherwise(array(outcome))
    failed_runs = manifest_stats(outcomes).filter(outcome != OK)
    manifest_issues = _build_issues(failed_runs, explode(codes), col("manifest_id"))
    return entry_issues.unionByName(manifest_issues, allowMissingColumns=True)


def failed_subscriptions(issues: DataFrame) -> DataFrame:
    """Return ``manifest, pos, code`` and details for each failed feed in ``run_issues``."""
    manifest, pos = (
        regexp_extract("subject", r"(?s)(.*)#(\d+)", group) for group in (1, 2)
    )
    return issues.filter(col("code").isin(FETCH_FAILED, PARSE_FAILED)).select(
        manifest.alias("manifest"), pos.cast("long").alias("pos"), "code", *DETAILS
    )


def dictionary_issues(
    files: DataFrame, folders: Sequence[str] | None = None
) -> DataFrame:
    """Report missing folders and missing or unreadable files. Checks all folders by default."""
    exists = col("exists")
    missing_files = when(exists, array_except(lit(list(FILE_TYPES)), "loaded"))
    checks = check_folders(files, folders).withColumn(
        "file_name", explode_outer(missing_files)
    )
    return _build_issues(
        checks.filter(~exists | isnotnull("file_name")),
        when(exists, DICTIONARY_FILE_MISSING).otherwise(DICTIONARY_DIR_MISSING),
        concat_ws("/", "folder", "file_name"),
    )


def _build_issues(
    df: DataFrame, code: Column, subject: Column, *detail_cols: str
) -> DataFrame:
    stage = (
        when(col("code").isin(FETCH_FAILED, PARSE_FAILED, NO_VALID_POSTS), "feed")
        .when(
            col("code").isin(DICTIONARY_DIR_MISSING, DICTIONARY_FILE_MISSING),
            "dictionary",
        )
        .otherwise("manifest")
    )
    issues = df.select(
        code.alias("code"), subject.cast("string").alias("subject"), *detail_cols
    )
    return issues.select(stage.alias("stage"), "*")
