"""Subscription files (*manifests*): JSON arrays of ``{"name": ..., "url": ...}``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    forall,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    struct,
    when,
)

from rollcall.functions.evaluation import evaluate_once
from rollcall.functions.strict_json import json_string, mark_strings, parse_marked

MANIFEST_SCHEMA = "array<struct<name string, url string>>"

MANIFEST_NOT_FOUND = "manifest_not_found"
MANIFEST_INVALID_JSON = "manifest_invalid_json"


def parse_manifests(manifests: DataFrame) -> DataFrame:
    """Parse each manifest into one row per entry, or one row with null ``pos`` if it has none.

    Returns ``manifest_id, problem, pos, name, url, is_valid``. ``problem`` holds file-level errors:
    the file is missing, or is not a strict JSON array of objects. An entry is valid if its name
    and URL are both strings, including empty strings.
    """
    parsed = manifests.select(
        "manifest_id",
        isnull("content").alias("is_missing"),
        evaluate_once(parse_marked(mark_strings("content"), MANIFEST_SCHEMA)).alias(
            "entries"
        ),
    )
    is_well_formed = coalesce(forall("entries", isnotnull), lit(False))
    error_code = when(col("is_missing"), MANIFEST_NOT_FOUND).when(
        ~is_well_formed, MANIFEST_INVALID_JSON
    )
    entries = parsed.select(
        "manifest_id",
        error_code.alias("problem"),
        when(is_well_formed, col("entries")).alias("entries"),
    ).select(
        "manifest_id", "problem", posexplode_outer("entries").alias("pos", "entry")
    )
    return entries.select(
        "manifest_id",
        "problem",
        col("pos").cast("long"),
        json_string(col("entry.name")).alias("name"),
        json_string(col("entry.url")).alias("url"),
    ).withColumn("is_valid", isnotnull("name") & isnotnull("url"))


def listed_subscriptions(entries: DataFrame) -> DataFrame:
    """Return the entries of well-formed manifests as ``manifest_id, pos, name, url, is_valid``."""
    return entries.filter(isnotnull("pos")).drop("problem")


def valid_subscriptions(entries: DataFrame) -> DataFrame:
    """Return valid entries, including duplicates, as ``manifest_id, pos, name, url``."""
    return entries.filter("is_valid").drop("problem", "is_valid")


def subscription_catalog(subscriptions: DataFrame, responses: DataFrame) -> DataFrame:
    """Return one row per subscribed URL with its most common name, counts and last download."""
    # Grouping sets count each URL's subscriptions by name and by manifest in a single pass.
    grouped_counts = subscriptions.groupingSets(
        [["url", "name"], ["url", "manifest_id"]], "url", "name", "manifest_id"
    ).agg(count("*").alias("n"))
    is_name_group = isnotnull("name")
    url_stats = grouped_counts.groupBy("url").agg(
        F.min(when(is_name_group, struct(-col("n"), "name")))["name"].alias("name"),
        F.sum(when(is_name_group, col("n"))).alias("subscriptions"),
        count_if(~is_name_group).alias("manifests"),
    )
    latest_downloads = (
        responses.filter(isnotnull("body"))
        .groupBy("url")
        .agg(F.max("fetched_at").alias("last_downloaded_at"))
    )
    return url_stats.join(latest_downloads, "url", "left")
