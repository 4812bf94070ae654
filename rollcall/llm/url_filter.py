"""Allow or block pages by URL without joining the pages to the rule lists.

A URL's lookup *keys* are its host and parent domains, each concatenated with its path prefixes. A
Bloom filter cascade is built from the rule keys against every key of every URL in the corpus, so
lookups are exact for that corpus. Rules are applied in a scan, so popular hosts cause no skew.
"""

import math
import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    expr,
    flatten,
    greatest,
    left,
    lit,
    pmod,
    regexp_extract,
    size,
    split,
    struct,
    transform,
    when,
)

from rollcall.functions.evaluation import evaluate_once
from rollcall.llm.bloom import MAX_BYTES_PER_KEY, BloomCascade, digest
from rollcall.llm.rows import unwrap, wrap
from rollcall.llm.text import lower_ascii
from rollcall.operators.joins import DEFAULT_BROADCAST_LIMIT
from rollcall.storage.workspace import materialize, release

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_MATCH_SCHEMA = "struct<length int, host_length int, rule string, blocks boolean>"


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host between the first ``://`` and ``/``, ``?`` or ``#``, or ``""``."""
    return lower_ascii(regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 1))


def extract_path(url: Column | str) -> Column:
    """Return the path after the host, up to ``?`` or ``#``, or ``""`` if there is no host."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 2)


def build_host_blocklist(
    pages: DataFrame, keywords: Iterable[str], url_column: str = "url"
) -> DataFrame:
    """Return each distinct ``host`` that contains a keyword delimited by dots or hyphens."""
    has_keyword = col("host").rlike(
        f"(?<![^.-])(?:{'|'.join(map(re.escape, keywords))})(?![^.-])"
    )
    return (
        pages.select(extract_host(url_column).alias("host"))
        .filter(has_keyword)
        .distinct()
    )


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    blocklist: DataFrame | None = None,
    url_column: str = "url",
    max_filter_bytes: int = DEFAULT_BROADCAST_LIMIT,
) -> DataFrame:
    """Add ``host``, ``path``, the matched ``rule`` and the ``verdict`` to every page.

    ``rules`` has columns ``host, path, verdict``, where the verdict is ``allow`` or ``block``. A
    rule matches its host and all subdomains if its path is a prefix of the URL's path. The longest
    rule takes precedence, with ties broken by the longer host and then in favor of ``block``. A
    page with no matching rule is blocked if its ``host`` or a parent domain is in ``blocklist``.
    Lists whose filters would exceed ``max_filter_bytes`` are processed in multiple passes.

    A URL that is null or lacks ``://`` has an empty host and path, and is allowed. List entries
    without a host are ignored, and a null path is treated as empty. Duplicate rows and other
    columns are preserved.
    """
    urls = wrap(pages, host=extract_host(url_column), path=extract_path(url_column))
    with_matches = _with_longest_match(urls, urls, rules, "ruled", max_filter_bytes)
    block_flags = [col("ruled.blocks")]
    if blocklist is not None:
        blocklist_rules = blocklist.selectExpr(
            "host", "'' AS path", "'block' AS verdict"
        )
        with_matches = _with_longest_match(
            with_matches, urls, blocklist_rules, "listed", max_filter_bytes
        )
        block_flags.append(col("listed.blocks"))
    verdict = when(coalesce(*block_flags), "block").otherwise("allow")
    url_parts = {"host": col("host"), "path": col("path")}
    return unwrap(
        with_matches, {**url_parts, "rule": col("ruled.rule"), "verdict": verdict}
    )


def _with_longest_match(
    df: DataFrame,
    urls: DataFrame,
    rules: DataFrame,
    output_column: str,
    max_filter_bytes: int,
) -> DataFrame:
    """Add each row's longest matching rule as ``output_column``.

    ``urls`` has the same hosts and paths as ``df`` but is cheaper to compute.
    """
    rules = materialize(_normalize_rules(rules))
    n_rules, n_allow_rules, label_counts, path_lengths = rules.agg(
        count("*"),
        count_if(~col("blocks")),
        collect_set(size(split("host", r"\."))),
        collect_set(F.length("path")),
    ).first()
    keys = _keys(label_counts, path_lengths)
    digests = transform("keys", lambda key: digest(key["rule"]))
    universe = urls.select(keys.alias("keys")).select(explode(digests).alias("digest"))

    df = df.withColumn(output_column, lit(None).cast(_MATCH_SCHEMA))
    n_passes = math.ceil(
        (n_rules + n_allow_rules) * MAX_BYTES_PER_KEY / max_filter_bytes
    )
    for pass_index in range(n_passes):
        rule_batch = rules.filter(pmod("digest.low", lit(n_passes)) == pass_index)
        rule_filter = BloomCascade.build(rule_batch.select("digest"), universe)
        allow_filter = BloomCascade.build(
            rule_batch.filter("NOT blocks").select("digest"), rule_batch
        )
        probed = df.select("*", evaluate_once(keys).alias("keys")).withColumns(
            {"fits": rule_filter.holds(digests), "allows": allow_filter.holds(digests)}
        )
        matches = expr(
            "transform(keys, (key, i) -> if(fits[i], "
            "(length(key.rule), key.host_length, key.rule, NOT allows[i]), NULL))"
        )
        longest_match = greatest(output_column, array_max(matches).cast(_MATCH_SCHEMA))
        previous_df = df
        df = probed.withColumn(output_column, longest_match).select(*df.columns)
        if pass_index + 1 < n_passes:
            df = materialize(df)
            release(previous_df)
    release(rules)
    return df


def _normalize_rules(rules: DataFrame) -> DataFrame:
    is_block_rule = expr(
        "CASE verdict WHEN 'block' THEN true WHEN 'allow' THEN false "
        "ELSE raise_error('the verdict of a rule must be allow or block') END"
    )
    return (
        rules.filter("host != ''")
        .groupBy(
            lower_ascii("host").alias("host"), coalesce("path", lit("")).alias("path")
        )
        .agg(F.max(is_block_rule).alias("blocks"))
        # URL paths are empty or start with "/", so other rules can never match.
        .filter("path = '' OR startswith(path, '/')")
        .withColumn("digest", digest(concat("host", "path")))
    )


def _keys(label_counts: list[int], path_lengths: list[int]) -> Column:
    """Build a URL's lookup keys, limited to the label counts and path lengths used by the rules."""

    def build_domain_keys(domain: Column) -> Column:
        return transform(
            path_prefixes,
            lambda prefix: struct(
                concat(domain, prefix).alias("rule"),
                F.length(domain).alias("host_length"),
            ),
        )

    counts, lengths = (
        lit(sorted(n)).cast("array<int>") for n in (label_counts, path_lengths)
    )
    path_prefixes = array_distinct(
        transform(lengths, lambda length: left("path", length))
    )
    domains = transform(
        counts, lambda n: call_function("substring_index", "host", lit("."), -n)
    )
    return flatten(transform(array_distinct(domains), build_domain_keys))
