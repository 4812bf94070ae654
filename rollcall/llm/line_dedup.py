"""Remove boilerplate lines repeated across a site's pages, such as menus, footers and notices.

Line frequency is computed per site, so one site's boilerplate is kept when another site quotes it.
Only 64-bit line hashes are counted and shuffled. A site's boilerplate line count is bounded by its
mean lines per page divided by ``max_ratio``, so the hashes fit in one row per site regardless of
page count.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_remove,
    array_size,
    col,
    collect_list,
    count,
    explode,
    get,
    lit,
    log2,
    sequence,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from rollcall.functions.evaluation import evaluate_once
from rollcall.llm.rows import join_key, unwrap, wrap
from rollcall.llm.text import strip
from rollcall.operators.joins import lookup_join
from rollcall.storage.workspace import materialize


def drop_boilerplate_lines(
    pages: DataFrame,
    site: Column | str,
    max_ratio: float = 0.01,
    min_pages: int = 3,
    text_column: str = "text",
) -> DataFrame:
    """Remove lines that appear on more than ``max_ratio`` of their site's pages.

    ``site`` is the page's host, such as ``url_filter.extract_host("url")``. A line must also appear
    on at least ``min_pages`` pages, so that small sites don't lose all their content. Lines are
    split on ``\\n`` and compared with surrounding whitespace stripped.

    Returns all rows and columns, with the text cleaned, plus ``n_lines`` and ``n_dropped_lines``.
    Blank lines are kept, null text stays null, and boilerplate-only pages become empty. Every row
    counts as a page, including duplicate and empty ones. Null sites are grouped as one site.
    """
    if not 0 <= max_ratio <= 1:
        raise ValueError(f"max_ratio must lie between 0 and 1, not {max_ratio}")
    keyed_pages = wrap(pages, site=join_key(site))
    lines = split(col("row")[text_column], "\n")
    page_lines = keyed_pages.select("site", lines.alias("lines"))
    boilerplate = materialize(
        _find_boilerplate_by_site(page_lines, max_ratio, min_pages)
    )
    content_lines = F.filter(
        lines,
        lambda line: ~_sorted_array_contains(col("boilerplate"), xxhash64(strip(line))),
    )
    cleaned_pages = lookup_join(keyed_pages, boilerplate, "site", "left").select(
        "row",
        array_size(lines).alias("n_lines"),
        evaluate_once(content_lines).alias("kept"),
    )
    n_dropped = col("n_lines") - array_size("kept")
    return unwrap(
        cleaned_pages,
        {
            text_column: array_join("kept", "\n"),
            "n_lines": zeroifnull("n_lines").cast("long"),
            "n_dropped_lines": zeroifnull(n_dropped).cast("long"),
        },
    )


def _find_boilerplate_by_site(
    page_lines: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    """Return each site's boilerplate line hashes as a sorted ``boilerplate`` array."""
    page_counts = materialize(
        page_lines.groupBy("site").agg(count("*").alias("n_pages"))
    )
    line_hashes = transform(
        array_remove(transform("lines", strip), ""), lambda x: xxhash64(x)
    )
    frequent_lines = materialize(
        page_lines.select("site", explode(array_distinct(line_hashes)).alias("line"))
        .groupBy("site", "line")
        .agg(count("*").alias("n_holding"))
        .filter(col("n_holding") >= min_pages)
    )
    return (
        lookup_join(frequent_lines, page_counts, "site")
        .filter(col("n_holding") / col("n_pages") > max_ratio)
        .groupBy("site")
        .agg(sort_array(collect_list("line")).alias("boilerplate"))
    )


def _sorted_array_contains(sorted_array: Column, value: Column) -> Column:
    """Binary search for ``value``; ``array_contains`` would be quadratic on long duplicate pages."""

    def advance(index: Column, exponent: Column) -> Column:
        next_index = index + F.pow(2, exponent).cast("int")
        return when(get(sorted_array, next_index) <= value, next_index).otherwise(index)

    exponents = sequence(log2(array_size(sorted_array)).cast("int"), lit(0))
    return get(sorted_array, aggregate(exponents, lit(0), advance)).eqNullSafe(value)
