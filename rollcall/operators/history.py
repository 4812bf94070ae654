"""Point-in-time reports as of the end of each past day.

Each response is parsed and matched once, however long it remains the latest for its URL. Its
metrics are added on its first day and subtracted on the day it is superseded, so cumulative sums
yield every daily report.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, isnotnull, isnull, lead, lit

from rollcall.functions.arithmetic import floor_mean, total
from rollcall.functions.dates import utc_date
from rollcall.operators import counts, runs
from rollcall.operators.feeds import (
    FETCH_FAILED,
    flatten_posts,
    latest_attempts,
    parse_feeds,
    select_responses,
    with_post_counts,
)
from rollcall.operators.matching import Matcher
from rollcall.operators.posts import filter_nonempty_posts
from rollcall.storage.workspace import materialize

_DATE = "report_date"


def daily_reports(
    entries: DataFrame, responses: DataFrame, dictionary: DataFrame, k: int
) -> DataFrame:
    """Return the report lines as of each ``report_date`` that has a download."""
    dated = responses.withColumn("since", utc_date("fetched_at"))
    dates = sorted(row.since for row in dated.select("since").distinct().collect())
    url_counts = materialize(runs.count_subscriptions_by_url(entries))
    until = lead("since").over(Window.partitionBy("url").orderBy("since"))
    intervals = (
        latest_attempts(dated, "url", "since")
        .join(url_counts, "url")
        .withColumn("until", until)
    )
    bodies = select_responses(
        responses.select("fetch_id", "body"), materialize(intervals.drop("url"))
    )
    feeds = materialize(with_post_counts(parse_feeds(bodies)).drop("body"))

    metrics = {name: col(name) for name in ("n_posts", "n_kept", "kept_chars")}
    metrics["n_downloaded"] = (col("status") != FETCH_FAILED).cast("long")
    weighted = feeds.withColumns(
        {name: n * col("subscriptions") for name, n in metrics.items()}
    )
    [(n_subscriptions,)] = url_counts.agg(total("subscriptions")).collect()
    stats = materialize(
        _sum_intervals_by_date(weighted, dates, [], list(metrics))
        .filter("n_kept > 0")
        .select(
            _DATE,
            col("n_downloaded").alias("feeds_success"),
            (n_subscriptions - col("n_downloaded")).alias("feeds_failed"),
            col("n_posts").alias("posts_success"),
            lit(0).cast("long").alias("posts_failed"),
            (col("n_posts") - col("n_kept")).alias("posts_filtered"),
            floor_mean(col("kept_chars"), col("n_kept")).alias("avg_chars"),
        )
    )

    posts = filter_nonempty_posts(
        flatten_posts(feeds, "since", "until", "subscriptions")
    )
    matched = Matcher(dictionary).count(posts, "since", "until", weight="subscriptions")
    mentions = materialize(
        _sum_intervals_by_date(matched, dates, ["entity_type", "entity"], ["n"])
    )
    all_dates = mentions.unionByName(stats.select(_DATE), allowMissingColumns=True)
    top = counts.top_entities(mentions, k, _DATE)
    types = counts.type_summary(all_dates, _DATE)
    return runs.report_lines(stats, top, types, _DATE)


def _sum_intervals_by_date(
    intervals: DataFrame, dates: list, by: Sequence[str], metrics: list[str]
) -> DataFrame:
    """For each date, sum ``metrics`` over the rows whose ``[since, until)`` interval covers it."""
    boundaries = expr("stack(2, since, 1, until, -1) AS (day, sign)")
    deltas = (
        intervals.select(*by, *metrics, boundaries)
        .filter(isnotnull("day"))
        .groupBy(*by, "day")
        .agg(*(F.sum(col(name) * col("sign")).alias(name) for name in metrics))
    )
    # Window partitions stay small: each has at most one row per day.
    window = Window.partitionBy(*by or [isnull("day")]).orderBy("day")
    running_totals = deltas.withColumns(
        {name: F.sum(name).over(window) for name in metrics}
        | {"end": lead("day").over(window)}
    )
    covered_dates = F.filter(
        lit(dates).cast("array<date>"),
        lambda date: (date >= col("day")) & ((date < col("end")) | isnull("end")),
    )
    positive_totals = running_totals.filter(
        " OR ".join(f"{name} > 0" for name in metrics)
    )
    return positive_totals.select(explode(covered_dates).alias(_DATE), *by, *metrics)
