"""Test approximate aggregations against exact results computed in plain Python."""

import math
from collections import Counter, defaultdict

import pytest

from rollcall.incremental.audience import DailyAudience
from rollcall.operators import estimates
from rollcall.operators.matching import Matcher
from rollcall.plans import estimates as jobs
from tests.support import (
    make_timestamp,
    entries,
    is_kept,
    post,
    read_records,
    collect_sorted_rows,
    create_input_df,
    get_token_set,
)


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_valid_posts(data_dir) -> list[dict]:
    return [row for row in read_records(data_dir, "posts") if is_kept(row)]


def group_posts_by_token(data_dir) -> dict[str, list[dict]]:
    terms = {entry["entity"].lower() for entry in read_records(data_dir, "gazetteer")}
    posts_by_term = defaultdict(list)
    for row in read_valid_posts(data_dir):
        for term in get_token_set(row) & terms:
            posts_by_term[term].append(row)
    return dict(posts_by_term)


def near(expected: int):
    return pytest.approx(expected, rel=0.03, abs=1)


def test_sampled_entity_counts(spark, data_dir):
    exact_counts = {
        term: len(posts) for term, posts in group_posts_by_token(data_dir).items()
    }
    sampled_counts = dict(
        collect_sorted_rows(jobs.sampled_entity_counts(spark, data_dir))
    )
    tolerances = {term: 10 + 12 * math.sqrt(n) for term, n in exact_counts.items()}
    within_tolerance = [
        abs(n - exact_counts[term]) <= tolerances[term]
        for term, n in sampled_counts.items()
    ]

    assert {term for term, n in exact_counts.items() if n >= 250} <= set(sampled_counts)
    assert sum(within_tolerance) >= 0.95 * len(within_tolerance)


def test_approx_entity_reach(spark, data_dir):
    keys = ("post_id", "author_id", "feed_id")
    assert collect_sorted_rows(jobs.approx_entity_reach(spark, data_dir)) == [
        (term, *(near(len({row[key] for row in posts} - {None})) for key in keys))
        for term, posts in sorted(group_posts_by_token(data_dir).items())
    ]


def test_term_reach_at_high_cardinality(spark):
    posts_df = spark.range(300_000).selectExpr(
        "id AS post_id",
        "bigint(NULL) AS author_id",
        "id % 50000 AS feed_id",
        "'Ada' AS text",
    )
    reach_df = estimates.term_reach(
        posts_df, Matcher(create_input_df(spark, "gazetteer", entries("Ada")), "text")
    )
    assert collect_sorted_rows(reach_df) == [("ada", near(300_000), 0, near(50_000))]


def test_approx_rolling_audience(spark, data_dir):
    expected = []
    for term, posts in sorted(group_posts_by_token(data_dir).items()):
        eligible_posts = [
            row for row in posts if row["created_at"] and row["author_id"] is not None
        ]
        daily_authors = {
            (row["created_at"].date(), row["author_id"]) for row in eligible_posts
        }
        for window_end in sorted({day for day, _ in daily_authors}):
            authors = {
                author
                for day, author in daily_authors
                if 0 <= (window_end - day).days <= 6
            }
            expected.append((term, window_end, near(len(authors))))

    assert (
        collect_sorted_rows(jobs.approx_rolling_audience(spark, data_dir)) == expected
    )


def test_late_posts_merge_into_sketch_for_creation_date(spark, tmp_path):
    audience = DailyAudience(
        create_input_df(spark, "gazetteer", entries("Ada")), str(tmp_path)
    )
    for batch_id, daily_authors in enumerate(
        [[(0, 1), (6, 1), (7, 2)], [(0, 3), (0, 1)]]
    ):
        posts = [
            post(1, "Ada", created_at=make_timestamp(24 * day), author_id=author)
            for day, author in daily_authors
        ]
        audience.apply(create_input_df(spark, "posts", posts), batch_id)

    assert collect_sorted_rows(audience.read()) == [
        ("ada", make_timestamp(24 * day).date(), 2) for day in (0, 6, 7)
    ]


def test_approx_frequent_tokens(spark, data_dir):
    posts = read_valid_posts(data_dir)
    posts_by_term = group_posts_by_token(data_dir)
    exact_counts = Counter(token for row in posts for token in get_token_set(row))
    assert collect_sorted_rows(jobs.approx_frequent_tokens(spark, data_dir)) == sorted(
        (token, n, token in posts_by_term)
        for token, n in exact_counts.items()
        if 100 * n >= len(posts)
    )


def test_frequent_tokens_are_counted_without_sampling(spark, capsys):
    posts_df = spark.range(400_000).selectExpr(
        "if(id % 100 = 0, 'Ada', string(id)) AS title",
        "if(id % 130 = 0, 'rare', '') AS selftext",
    )
    dictionary_df = create_input_df(spark, "gazetteer", entries("Ada"))
    frequent_tokens_df = estimates.frequent_tokens(posts_df, dictionary_df)
    frequent_tokens_df.explain()

    assert "Sample" not in capsys.readouterr().out
    assert collect_sorted_rows(frequent_tokens_df) == [("ada", 4000, True)]


def test_approx_post_length_quantiles(spark, data_dir):
    lengths_by_feed = defaultdict(list)
    for row in read_valid_posts(data_dir):
        encoded = (row["title"] + row["selftext"]).encode("utf-16-be")
        lengths_by_feed[row["feed_id"]].append(len(encoded) // 2)
    result = collect_sorted_rows(jobs.approx_post_length_quantiles(spark, data_dir))

    assert [row[:2] for row in result] == sorted(
        (feed, len(lengths)) for feed, lengths in lengths_by_feed.items()
    )
    for feed_id, n_posts, *values in result:
        for quantile, value in zip((0.5, 0.9, 0.99), values):
            assert value in lengths_by_feed[feed_id]
            assert (
                sum(length < value for length in lengths_by_feed[feed_id]) / n_posts
                <= quantile + 0.005
            )
            assert (
                sum(length <= value for length in lengths_by_feed[feed_id]) / n_posts
                >= quantile - 0.005
            )
