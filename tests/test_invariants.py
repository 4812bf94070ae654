"""Test entity count invariants that hold for any posts and any dictionary."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, upper

from rollcall.operators import counts, curation, usage
from rollcall.plans import inputs
from rollcall.sources.tables import read_table
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def archive(spark, odd_dir):
    return inputs.load_archive_and_matcher(spark, odd_dir)


def test_counts_ignore_case_token_order_repetition_and_partitioning(archive):
    posts_df, matcher = archive
    transformed_df = posts_df.repartition(7).select(
        upper("selftext").alias("title"),
        concat_ws("\n", "title", "title").alias("selftext"),
    )
    assert collect_sorted_rows(matcher.count(transformed_df)) == collect_sorted_rows(
        matcher.count(posts_df)
    )


def test_partial_counts_sum_to_full_counts(archive):
    posts_df, matcher = archive
    in_first_split = col("post_id") < 130
    partial_counts_df = matcher.count(posts_df.filter(in_first_split)).union(
        matcher.count(posts_df.filter(~in_first_split))
    )
    assert collect_sorted_rows(counts.add_up(partial_counts_df)) == collect_sorted_rows(
        matcher.count(posts_df)
    )


def test_top_k_is_prefix_of_full_ranking(archive):
    posts_df, matcher = archive
    counts_df = matcher.count(posts_df)
    ranking = collect_sorted_rows(counts.rank_entities(counts_df))
    for k in (1, 25, len(ranking) + 1):
        assert collect_sorted_rows(counts.top_entities(counts_df, k)) == ranking[:k]


def test_mention_totals_match_across_aggregations(archive):
    posts_df, matcher = archive
    total = matcher.mentions(posts_df).count()

    assert (
        dict(collect_sorted_rows(counts.type_counts(matcher.count(posts_df))))["total"]
        == total
    )
    assert collect_sorted_rows(
        usage.tag_posts(posts_df, matcher).select(F.sum("n_mentions"))
    ) == [(total,)]
    assert collect_sorted_rows(
        usage.roll_up_types(posts_df, matcher).select(F.sum("n_own"))
    ) == [(total,)]


def test_every_entry_is_either_mentioned_or_unused(spark, odd_dir, archive):
    posts_df, matcher = archive
    gazetteer_df = inputs.gazetteer(spark, odd_dir)
    mentioned_df = matcher.mentions(posts_df).select("entry_id").distinct()
    unused_df = curation.find_unused_entries(
        read_table(spark, odd_dir, "posts"), gazetteer_df
    )

    assert collect_sorted_rows(
        mentioned_df.union(unused_df.select("entry_id"))
    ) == collect_sorted_rows(gazetteer_df.select("entry_id"))
