"""Test the join and ordering operators that distribute hot keys and large groups across tasks."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from rollcall.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    fits_broadcast,
    lookup_join,
)
from rollcall.operators.ordering import rank_all, rank_within, top_k, with_streaks
from tests.support import create_df, collect_sorted_rows


def skewed_df(spark):
    """Create a DataFrame where a third of the keys are "hot" and another third are null."""
    key_expr = "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id % 1000) END AS key"
    return spark.range(30_000, numPartitions=16).selectExpr(key_expr, "id")


def generate_shuffled_groups(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    rows = [
        (
            rng.choice(["hot"] * 5 + ["a", "z"]),
            position,
            int(rng.random() < 0.9 or position < 250),
        )
        for position in range(400)
    ]
    return rng.sample(rows, len(rows))


@pytest.mark.parametrize(
    "how, plain", [("inner",) * 2, ("left",) * 2, ("selective", "inner")]
)
def test_lookup_join_matches_standard_join(any_spark, how, plain):
    rows = [("hot", 1), ("hot", 2), ("1", 3), ("absent", 4), (None, 5)]
    left_df = skewed_df(any_spark)
    right_df = create_df(any_spark, "key string, value int", rows)

    assert collect_sorted_rows(
        lookup_join(left_df, right_df, "key", how)
    ) == collect_sorted_rows(left_df.join(right_df, "key", plain))


def test_hot_key_is_distributed_across_partitions(shuffling_spark):
    lookup_df = create_df(shuffling_spark, "key string", [("hot",)])
    joined_df = lookup_join(skewed_df(shuffling_spark), lookup_df, "key")
    rows_per_partition = Counter(
        collect_sorted_rows(joined_df.select(spark_partition_id()))
    )

    assert rows_per_partition.total() == 10_000
    assert max(rows_per_partition.values()) <= 30_000 / 4


def test_fits_broadcast_uses_measured_size(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_SETTING, "10000")
    small_df = session.range(10)

    assert fits_broadcast(small_df.selectExpr("'x' AS text"))
    assert not fits_broadcast(small_df.selectExpr("repeat('x', 1000) AS text"))
    assert not fits_broadcast(small_df.selectExpr("sequence(1, 1000) AS numbers"))
    assert not fits_broadcast(session.range(1000))


def test_ranks_continue_across_partitions(any_spark):
    rows = generate_shuffled_groups(1)
    df = create_df(any_spark, "key string, place int, flag int", rows)
    key_counts = Counter()
    expected_group_ranks = [
        (*row, key_counts.update([row[0]]) or key_counts[row[0]])
        for row in sorted(rows)
    ]

    ranked_df = rank_all(df, ["key", "place"])
    assert list(map(tuple, ranked_df.collect())) == [
        (rank, *row) for rank, row in enumerate(sorted(rows), 1)
    ]
    assert (
        collect_sorted_rows(rank_within(df, "key", ["place"])) == expected_group_ranks
    )
    assert collect_sorted_rows(top_k(df, ["place"], 2, ["key"])) == [
        (key, rank, position, flag)
        for key, position, flag, rank in expected_group_ranks
        if rank <= 2
    ]


@pytest.mark.parametrize("seed", [1, 2])
def test_streaks_continue_across_partitions(shuffling_spark, seed):
    rows = generate_shuffled_groups(seed)
    df = create_df(shuffling_spark, "key string, place int, failures long", rows)
    streaks, expected = Counter(), []
    for key, position, failures in sorted(rows):
        expected.append((key, position, failures, streaks[key]))
        streaks[key] = streaks[key] + 1 if failures else 0

    assert collect_sorted_rows(with_streaks(df, "key", ["place"])) == expected
