"""Check that the main jobs use physical plans that scale to large inputs."""

import pytest

from rollcall.operators import feeds, graphs, runs
from rollcall.operators.joins import lookup_join
from rollcall.operators.subscriptions import parse_manifests
from rollcall.plans import archive, ingestion, reports
from rollcall.sources.tables import read_table


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def test_top_entities_avoids_python_udfs_and_global_sort(spark, odd_dir, plan_of):
    plan = plan_of(reports.top_entities(spark, odd_dir))

    assert "TakeOrderedAndProject" in plan and "BroadcastHashJoin" in plan
    assert not any(
        node in plan for node in ("Python", "rangepartitioning", "Window", "NestedLoop")
    )


@pytest.mark.parametrize(
    "job", [ingestion.ingest_counters, ingestion.valid_subscriptions]
)
def test_json_is_parsed_once(spark, odd_dir, plan_of, job):
    assert plan_of(job(spark, odd_dir)).count("from_json(") == 1


def test_entity_counts_prunes_columns_and_tokenizes_once(any_spark, odd_dir, plan_of):
    plan = plan_of(archive.entity_counts(any_spark, odd_dir))

    assert "ReadSchema: struct<title:string,selftext:string>" in plan
    assert plan.count("split(") == 1


def test_tokens_are_aggregated_before_joining_large_dictionary(
    shuffling_spark, odd_dir, plan_of
):
    plan = plan_of(archive.entity_counts(shuffling_spark, odd_dir))

    assert "Broadcast" not in plan
    assert plan.index("Join") < plan.index("partial_sum") < plan.index("split(")


def test_per_group_top_k_limit_is_applied_before_shuffle(spark, odd_dir, plan_of):
    assert "row_number(), 10, Partial" in plan_of(
        archive.feed_top_entities(spark, odd_dir)
    )


def test_latest_response_lookup_prunes_body_and_avoids_sort(spark, odd_dir, plan_of):
    responses_df = read_table(spark, odd_dir, "feed_responses")
    assert "body" not in plan_of(feeds.latest_attempts(responses_df, "url"))
    assert "Sort" not in plan_of(reports.processing_stats(spark, odd_dir))


def test_subscribed_feeds_are_parsed_in_multiple_tasks(any_spark, sample_dir):
    subscription_counts_df = runs.count_subscriptions_by_url(
        parse_manifests(read_table(any_spark, sample_dir, "manifests"))
    )
    downloads_df = runs.with_latest_response(
        subscription_counts_df, read_table(any_spark, sample_dir, "feed_responses")
    )
    parsed_df = runs.subscribed_feeds(downloads_df).selectExpr(
        "status", "spark_partition_id() AS task"
    )

    assert len({task for status, task in parsed_df.collect() if status == feeds.OK}) > 1


def test_lookup_join_spreads_skewed_key_across_partitions(shuffling_spark):
    skewed_df = shuffling_spark.range(20_000, numPartitions=1).selectExpr(
        "id", "0L AS key"
    )
    joined_df = lookup_join(skewed_df, shuffling_spark.range(3).toDF("key"), "key")
    partition_sizes = (
        joined_df.selectExpr("id", "spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )

    assert (
        len(partition_sizes) > 1 and sum(size for _, size in partition_sizes) == 20_000
    )


def test_broadcastable_vertex_state_is_not_broadcast_every_iteration(spark, plan_of):
    edges_df = spark.range(20_000).selectExpr("id AS a", "id + 1 AS b", "1L AS weight")
    with graphs.open_graph(edges_df) as graph:
        messages_df = graph.send(graph.vertices)

        assert "BroadcastHashJoin [id#" not in plan_of(messages_df)
        assert messages_df.count() == 2 * 20_000 + graph.size
