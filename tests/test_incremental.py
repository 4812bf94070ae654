"""Test that incremental results are unaffected by batching, input order, replays and restarts."""

import random

import pytest

from rollcall.incremental.counts import LiveEntityCounts, ReleaseCounts
from rollcall.incremental.feeds import FeedSnapshot
from rollcall.incremental.posts import LatestPosts
from rollcall.operators.matching import Matcher
from rollcall.plans import backfills, backfills_sql, inputs
from rollcall.storage import filesystem
from tests.support import (
    make_timestamp,
    entries,
    post,
    read_records,
    collect_sorted_rows,
    run_sql,
    create_input_df,
)


def apply_batches_with_replay(target, spark, data_dir, source_table):
    """Apply three random batches, then replay the first with its original and a new batch ID."""
    records = read_records(data_dir, source_table)
    random.Random(0).shuffle(records)
    for batch_id, offset in [(0, 0), (1, 1), (2, 2), (0, 0), (3, 0)]:
        target.apply(create_input_df(spark, source_table, records[offset::3]), batch_id)
    return target


def test_latest_posts(spark, odd_dir, tmp_path):
    target = apply_batches_with_replay(
        LatestPosts(spark, str(tmp_path)), spark, odd_dir, "posts"
    )
    assert collect_sorted_rows(target.read()) == collect_sorted_rows(
        run_sql(odd_dir, backfills_sql.POST_UPSERT)
    )


def test_feed_snapshot(spark, odd_dir, tmp_path):
    target = apply_batches_with_replay(
        FeedSnapshot(spark, str(tmp_path)), spark, odd_dir, "feed_responses"
    )
    bodies = {
        row["fetch_id"]: row["body"] for row in read_records(odd_dir, "feed_responses")
    }
    expected = collect_sorted_rows(run_sql(odd_dir, backfills_sql.FEED_SNAPSHOT_MERGE))

    assert collect_sorted_rows(target.read()) == [
        (*row, bodies[row[1]]) for row in expected
    ]
    failed_fetches = collect_sorted_rows(
        target.quarantined().filter("reason = 'fetch_failed'").select("fetch_id")
    )
    assert failed_fetches == [
        (fetch_id,) for fetch_id, body in bodies.items() if body is None
    ]


def test_live_entity_counts(spark, odd_dir, tmp_path):
    target = LiveEntityCounts(inputs.gazetteer(spark, odd_dir), str(tmp_path))
    apply_batches_with_replay(target, spark, odd_dir, "posts")
    assert collect_sorted_rows(target.read()) == collect_sorted_rows(
        run_sql(odd_dir, backfills_sql.INCREMENTAL_ENTITY_COUNTS)
    )


def test_edits_retract_mentions_and_stale_updates_are_ignored(spark, tmp_path):
    target = LiveEntityCounts(
        create_input_df(spark, "gazetteer", entries("Ada", "Bo")), str(tmp_path)
    )
    updates = [
        (1, "Ada Bo", ["Ada", "Bo"]),
        (3, "Bo", ["Bo"]),
        (2, "Ada", ["Bo"]),
        (4, " ", []),
    ]
    for hour, selftext, expected_names in updates:
        target.apply(
            create_input_df(
                spark, "posts", [post(1, selftext, fetched_at=make_timestamp(hour))]
            ),
            hour,
        )
        assert collect_sorted_rows(target.read()) == [
            ("Person", name, 1) for name in expected_names
        ]


def test_interrupted_backfill_resumes_after_last_committed_batch(
    spark, odd_dir, tmp_path, monkeypatch
):
    create_marker = filesystem.create_marker
    # A full run writes four markers: one for the input file list and one for each of three batches.
    remaining_calls = [create_marker] * 2
    monkeypatch.setattr(
        filesystem, "create_marker", lambda *args: remaining_calls.pop()(*args)
    )
    with pytest.raises(IndexError):
        backfills.incremental_entity_counts(spark, odd_dir, str(tmp_path))

    remaining_calls += [create_marker] * 2
    resumed_df = backfills.incremental_entity_counts(spark, odd_dir, str(tmp_path))
    assert collect_sorted_rows(resumed_df) == collect_sorted_rows(
        run_sql(odd_dir, backfills_sql.INCREMENTAL_ENTITY_COUNTS)
    )
    assert remaining_calls == []


def test_counts_match_full_recompute_after_each_dictionary_release(
    spark, odd_dir, tmp_path
):
    target = ReleaseCounts(spark, str(tmp_path))
    posts_df = inputs.load_archive(spark, odd_dir)
    for index, folder in enumerate(["damaged", "next", "absent", "current"]):
        dictionary_df = inputs.dictionary(spark, odd_dir, folder)
        target.apply(dictionary_df, f"release_{index}", posts_df)
        assert collect_sorted_rows(target.read()) == collect_sorted_rows(
            Matcher(dictionary_df).count(posts_df)
        )
