"""Test that streaming jobs neither lose nor duplicate records across failures and restarts."""

import pytest
from pyspark.errors import StreamingQueryException

from rollcall.operators.matching import Matcher
from rollcall.plans import inputs, streams, streams_sql
from rollcall.sources.tables import stream_table
from rollcall.storage import filesystem
from rollcall.streaming.alerts import FeedAlerts, download_attempts
from rollcall.streaming.counts import CrossReleaseCounts, LiveTopEntities, RunningCounts
from rollcall.streaming.ingest import FeedIngest
from rollcall.streaming.notices import FirstMentions
from rollcall.streaming.windows import EntitySessions, WindowedTypeCounts
from tests.support import (
    make_timestamp,
    entries,
    post,
    read_records,
    collect_sorted_rows,
    run_sql,
    create_input_df,
    write_tables,
)


class FileStreamSource:
    """A streaming input table that appends one file per call to `deliver`."""

    def __init__(self, spark, folder, name):
        self.spark = spark
        self.folder = folder
        self.name = name

    def deliver(self, *records):
        data_dir = write_tables(self.folder, **{self.name: list(records)})
        return stream_table(self.spark, data_dir, self.name)


@pytest.fixture
def survives(spark, odd_dir, tmp_path, monkeypatch):
    """Return a helper that asserts a job recovers from crashes and matches the reference SQL.

    The input is split into three micro-batches. The job crashes just after
    committing the first and just before committing the second.
    """
    create_marker = filesystem.create_marker

    def crash_before_commit(*args):
        raise InterruptedError

    def crash_after_commit(*args):
        create_marker(*args)
        raise InterruptedError

    def assert_recovers(job, name, expected_sql, transform=lambda stream_df: stream_df):
        records = read_records(odd_dir, name)
        source = FileStreamSource(spark, tmp_path / "inbox", name)
        batch_size = len(records) // 3
        for start, crash in [
            (0, crash_after_commit),
            (batch_size, crash_before_commit),
        ]:
            stream_df = transform(source.deliver(*records[start : start + batch_size]))
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                patch.setattr(filesystem, "create_marker", crash)
                job.catch_up(stream_df)
            job.catch_up(stream_df)
        job.catch_up(transform(source.deliver(*records[2 * batch_size :])))

        assert job.store.batch_ids() == ["0", "1", "2"]
        assert (
            collect_sorted_rows(job.read())
            == collect_sorted_rows(run_sql(odd_dir, expected_sql))
            != []
        )

    return assert_recovers


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def inbox(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "inbox", "posts")


def make_matcher(spark, *entity_names):
    return Matcher(create_input_df(spark, "gazetteer", entries(*entity_names)))


@pytest.mark.parametrize(
    "job_type, sql",
    [
        pytest.param(RunningCounts, streams_sql.STREAM_ENTITY_COUNTS, id="counts"),
        pytest.param(FirstMentions, streams_sql.STREAM_FIRST_MENTIONS, id="notices"),
        pytest.param(
            WindowedTypeCounts, streams_sql.STREAM_WINDOWED_TYPE_COUNTS, id="windows"
        ),
        pytest.param(EntitySessions, streams_sql.STREAM_ENTITY_SESSIONS, id="sessions"),
    ],
)
def test_post_streams_recover_from_crashes(
    spark, odd_dir, folder, survives, job_type, sql
):
    survives(job_type(Matcher(inputs.gazetteer(spark, odd_dir)), folder), "posts", sql)


def test_feed_ingest_recovers_from_crashes(spark, folder, survives):
    survives(
        FeedIngest(spark, folder), "feed_responses", streams_sql.STREAM_FEED_INGEST
    )


def test_top_entities_recover_from_crashes(spark, odd_dir, folder, survives):
    job = LiveTopEntities(Matcher(inputs.dictionary(spark, odd_dir)), folder)
    survives(job, "feed_responses", streams_sql.STREAM_TOP_ENTITIES)


def test_feed_alerts_recover_from_crashes(spark, folder, survives):
    job = FeedAlerts(spark, folder)
    survives(job, "feed_responses", streams_sql.STREAM_FEED_ALERTS, download_attempts)


def test_counts_use_dictionary_active_at_processing_time(spark, folder, inbox):
    for post_id, entity_names in enumerate([("Ada", "Bo"), (), ("Bo", "Cy")]):
        job = CrossReleaseCounts(make_matcher(spark, *entity_names), folder)
        job.catch_up(inbox.deliver(post(post_id, "Ada Bo Cy")))

    assert collect_sorted_rows(job.read()) == [
        ("Person", "Ada", 1),
        ("Person", "Bo", 2),
        ("Person", "Cy", 1),
    ]


def test_late_post_merges_two_sessions(spark, folder, inbox):
    job = EntitySessions(make_matcher(spark, "Ada"), folder)
    job.catch_up(
        inbox.deliver(
            *(
                post(1, "Ada", created_at=make_timestamp(hour))
                for hour in (0, 12, 18.001)
            )
        )
    )
    assert len(collect_sorted_rows(job.read())) == 3

    job.catch_up(inbox.deliver(post(2, "Ada", created_at=make_timestamp(6))))
    assert collect_sorted_rows(job.read()) == [
        ("ada", make_timestamp(0), make_timestamp(12), 3),
        ("ada", make_timestamp(18.001), make_timestamp(18.001), 1),
    ]


def test_posts_exceeding_allowed_lateness_are_quarantined(spark, folder, inbox):
    posts = [
        post(1, "Ada", fetched_at=make_timestamp(24)),
        post(2, "Ada", fetched_at=make_timestamp(24.001)),
    ]
    job = WindowedTypeCounts(make_matcher(spark, "Ada"), folder)
    job.catch_up(inbox.deliver(*posts, post(3, "Ada", created_at=None)))

    assert collect_sorted_rows(job.read()) == [
        (make_timestamp(hour), "Person", 1) for hour in (-18, -12, -6, 0)
    ]
    assert collect_sorted_rows(job.store.read("set_aside").select("post_id")) == [
        (2,),
        (3,),
    ]


def test_backlog_is_processed_in_size_limited_batches(spark, folder, inbox):
    for text in ("Ada", "Ada Bo", "Bo"):
        inbox.deliver(post(1, text))
    job = FirstMentions(make_matcher(spark, "Ada", "Bo"), folder)
    job.catch_up(stream_table(spark, str(inbox.folder), "posts", bytes_per_batch=1))

    assert len(job.store.batch_ids()) == 3
    assert collect_sorted_rows(job.read()) == [(1, "ada"), (1, "bo")]


def test_restarted_job_reads_only_new_files(spark, folder, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", posts=[post(1, "Ada")], gazetteer=entries("Ada")
    )
    streams.stream_entity_counts(spark, data_dir, folder)
    write_tables(
        tmp_path / "data", posts=[post(2, "Ada", fetched_at=make_timestamp(1))]
    )

    resumed_df = streams.stream_entity_counts(spark, data_dir, folder)
    assert collect_sorted_rows(resumed_df) == [("Person", "Ada", 2, make_timestamp(1))]


def test_running_job_processes_new_files(spark, folder, inbox):
    job = FirstMentions(make_matcher(spark, "Ada", "Bo"), folder)
    query = job.start(inbox.deliver(post(1, "Ada")), interval="100 milliseconds")
    try:
        query.processAllAvailable()
        inbox.deliver(post(1, "Ada Bo", fetched_at=make_timestamp(1)))
        query.processAllAvailable()
    finally:
        query.stop()

    assert collect_sorted_rows(job.read()) == [(1, "ada"), (1, "bo")]


def test_state_store_contains_only_matched_terms_with_large_dictionary(
    shuffling_spark, folder, tmp_path
):
    tables = {
        "posts": [post(1, "Ada met Cy"), post(2, "so did Bo")],
        "gazetteer": entries("Ada", "Bo"),
    }
    streams.stream_entity_counts(
        shuffling_spark, write_tables(tmp_path / "data", **tables), folder
    )
    state_df = shuffling_spark.read.format("statestore").load(f"{folder}/_progress")

    assert collect_sorted_rows(state_df.select("key.term")) == [("ada",), ("bo",)]
