"""Check that every job that persists output can be interrupted and rerun in the same directory."""

import inspect
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pytest

from rollcall.plans import archive, backfills, ingestion, reports
from rollcall.plans.catalog import all_jobs
from rollcall.sources.replay import pending_batches
from rollcall.storage import filesystem
from rollcall.storage.published import published_table
from tests.support import (
    make_timestamp,
    entries,
    make_feed_body,
    post,
    make_response,
    collect_sorted_rows,
    write_tables,
)

PERSISTING_JOBS = {
    name: job
    for name, job in all_jobs().items()
    if "out_dir" in inspect.signature(job).parameters
}

INCREMENTAL_JOBS = (
    "post_upsert",
    "feed_snapshot_merge",
    "incremental_entity_counts",
    "approx_rolling_audience",
    "download_log_retention",
    "stream_dictionary_switch",
)


def make_input_batch(record_id: int, hours: float) -> dict[str, list[dict]]:
    return {
        "posts": [
            post(
                record_id, "Ada", author_id=record_id, fetched_at=make_timestamp(hours)
            )
        ],
        "feed_responses": [
            make_response(
                record_id, make_feed_body(("a", "b")), f"url{record_id}", hours
            )
        ],
    }


def run_concurrently(check, job_names) -> None:
    """Run ``check`` for each job in a thread pool, since one small job leaves most cores idle."""
    with ThreadPoolExecutor(6) as pool:
        list(pool.map(check, job_names))


def test_resumed_and_repeated_runs_match_fresh_run(
    spark, odd_dir, tmp_path, monkeypatch
):
    create_marker = filesystem.create_marker
    interrupted_jobs = set()

    def fail_once_per_job(session, path):
        name = path.removeprefix(f"{tmp_path}/").partition("/")[0]
        if (
            name in PERSISTING_JOBS.keys() - interrupted_jobs
            and "/_inputs/" not in path
        ):
            interrupted_jobs.add(name)
            raise InterruptedError("stopped on purpose")
        create_marker(session, path)

    def check_job(name: str) -> None:
        job = PERSISTING_JOBS[name]
        out_dir = f"{tmp_path}/{name}"
        with pytest.raises(Exception, match="stopped on purpose"):
            job(spark, odd_dir, out_dir=out_dir)
        resumed, repeated = (
            collect_sorted_rows(job(spark, odd_dir, out_dir=out_dir)) for _ in range(2)
        )
        assert resumed == repeated == collect_sorted_rows(job(spark, odd_dir)), name

    monkeypatch.setattr(filesystem, "create_marker", fail_once_per_job)
    run_concurrently(check_job, PERSISTING_JOBS)


def test_rerun_ingests_late_arriving_and_new_rows(spark, tmp_path):
    dictionary_tables = {
        "gazetteer": entries("Ada"),
        "dictionary_files": [
            {"folder": folder, "file_name": "people.txt", "content": "Ada"}
            for folder in ("current", "next")
        ],
    }

    def check_job(name: str) -> None:
        job = PERSISTING_JOBS[name]
        data_dir = tmp_path / name / "data"
        out_dir = f"{tmp_path}/{name}/out"
        write_tables(data_dir, **dictionary_tables, **make_input_batch(1, 0))
        before = collect_sorted_rows(
            job(
                spark,
                write_tables(data_dir, **make_input_batch(2, 200)),
                out_dir=out_dir,
            )
        )
        for record_id, hours in [(3, 100), (4, 300)]:
            after = collect_sorted_rows(
                job(
                    spark,
                    write_tables(data_dir, **make_input_batch(record_id, hours)),
                    out_dir=out_dir,
                )
            )
            assert (
                before != after == collect_sorted_rows(job(spark, str(data_dir)))
            ), name
            before = after

    run_concurrently(check_job, INCREMENTAL_JOBS)


def test_pending_batches_skips_processed_files(spark, tmp_path):
    rows_by_batch = {}
    for record_id in range(3):
        data_dir = write_tables(
            tmp_path / "my data", **make_input_batch(record_id, 10 - record_id)
        )
        for batch_df, batch_id in pending_batches(
            spark, data_dir, "posts", str(tmp_path), count=1
        ):
            rows_by_batch[batch_id] = collect_sorted_rows(batch_df.select("post_id"))

    assert list(rows_by_batch.values()) == [[(0,)], [(1,)], [(2,)]]


def test_retention_purges_expired_responses_from_all_files(spark, tmp_path):
    bodies = [
        make_feed_body(("old", "a")),
        make_feed_body(("usable", "b")),
        "broken",
        None,
    ]
    responses = [make_response(n, body, hours=n) for n, body in enumerate(bodies)]
    responses += [
        make_response(4, "just recent", "v", 76),
        make_response(5, "newest", "v", 100),
    ]
    data_dir = write_tables(tmp_path / "data", feed_responses=responses)
    out_dir = f"{tmp_path}/log"
    retained_df = backfills.download_log_retention(
        spark, data_dir, timedelta(days=1), out_dir
    )

    expected = [(1, "last_usable"), (3, "latest"), (4, "recent"), (5, "recent")]
    assert collect_sorted_rows(retained_df.select("fetch_id", "reason")) == expected
    assert (
        collect_sorted_rows(
            spark.read.parquet(f"{out_dir}/log/*").select("fetch_id", "reason")
        )
        == expected
    )


def test_post_jobs_can_read_archive_built_from_downloads(spark, tmp_path):
    def make_child(id_json: str, selftext: str) -> str:
        return (
            f'{{"data": {{"id": {id_json}, "title": "t", "selftext": "{selftext}"}}}}'
        )

    def make_body(*children: str) -> str:
        return f'{{"data": {{"children": [{", ".join(children)}]}}}}'

    responses = [
        make_response(
            1,
            make_body(
                make_child('"x"', "Bo"), make_child('"x"', "Bo"), make_child("7", "Bo")
            ),
        ),
        make_response(2, make_body(make_child('"x"', "Ada")), hours=1),
        make_response(3, None),
    ]
    data_dir = write_tables(tmp_path / "data", feed_responses=responses)
    archive_df = ingestion.archive_from_downloads(spark, data_dir, f"{tmp_path}/out")
    quarantined_df = published_table(spark, f"{tmp_path}/out", "set_aside")

    assert collect_sorted_rows(archive_df) == [
        ("u", "x", None, "t", "Ada", None, make_timestamp(0), make_timestamp(1), 2)
    ]
    assert collect_sorted_rows(quarantined_df["fetch_id", "pos", "reason"]) == [
        (1, 2, "missing_id"),
        (3, None, "fetch_failed"),
    ]
    assert collect_sorted_rows(
        archive.post_tokens(spark, f"{tmp_path}/out").select("token")
    ) == [("ada",), ("t",)]


MISSING_PEOPLE_FILE_ISSUE = (
    "dictionary",
    "dictionary_file_missing",
    "current/people.txt",
)


@pytest.mark.parametrize(
    "job, name, expected",
    [
        (
            ingestion.feed_status,
            "quarantine",
            [
                (2, "u", make_timestamp(0), "parse_failed", "prose"),
                (3, "u", make_timestamp(0), "fetch_failed", None),
            ],
        ),
        (
            ingestion.subscription_scan,
            "issues",
            [
                ("manifest", "manifest_invalid_json", "2"),
                ("manifest", "manifest_not_found", "1"),
            ],
        ),
        (ingestion.dictionary_union, "issues", [MISSING_PEOPLE_FILE_ISSUE]),
        (
            reports.damaged_dictionary_runs,
            "issues",
            [
                ("dictionary", "dictionary_dir_missing", "absent"),
                ("dictionary", "dictionary_dir_missing", "damaged"),
                MISSING_PEOPLE_FILE_ISSUE,
            ],
        ),
    ],
)
def test_jobs_persist_quarantined_rows_and_issues(spark, tmp_path, job, name, expected):
    files = ("universities.txt", "languages.txt", "organizations.txt", "places.txt")
    data_dir = write_tables(
        tmp_path / "data",
        manifests=[
            {"manifest_id": n, "content": text}
            for n, text in enumerate(["[]", None, "{"])
        ],
        feed_responses=[
            make_response(1, make_feed_body()),
            make_response(2, "prose"),
            make_response(3, None),
        ],
        dictionary_files=[
            {"folder": "current", "file_name": file, "content": ""} for file in files
        ],
    )
    job(spark, data_dir, out_dir=str(tmp_path))

    assert collect_sorted_rows(published_table(spark, str(tmp_path), name)) == expected
