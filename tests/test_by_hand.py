"""Test jobs on small inputs against manually calculated results."""

import json
from datetime import date

import pytest

from rollcall.plans import archive, curation, ingestion, reports, trends
from tests.support import (
    make_timestamp,
    entries,
    make_feed_body,
    post,
    make_response,
    collect_sorted_rows,
    write_tables,
)


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job, **tables) -> list[tuple]:
        tables.setdefault("gazetteer", entries("Ada", "Bo"))
        return collect_sorted_rows(job(spark, write_tables(tmp_path, **tables)))

    return run_job


def manifest(manifest_id: int, *feeds: tuple[str, str]) -> dict:
    content = json.dumps([{"name": name, "url": url} for name, url in feeds])
    return {"manifest_id": manifest_id, "path": "p", "content": content}


def test_entity_bursts(run):
    monday_posts = [post(1, "Ada")] + [post(2, "Bo")] * 19
    tuesday_posts = [
        post(3, text, created_at=make_timestamp(24)) for text in ["Ada", "Bo"] * 5
    ]

    # Ada's share of posts rises from (1 + 1) / 20, with add-one smoothing, to 5 / 10.
    assert run(trends.entity_bursts, posts=monday_posts + tuesday_posts) == [
        ("ada", date(2025, 3, 25), 5, 1, 5.0)
    ]


def test_weekly_rank_moves(run):
    mentions = [(0, "Ada"), (167, "Ada Bo"), (168, "Bo"), (504, "Bo")]
    rank_changes = run(
        trends.weekly_rank_moves,
        posts=[
            post(1, text, created_at=make_timestamp(hours)) for hours, text in mentions
        ],
    )

    assert rank_changes == [
        (date(2025, 3, 24), 1, "Person", "Ada", 2, 0, None),
        (date(2025, 3, 24), 2, "Person", "Bo", 1, 0, None),
        (date(2025, 3, 31), 1, "Person", "Bo", 1, 1, 2),
        (date(2025, 4, 14), 1, "Person", "Bo", 1, 0, None),
    ]


def test_entity_spread(run):
    mentions = [(5, 0), (3, 0), (1, 167.9), (2, 168), (3, 200)]
    posts = [
        post(1, "Ada", feed_id=feed_id, created_at=make_timestamp(hours))
        for feed_id, hours in mentions
    ]
    posts.append(post(2, "Ada Bo", feed_id=9, created_at=None))

    assert run(trends.entity_spread, posts=posts) == [
        ("ada", make_timestamp(0), make_timestamp(200), 3, 4, 3)
    ]


def test_feed_new_posts(run):
    a, b, c = (("title", text) for text in "abc")
    bodies = [
        make_feed_body(a, a),
        make_feed_body(a, b),
        "broken",
        make_feed_body(c),
        make_feed_body(a),
    ]
    responses = [
        make_response(index, body, hours=index) for index, body in enumerate(bodies)
    ]

    assert run(ingestion.feed_new_posts, feed_responses=responses) == [
        (0, "u", 1, 1, False),
        (1, "u", 2, 1, False),
        (3, "u", 1, 1, True),
        (4, "u", 1, 0, False),
    ]


def test_entity_contexts(run):
    posts = [
        post(1, "Ada first"),
        post(1, "1 2 3 4 5 6 ADA 7 8 9 10 11 12 Ada", fetched_at=make_timestamp(2)),
        *(
            post(post_id, "Ada", title="Dear", fetched_at=make_timestamp(1))
            for post_id in (2, 3, 4)
        ),
    ]
    assert run(archive.entity_contexts, posts=posts) == [
        ("ada", 1, 1, "2 3 4 5 6 ADA 7 8 9 10 11"),
        ("ada", 2, 4, "Dear Ada"),
        ("ada", 3, 3, "Dear Ada"),
    ]


def test_feed_distinctive_entities(run):
    texts_by_feed = {1: ["Ada Bo"] * 3 + ["Bo"], 2: ["Bo"] * 3 + ["Ada Bo"]}
    posts = [
        post(1, text, feed_id=feed_id)
        for feed_id, texts in texts_by_feed.items()
        for text in texts
    ]

    assert run(archive.feed_distinctive_entities, posts=posts) == [
        (1, 1, "ada", 3, 1.5),
        (1, 2, "bo", 4, 1.0),
        (2, 1, "bo", 4, 1.0),
    ]


def test_subscription_catalog_and_feed_warnings(run):
    manifests = [
        manifest(1, ("z", "u"), ("z", "u"), ("b", "v")),
        manifest(2, ("a", "u"), ("a", "v")),
    ]
    responses = [
        make_response(1, "any", hours=1),
        {**make_response(2, None, hours=2), "error": "timeout"},
    ]

    assert run(
        ingestion.subscription_catalog, manifests=manifests, feed_responses=responses
    ) == [
        ("u", "z", 3, 2, make_timestamp(1)),
        ("v", "a", 2, 2, None),
    ]
    assert run(reports.feed_warnings)[-2:] == [
        (2, 0, "a", "u", "fetch_failed", "timeout"),
        (2, 1, "a", "v", "fetch_failed", None),
    ]


def test_matcher_accuracy(run):
    def make_sample(sample_id: int, text: str, *entities: tuple[str, str]) -> dict:
        annotations = [
            {"entity_type": entity_type, "entity": name}
            for entity_type, name in entities
        ]
        return {
            "sample_id": sample_id,
            "selftext": text,
            "marks": annotations,
            "holdout": False,
        }

    samples = [
        make_sample(1, "Ada Bo", ("Person", "ADA")),
        make_sample(
            2, "Bo, Cy in Lima", ("Person", "Bo"), ("Person", "Cy"), ("Place", "Lima")
        ),
    ]
    assert run(curation.matcher_accuracy, labeled_posts=samples) == [
        ("Person", 1, 1, 2, 1 / 2, 1 / 3),
        ("Place", 0, 0, 1, None, 0.0),
    ]


def test_report_backfill(run):
    responses = [
        make_response(1, make_feed_body(("t", "Ada"))),
        make_response(2, make_feed_body(("t", "Ada Bo")), "v", hours=24),
        make_response(3, None, hours=48),
        make_response(4, "broken", "v", hours=96),
    ]
    report_rows = run(
        reports.report_backfill,
        manifests=[manifest(1, ("a", "u"), ("b", "u"), ("c", "v"))],
        feed_responses=responses,
        dictionary_files=[
            {"folder": "current", "file_name": "people.txt", "content": "Ada"}
        ],
    )

    def get_daily_values(label: str) -> dict[int, int]:
        return {
            day.day: value for day, _, _, name, value in report_rows if name == label
        }

    assert get_daily_values("[Type=Person] Ada") == {24: 2, 25: 3, 26: 1}
    assert get_daily_values("feeds_failed") == {24: 1, 25: 0, 26: 2}
