"""End-to-end report tests on real files. Feeds use ``file:`` URLs; malformed ones are synthetic."""

import json
from pathlib import Path

import pytest

from rollcall import cli
from rollcall.plans import reports_sql
from rollcall.report import read_report, run_report
from rollcall.sources.download import DownloadOptions
from rollcall.storage import filesystem
from tests.support import make_feed_body, read_records, collect_sorted_rows, run_sql

DICTIONARY = {
    "people.txt": "# comment\n\n \tAda  \n",
    "universities.txt": "Avon\r\nAvon Tech\n",
    "languages.txt": "Zig\nF#\n",
    "organizations.txt": "Acme\n",
    "places.txt": "Avon\nLima\nLima\n",
}

FEEDS = {
    "busy": make_feed_body(
        ("Zig zig ZIG", "Ada likes F#"),
        ("Zig, zigzag", "Avon Tech\tLima"),
        ("", "Acme"),
        ("Acme", "\t\n"),
    ),
    "smiling": make_feed_body((" ", "zig 😀😀😀")),
    "prose": "not json",
    "half": make_feed_body(("Acme", "Acme"), ("Acme", None)),
    "quiet": make_feed_body(),
}

EXPECTED_RANKING = [
    (1, "Place", "Lima", 2),
    (2, "ProgrammingLanguage", "Zig", 2),
    (3, "Person", "Ada", 1),
    (4, "Place", "Avon", 1),
    (5, "ProgrammingLanguage", "F#", 1),
    (6, "University", "Avon", 1),
]


class ReportWorkspace:
    """A test directory with feeds, a dictionary and an output path for the report."""

    def __init__(self, spark, root: Path):
        self.spark, self.root = spark, root
        self.dictionary = root / "dictionary"
        self.out = str(root / "out")
        self.dictionary.mkdir(parents=True)
        for name, content in DICTIONARY.items():
            (self.dictionary / name).write_bytes(content.encode())
        for name, body in FEEDS.items():
            (root / name).write_text(body)

    def subscribe(self, *feeds: str | dict, name: str = "subscriptions.json") -> str:
        subscriptions = [
            (
                {"name": feed, "url": (self.root / feed).as_uri()}
                if isinstance(feed, str)
                else feed
            )
            for feed in feeds
        ]
        (self.root / name).write_text(json.dumps(subscriptions, indent=2))
        return str(self.root / name)

    def run(self, subscriptions, dictionary_dir=None, **kwargs):
        dictionary_dir = str(dictionary_dir or self.dictionary)
        kwargs["options"] = DownloadOptions(schemes=("file",))
        return run_report(self.spark, subscriptions, dictionary_dir, self.out, **kwargs)


@pytest.fixture
def site(spark, tmp_path):
    return ReportWorkspace(spark, tmp_path / "a site")


def issues(report) -> list[tuple[str, str]]:
    return sorted(
        (code, subject.split("/")[-1])
        for _, code, subject, *_ in collect_sorted_rows(report.issues)
    )


def test_report_matches_hand_computed_counts(site):
    report = site.run(site.subscribe(*FEEDS, "gone", {"title": "neither key"}))

    assert collect_sorted_rows(report.processing) == [(5, 1, 5, 0, 2, 59 // 3)]
    assert collect_sorted_rows(report.top_entities) == EXPECTED_RANKING
    assert collect_sorted_rows(report.types) == [
        (0, "total", 8),
        (1, "Person", 1),
        (2, "Organization", 0),
        (3, "University", 1),
        (4, "Place", 3),
        (5, "Technology", 0),
        (6, "ProgrammingLanguage", 3),
    ]
    assert issues(report) == [
        ("fetch_failed", "subscriptions.json#5"),
        ("parse_failed", "subscriptions.json#2"),
        ("parse_failed", "subscriptions.json#3"),
        ("subscription_malformed", "subscriptions.json#6"),
    ]


def test_feed_is_counted_per_subscription_and_k_limits_ranking(site):
    site.subscribe("busy", "smiling", name="one.json")
    site.subscribe("smiling", "smiling", name="two.json")
    report = site.run(f"{site.root}/*.json", k=2)

    assert collect_sorted_rows(report.top_entities) == [
        (1, "ProgrammingLanguage", "Zig", 4),
        (2, "Place", "Lima", 2),
    ]
    assert issues(report) == []


@pytest.mark.parametrize("k", [0, -1, 2.5, True])
def test_k_must_be_positive_integer(site, k):
    with pytest.raises(ValueError, match="positive"):
        site.run(site.subscribe("busy"), k=k)


def test_invalid_or_missing_manifests_produce_only_issues(site):
    (site.root / "blank").touch()
    report = site.run([str(site.root / name) for name in ("prose", "blank", "nowhere")])

    assert collect_sorted_rows(report.lines()) == []
    assert issues(report) == [
        ("manifest_invalid_json", "blank"),
        ("manifest_invalid_json", "prose"),
        ("manifest_not_found", "nowhere"),
        ("no_valid_subscriptions", "blank"),
        ("no_valid_subscriptions", "nowhere"),
        ("no_valid_subscriptions", "prose"),
    ]


def test_failed_feed_issue_includes_name_url_and_error(site):
    [issue] = site.run(site.subscribe("busy", "gone")).issues.collect()

    assert (issue.name, issue.url) == ("gone", (site.root / "gone").as_uri())
    assert "No such file" in issue.error


def test_reads_hidden_files_and_paths_with_glob_characters(site):
    dictionary_dir = site.root / "names[v2]"
    dictionary_dir.mkdir()
    (dictionary_dir / "people.txt").write_text("Zig")
    (site.root / "void").mkdir()
    manifest_paths = [
        site.subscribe("smiling", name=name) for name in ("_subs.json", "subs[1].json")
    ]
    report = site.run([*manifest_paths, str(site.root / "void")], dictionary_dir)

    assert collect_sorted_rows(report.top_entities) == [(1, "Person", "Zig", 2)]
    assert [
        issue for issue in issues(report) if issue[0] != "dictionary_file_missing"
    ] == [
        ("manifest_not_found", "void"),
        ("no_valid_subscriptions", "void"),
    ]


def test_feeds_without_valid_posts_produce_empty_report(site):
    report = site.run(site.subscribe("quiet"))

    assert collect_sorted_rows(report.lines()) == []
    assert issues(report) == [("no_valid_posts", "subscriptions.json")]


def test_missing_dictionary_dir_produces_zero_counts(site):
    report = site.run(site.subscribe("busy"), site.root / "nowhere")

    assert issues(report) == [("dictionary_dir_missing", "nowhere")]
    assert collect_sorted_rows(report.top_entities) == []
    assert [n for _, _, n in collect_sorted_rows(report.types)] == [0] * 7


def test_unreadable_dictionary_files_are_skipped_and_reported(site):
    corrupt_dir = site.root / "damaged"
    (corrupt_dir / "organizations.txt").mkdir(parents=True)
    (corrupt_dir / "organizations.txt" / "people.txt").write_text("Zig")
    (corrupt_dir / "people.txt").write_text("Ada")
    (corrupt_dir / "universities.txt").touch()
    (corrupt_dir / "places.txt").write_bytes(b"Lima\n\xff")
    report = site.run(site.subscribe("busy"), corrupt_dir)

    assert collect_sorted_rows(report.top_entities) == [(1, "Person", "Ada", 1)]
    assert issues(report) == [
        ("dictionary_file_missing", name)
        for name in ("languages.txt", "organizations.txt", "places.txt")
    ]


def test_interrupted_run_preserves_previous_report_and_resumes_from_snapshot(
    site, monkeypatch
):
    subscriptions = site.subscribe("smiling")
    previous_lines = collect_sorted_rows(site.run(subscriptions).lines())
    create_marker = filesystem.create_marker

    def fail_before_publishing(spark, path):
        if "/snapshots/" not in path:
            raise InterruptedError
        create_marker(spark, path)

    (site.root / "smiling").write_text(make_feed_body(("Ada", "Ada")))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(filesystem, "create_marker", fail_before_publishing)
        site.run(subscriptions)
    assert (
        collect_sorted_rows(read_report(site.spark, site.out).lines()) == previous_lines
    )

    (site.root / "smiling").write_text(make_feed_body(("Acme", "Acme")))
    assert collect_sorted_rows(site.run(subscriptions).top_entities) == [
        (1, "Person", "Ada", 1)
    ]


def test_file_based_report_matches_table_based_report(spark, sample_dir, tmp_path):
    for row in read_records(sample_dir, "dictionary_files"):
        if row["folder"] == "current":
            (tmp_path / row["file_name"]).write_bytes(row["content"].encode())
    responses = read_records(sample_dir, "feed_responses")
    paths_by_url = {}
    for row in sorted(responses, key=lambda row: (row["fetched_at"], row["fetch_id"])):
        paths_by_url[row["url"]] = tmp_path / f"{row['fetch_id']}.feed"
        if row["body"] is not None:
            paths_by_url[row["url"]].write_bytes(row["body"].encode())
    for row in read_records(sample_dir, "manifests"):
        content = row["content"] or ""
        for url, feed_path in paths_by_url.items():
            content = content.replace(f'"{url}"', f'"{feed_path.as_uri()}"')
        (tmp_path / f"{row['manifest_id']}.json").write_bytes(content.encode())

    options = DownloadOptions(schemes=("file",))
    report = run_report(
        spark, f"{tmp_path}/*.json", str(tmp_path), f"{tmp_path}/out", 10, options
    )
    assert collect_sorted_rows(report.lines()) == collect_sorted_rows(
        run_sql(sample_dir, reports_sql.REPORT_LINES)
    )


def test_cli_prints_report(site, capsys):
    exit_code = cli.main(
        ["report", "--subscriptions", site.subscribe("busy", "gone"), "--top-k", "1"]
        + ["--dictionary", str(site.dictionary), "--out", site.out, "--schemes", "file"]
    )
    captured = capsys.readouterr()
    lines = [" ".join(line.split()) for line in captured.out.splitlines()]

    assert exit_code == 0
    assert lines[7:11] == ["Top entities", "[Type=Place] Lima 2", "Types", "total 7"]
    assert "warning: fetch_failed" in captured.err and "'gone' (file:" in captured.err


def test_cli_saves_job_result(spark, odd_dir, tmp_path):
    output_path = str(tmp_path / "top")
    cli.main(
        [
            "run",
            "top_entities",
            "--data",
            odd_dir,
            "--top-k",
            "3",
            "--save",
            output_path,
        ]
    )

    assert [
        rank for rank, *_ in collect_sorted_rows(spark.read.parquet(output_path))
    ] == [1, 2, 3]


@pytest.mark.parametrize(
    "job, k", [("top_entities", "0"), ("type_counts", "3"), ("unknown", "3")]
)
def test_cli_rejects_invalid_arguments(job, k):
    with pytest.raises(SystemExit, match="2"):
        cli.main(["run", job, "--data", "unused", "--top-k", k])
