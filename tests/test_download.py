"""Test downloads offline using ``file:`` and ``data:`` URLs and mocked HTTP responses."""

import base64
import http.client
import io
import os

import pyarrow as pa
import pytest

from rollcall.sources import download
from rollcall.sources.download import DownloadOptions, download_snapshot
from rollcall.storage import filesystem
from tests.support import create_df, collect_sorted_rows

LOCAL_SCHEMES = ("file", "data")


def run_download(spark, folder, urls, **options) -> list[tuple]:
    urls_df = create_df(spark, "id long, url string", list(enumerate(urls)))
    return collect_sorted_rows(
        download_snapshot(urls_df, "id", str(folder), DownloadOptions(**options))
    )


def test_download_preserves_bytes_and_records_errors_per_row(spark, tmp_path):
    payload = bytes(range(256)) * 1000
    url = "data:;base64," + base64.b64encode(payload).decode()
    bad_urls = [
        (tmp_path / "gone").as_uri(),
        "",
        None,
        "no scheme",
        "gopher://host.invalid/",
    ]
    results = run_download(
        spark, tmp_path / "out", [url, "data:,", url, *bad_urls], schemes=LOCAL_SCHEMES
    )

    assert [body for _, body, _ in results] == [payload, b"", payload] + [None] * len(
        bad_urls
    )
    assert all((body is None) != (error is None) for _, body, error in results)


def test_file_urls_are_rejected_by_default(spark, tmp_path):
    (tmp_path / "private").write_text("text")
    [(_, body, error)] = run_download(
        spark, tmp_path / "out", [(tmp_path / "private").as_uri()]
    )

    assert body is None and "unknown url type" in error


def test_download_enforces_timeout_and_size_limit(spark, tmp_path):
    os.mkfifo(tmp_path / "silent")
    urls = [(tmp_path / "silent").as_uri(), "data:,12345", "data:,1234"]
    results = run_download(
        spark, tmp_path / "out", urls, schemes=LOCAL_SCHEMES, timeout=1, max_bytes=4
    )

    assert [body for _, body, _ in results] == [None, None, b"1234"]
    assert "within 1 s" in results[0][2] and "larger" in results[1][2]


def test_resumed_download_skips_completed_batches(spark, tmp_path, monkeypatch):
    feed_path = tmp_path / "feed"
    settings = {
        "urls": [feed_path.as_uri()] * 30,
        "schemes": LOCAL_SCHEMES,
        "addresses_per_batch": 10,
    }
    remaining_calls = [filesystem.create_marker]

    feed_path.write_text("before")
    with monkeypatch.context() as patch, pytest.raises(IndexError):
        patch.setattr(
            filesystem, "create_marker", lambda *args: remaining_calls.pop()(*args)
        )
        run_download(spark, tmp_path / "out", **settings)
    feed_path.write_text("after")
    results = run_download(spark, tmp_path / "out", **settings)

    assert [key for key, _, _ in results] == list(range(30))
    assert {body for _, body, _ in results} == {b"before", b"after"}
    feed_path.write_text("later still")
    assert run_download(spark, tmp_path / "out", **settings) == results


def test_large_bodies_are_yielded_in_small_batches(tmp_path):
    (tmp_path / "large").write_bytes(bytes(9 << 20))
    url_batch = pa.record_batch(
        {"key": range(12), "url": [(tmp_path / "large").as_uri()] * 12}
    )
    options = DownloadOptions(schemes=LOCAL_SCHEMES, connections_per_task=2)
    batch_keys = [
        batch["id"].to_pylist()
        for batch in download.download_rows([url_batch], "id", options)
    ]

    assert options.max_bytes is None
    assert max(map(len, batch_keys)) <= 3 and sorted(sum(batch_keys, [])) == list(
        range(12)
    )


class FakeSocket:
    def __init__(self, response: bytes):
        self.answer = response

    def sendall(self, request):
        pass

    def makefile(self, mode):
        return io.BufferedReader(io.BytesIO(self.answer))

    def close(self):
        pass


# These HTTP responses are synthetic test data.
@pytest.mark.parametrize(
    "answers, expected",
    [
        (["200 OK\r\nContent-Length: 2\r\n\r\n{}"], b"{}"),
        (
            [
                "200 OK\r\nTransfer-Encoding: chunked\r\n\r\n1\r\n{\r\n1\r\n}\r\n0\r\n\r\n"
            ],
            b"{}",
        ),
        (["200 OK\r\nContent-Length: 9\r\n\r\n{}"], None),
        (["404 Not Found\r\nContent-Length: 2\r\n\r\n{}"], None),
        (["302 Found\r\nLocation: /moved\r\n\r\n", "200 OK\r\n\r\n[]"], b"[]"),
        (["302 Found\r\nLocation: ftp://host.invalid/feed\r\n\r\n"], None),
    ],
)
def test_http_response_handling(monkeypatch, answers, expected):
    sockets = (FakeSocket(f"HTTP/1.1 {response}".encode()) for response in answers)
    monkeypatch.setattr(
        http.client.HTTPConnection,
        "connect",
        lambda self: setattr(self, "sock", next(sockets)),
    )
    body, _ = download.Downloader(DownloadOptions()).get("http://host.invalid/feed")

    assert body == expected
