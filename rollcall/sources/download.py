"""Download feeds on the executors and persist them as a snapshot for downstream jobs."""

import math
import sys
import threading
import time
import urllib.request
from collections.abc import Iterator
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait
from dataclasses import dataclass
from functools import partial
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnull,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract,
    sha2,
    when,
    xxhash64,
)

from rollcall import __version__
from rollcall.storage.batches import BatchStore, Table
from rollcall.storage.workspace import materialize, release

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SCHEME_HANDLERS = {
    "http": urllib.request.HTTPHandler,
    "https": urllib.request.HTTPSHandler,
    "file": urllib.request.FileHandler,
    "data": urllib.request.DataHandler,
}

_URLS_PER_TASK = 10_000
_MAX_BUFFER_BYTES = 16 << 20
_CHUNK_BYTES = 1 << 16


@dataclass(frozen=True)
class DownloadOptions:
    """Download limits. A request that exceeds them fails; its response is never truncated.

    ``timeout`` is in seconds and covers the whole request. ``file`` and ``data`` may be added to
    ``schemes``; they are disabled by default so that a subscription file can't read an executor's
    local files. ``addresses_per_batch`` roughly bounds the downloads lost if a run is interrupted;
    by default it scales with the cluster. Body size is unlimited unless ``max_bytes`` is set. At
    most ``tasks_per_host`` tasks send requests to the same host concurrently, each with up to
    ``connections_per_task`` connections.
    """

    timeout: float = 30.0
    max_bytes: int | None = None
    schemes: tuple[str, ...] = ("http", "https")
    connections_per_task: int = 8
    tasks_per_host: int = 32
    addresses_per_batch: int | None = None
    user_agent: str = f"rollcall/{__version__}"


def download_snapshot(
    urls: DataFrame,
    key: str,
    snapshot_dir: str,
    options: DownloadOptions = DownloadOptions(),
) -> DataFrame:
    """Download the ``url`` of each row into ``snapshot_dir``, and return ``key, body, error``.

    ``key`` names a unique column. ``body`` holds the response bytes, or null with the reason in
    ``error``. Downloads are committed in batches, and keys already in the snapshot are skipped, so
    an interrupted run resumes where it left off.
    """
    spark = urls.sparkSession
    schema = (
        f"{key} {urls.schema[key].dataType.simpleString()}, body binary, error string"
    )
    store = BatchStore(spark, snapshot_dir, {"downloads": Table(schema)})
    missing = urls.join(store.read("downloads"), key, "left_anti")
    n_tasks = spark.sparkContext.defaultParallelism
    batch_size = options.addresses_per_batch or n_tasks * _URLS_PER_TASK
    n_batches = math.ceil(missing.count() / batch_size)
    batch_no_col = pmod(xxhash64(key), lit(max(n_batches, 1))).alias("batch_no")
    pending = materialize(
        missing.select(col(key).alias("key"), "url", batch_no_col),
        partition_by="batch_no",
    )
    host = lower(regexp_extract("url", r"\A\w+://([^/?#]*)", 1))
    key_hash = F.hash("key")
    salt = when(host == "", key_hash).otherwise(pmod(key_hash, options.tasks_per_host))
    for batch_no in range(n_batches):
        batch = pending.filter(col("batch_no") == batch_no).repartition(
            n_tasks, host, salt
        )
        downloads = batch.mapInArrow(
            partial(download_rows, key=key, options=options), schema
        )
        store.add(store.count_batches(), downloads=downloads)
    release(pending)
    return store.read("downloads")


def describe_downloads(snapshot: DataFrame, key: str) -> DataFrame:
    """Return the ``status`` of each download, with the size and SHA-256 checksum of its body."""
    return snapshot.select(
        key,
        when(isnull("body"), "fetch_failed").otherwise("downloaded").alias("status"),
        octet_length("body").cast("long").alias("n_bytes"),
        sha2("body", 256).alias("sha256"),
    )


class Downloader:
    """Fetches individual URLs, enforcing the scheme allowlist on requests and redirects."""

    def __init__(self, options: DownloadOptions):
        self._options = options
        self._opener = urllib.request.OpenerDirector()
        self._opener.addheaders = [("User-Agent", options.user_agent)]
        for handler in (
            urllib.request.ProxyHandler,
            urllib.request.UnknownHandler,
            urllib.request.HTTPDefaultErrorHandler,
            urllib.request.HTTPRedirectHandler,
            urllib.request.HTTPErrorProcessor,
            *(SCHEME_HANDLERS[scheme] for scheme in options.schemes),
        ):
            self._opener.add_handler(handler())

    def get(self, url: str) -> tuple[bytes | None, str | None]:
        """Fetch a URL and return ``(body, error)``.

        The request runs in a daemon thread that can be abandoned on timeout, because socket
        timeouts cover neither DNS lookups nor a server that sends headers a few bytes at a time.
        """
        results = []

        def fetch() -> None:
            try:
                results.append((self._read(url), None))
            except Exception as error:
                results.append((None, ascii(error)))

        thread = threading.Thread(target=fetch, daemon=True)
        thread.start()
        thread.join(self._options.timeout)
        return (
            results[0]
            if results
            else (None, f"no answer within {self._options.timeout} s")
        )

    def _read(self, url: str) -> bytes:
        timeout = self._options.timeout
        max_bytes = self._options.max_bytes
        deadline = time.monotonic() + timeout
        body = bytearray()
        with self._opener.open(url, timeout=timeout) as response:
            while chunk := response.read1(_CHUNK_BYTES):
                body += chunk
                if max_bytes is not None and len(body) > max_bytes:
                    raise OSError(f"the body is larger than {max_bytes} bytes")
                if time.monotonic() > deadline:
                    raise TimeoutError(f"no complete answer within {timeout} s")
            if getattr(response, "length", None):
                raise OSError("the connection closed before the body was complete")
        return bytes(body)


def download_rows(
    batches: Iterator[pa.RecordBatch], key: str, options: DownloadOptions
) -> Iterator[pa.RecordBatch]:
    """Download a partition of ``key, url`` rows, flushing responses whenever the buffer fills."""
    downloader = Downloader(options)
    with ThreadPoolExecutor(options.connections_per_task) as pool:
        for batch in batches:
            pending, in_flight, buffer, buffered_bytes = (
                enumerate(batch["url"]),
                {},
                {},
                0,
            )
            while True:
                for row_idx, url in islice(
                    pending, options.connections_per_task - len(in_flight)
                ):
                    in_flight[pool.submit(downloader.get, url.as_py())] = row_idx
                if buffer and (not in_flight or buffered_bytes >= _MAX_BUFFER_BYTES):
                    bodies, errors = zip(*buffer.values())
                    columns = pa.array(bodies, pa.binary()), pa.array(
                        errors, pa.string()
                    )
                    keys = batch["key"].take(list(buffer))
                    yield from pa.table(
                        [keys, *columns], [key, "body", "error"]
                    ).to_batches()
                    buffer, buffered_bytes = {}, 0
                if not in_flight:
                    break
                for future in wait(in_flight, return_when=FIRST_COMPLETED).done:
                    body, _ = buffer[in_flight.pop(future)] = future.result()
                    buffered_bytes += len(body or b"")
