"""Incrementally written Parquet tables with atomic batch commits.

A batch writes each table to a new segment directory, then a small state file listing the active
segments, and finally an empty, numbered commit marker that points to the state file. Readers use
the latest marker, so a failure at any point leaves the last committed state intact, and a replayed
batch is detected by its ID. Small segments are compacted as they accumulate, so reads open few
files regardless of the store's age. Files are never overwritten. A store supports a single writer.
"""

import json
import re
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, lit

from rollcall.operators.joins import fits_broadcast
from rollcall.storage import filesystem

TableWriter = Callable[[str, DataFrame], DataFrame]

_KEY_RANGES = 32
_MERGED = -1


@dataclass(frozen=True)
class Table:
    """A stored table's schema and, for a keyed table, how to merge rows with the same key.

    ``merge`` is applied at read time (merge-on-read), so the cost of an upsert depends on the batch
    size, not the table size. Merging older batches first must not change the result. A table
    without ``merge`` is append-only. ``key`` names a non-null column whose value is the same in all
    rows that merge together; the table is range-partitioned by it during compaction.
    """

    schema: str
    merge: Callable[[DataFrame], DataFrame] | None = None
    key: str | None = None


class _Segment(NamedTuple):
    """A directory of data files. ``tier`` is its compaction level, or ``_MERGED``."""

    name: str
    tier: int


@dataclass(frozen=True)
class _CommitState:
    """Store metadata at a commit. Consecutive batch IDs are stored as ``[prefix, first, last]``."""

    n_commits: int = 0
    batches: list[list] = field(default_factory=list)
    folders: dict[str, list[_Segment]] = field(default_factory=dict)
    schemas: dict[str, str] = field(default_factory=dict)


class BatchStore:
    """A directory of tables that are committed together.

    If ``tables`` is omitted, the schemas are loaded from the latest commit. Every ``compact_after``
    segments in one tier are compacted into a single segment in the next tier.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        tables: dict[str, Table] | None = None,
        compact_after: int = 16,
    ):
        self.spark = spark
        self.root = root
        self._compact_after = compact_after
        self._known = _CommitState()
        self._written: set[str] = set()
        self._tables = tables or {
            name: Table(ddl) for name, ddl in self._state().schemas.items()
        }

    def batch_ids(self) -> list[str]:
        """Return the IDs of all committed batches, oldest first."""
        return [
            prefix if seq < 0 else f"{prefix}{seq}"
            for prefix, first, last in self._state().batches
            for seq in range(first, last + 1)
        ]

    def count_batches(self) -> int:
        """Return the number of committed batches."""
        return sum(last + 1 - first for _, first, last in self._state().batches)

    def has_batch(self, batch_id: int | str) -> bool:
        """Return whether a batch with this ID has been committed."""
        prefix, seq = _split_batch_id(batch_id)
        return any(
            run[0] == prefix and run[1] <= seq <= run[2]
            for run in self._state().batches
        )

    def read(self, name: str) -> DataFrame:
        """Read the latest snapshot of a table."""
        return self._merged(name, self._state())

    def read_all(self) -> dict[str, DataFrame]:
        """Read a consistent snapshot of all tables, even during a concurrent write."""
        state = self._state()
        return {name: self._merged(name, state) for name in self._tables}

    def read_unmerged(self, name: str, near: DataFrame | None = None) -> DataFrame:
        """Read a table without merging, so callers can filter by key first.

        If ``near`` is given, read only the key ranges that cover its keys, which must be integers.
        """
        segments = self._state().folders.get(name, [])
        df = self._read_folders(name, segments)
        if near is None or not segments:
            return df
        return df.filter(_key_range_filter(near, self._tables[name].key))

    @contextmanager
    def batch(
        self, batch_id: int | str, replace: bool = False
    ) -> Iterator[TableWriter]:
        """Open a batch that appends to every table or, with ``replace``, replaces their contents.

        Yields ``write(name, df)``, which returns the written rows so that the next table can be
        derived from them. The batch is committed when the block exits without an error.
        """
        if self.has_batch(batch_id):
            raise ValueError(f"batch {batch_id} has already been stored")
        segment = _Segment(uuid.uuid4().hex, 0)
        pending_tables = set(self._tables)

        def write(name: str, df: DataFrame) -> DataFrame:
            pending_tables.remove(name)
            self._write(name, segment, df)
            return self._read_folders(name, [segment])

        yield write
        if pending_tables:
            raise ValueError(f"batch {batch_id} did not write {sorted(pending_tables)}")
        state = self._state()
        retained_segments = {} if replace else state.folders
        self._commit(
            batches=_add_batch_id(state.batches, batch_id),
            folders={
                name: [*retained_segments.get(name, []), segment]
                for name in self._tables
            },
            schemas={name: table.schema for name, table in self._tables.items()},
        )
        for name in self._tables:
            self._tidy(name)

    def add(
        self, batch_id: int | str, replace: bool = False, **table_dfs: DataFrame
    ) -> None:
        """Write the DataFrames as one batch, unless that batch has already been committed."""
        if not self.has_batch(batch_id):
            with self.batch(batch_id, replace) as write:
                for name, df in table_dfs.items():
                    write(name, df)

    def compact(self) -> None:
        """Rewrite the keyed tables in merged form, so that reading them requires no shuffle."""
        for name, segments in self._state().folders.items():
            if self._tables[name].merge:
                self._combine(name, len(segments), self.read(name), _MERGED)

    def unused_folders(self) -> list[str]:
        """List the unreferenced directories left by replaced, compacted and uncommitted batches.

        They are safe to delete when no batch is being written and no older snapshot is being read.
        """
        active_segments = self._state().folders
        return [
            f"{self.root}/{name}/{folder}"
            for name in self._tables
            for folder in filesystem.list_names(self.spark, f"{self.root}/{name}")
            if folder not in dict(active_segments.get(name, []))
        ]

    def delete_own_unused_folders(self) -> None:
        """Delete the ``unused_folders`` written by this instance."""
        for folder in self._written.intersection(self.unused_folders()):
            filesystem.delete(self.spark, folder)

    def _tidy(self, name: str) -> None:
        """Run tiered compaction on a table.

        A full merge runs only once the table has grown by 25%, which bounds write amplification.
        """
        while True:
            base, *delta = self._state().folders[name]
            tail = delta[-self._compact_after :]
            if len(tail) < max(self._compact_after, 2) or tail[0].tier != tail[-1].tier:
                return
            if self._tables[name].merge and 4 * self._size(name, delta) >= self._size(
                name, [base]
            ):
                self._combine(name, 1 + len(delta), self.read(name), _MERGED)
            else:
                self._combine(
                    name, len(tail), self._read_folders(name, tail), tail[0].tier + 1
                )

    def _combine(self, name: str, n_segments: int, df: DataFrame, tier: int) -> None:
        """Replace a table's last ``n_segments`` segments with one segment containing ``df``."""
        segment = _Segment(uuid.uuid4().hex, tier)
        key = self._tables[name].key
        self._write(name, segment, df.orderBy(key) if key else df)
        segments = self._state().folders
        self._commit(
            folders=segments | {name: [*segments[name][:-n_segments], segment]}
        )

    def _write(self, name: str, segment: _Segment, df: DataFrame) -> None:
        df.write.parquet(self._path(name, segment))
        self._written.add(self._path(name, segment))

    def _commit(self, **changes) -> None:
        version = self._known.n_commits
        state_id = uuid.uuid4().hex
        state = replace(self._known, n_commits=version + 1, **changes)
        state_json = json.dumps(asdict(state)).encode()
        filesystem.write_bytes(
            self.spark, f"{self.root}/_states/{state_id}", state_json
        )
        filesystem.create_marker(
            self.spark, f"{self.root}/_commits/{version}/{state_id}"
        )
        self._known = state

    def _state(self) -> _CommitState:
        """Return the latest committed state.

        Commit versions are contiguous, so an exponential search finds the latest marker.
        """

        def list_markers(version: int) -> list[str]:
            return filesystem.list_names(self.spark, f"{self.root}/_commits/{version}")

        start, offset = self._known.n_commits, 0
        while list_markers(start + offset):
            offset = 2 * offset + 1
        if offset:
            end = bisect_left(
                range(start + offset), True, start, key=lambda n: not list_markers(n)
            )
            [state_id] = list_markers(end - 1)
            data = json.loads(
                filesystem.read_bytes(self.spark, f"{self.root}/_states/{state_id}")
            )
            segments = {
                table: list(map(_Segment._make, s))
                for table, s in data["folders"].items()
            }
            self._known = _CommitState(**data | {"folders": segments})
        return self._known

    def _merged(self, name: str, state: _CommitState) -> DataFrame:
        table = self._tables[name]
        segments = state.folders.get(name, [])
        if not segments or segments[0].tier != _MERGED:
            df = self._read_folders(name, segments)
            return table.merge(df) if table.merge else df
        base = self._read_folders(name, segments[:1])
        delta = self._read_folders(name, segments[1:])
        if len(segments) == 1:
            return base
        if not table.key or not fits_broadcast(delta.select(table.key)):
            return table.merge(base.union(delta))
        delta_keys = broadcast(delta.select(table.key))
        upserted_df = table.merge(
            base.join(delta_keys, table.key, "left_semi").unionByName(delta)
        )
        return upserted_df.unionByName(base.join(delta_keys, table.key, "left_anti"))

    def _read_folders(self, name: str, segments: list[_Segment]) -> DataFrame:
        schema = self._tables[name].schema
        if not segments:
            return self.spark.sql(
                f"SELECT inline(CAST(NULL AS array<struct<{schema}>>)) LIMIT 0"
            )
        paths = (
            filesystem.literally(self._path(name, segment)) for segment in segments
        )
        return self.spark.read.schema(schema).parquet(*paths)

    def _size(self, name: str, segments: list[_Segment]) -> int:
        return sum(
            filesystem.size(self.spark, self._path(name, segment))
            for segment in segments
        )

    def _path(self, name: str, segment: _Segment) -> str:
        return f"{self.root}/{name}/{segment.name}"


def _split_batch_id(batch_id: int | str) -> tuple[str, int]:
    """Split a batch ID into its prefix and trailing sequence number (-1 if absent)."""
    prefix, seq = re.fullmatch(
        r"(.*?)(0|[1-9][0-9]*)?", str(batch_id), re.DOTALL
    ).groups()
    return prefix, int(seq or -1)


def _add_batch_id(id_ranges: list[list], batch_id: int | str) -> list[list]:
    prefix, seq = _split_batch_id(batch_id)
    if id_ranges and seq > 0 and id_ranges[-1][::2] == [prefix, seq - 1]:
        return [*id_ranges[:-1], [prefix, id_ranges[-1][1], seq]]
    return [*id_ranges, [prefix, seq, seq]]


def _key_range_filter(df: DataFrame, key: str) -> Column:
    """Build a filter of a few ranges covering the keys in ``df`` for Parquet predicate pushdown."""
    [(min_key, max_key)] = df.agg(F.min(key), F.max(key)).collect()
    if min_key is None:
        return lit(False)
    bucket = expr(f"{key} div {(max_key - min_key) // _KEY_RANGES + 1}")
    ranges = df.groupBy(bucket).agg(F.min(key), F.max(key)).collect()
    return expr(
        " OR ".join(f"{key} BETWEEN {first} AND {last}" for _, first, last in ranges)
    )
