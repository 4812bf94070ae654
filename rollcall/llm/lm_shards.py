"""Per-shard steps of language model training; see ``lm_training``.

Each word's totals are aggregated on its home shard. Shards exchange messages with the columns
``shard`` (destination), ``partner`` (source), ``words`` and ``numbers`` (a row of values per word).
Two row types stay on their shard and are marked by a negative ``partner``: ``SEATING_ROW`` holds a
shard's table counts, and ``LOCAL_TOTALS_ROW`` holds a home shard's word totals.

"Customers", "tables" and "seating" are the usual Chinese restaurant process (CRP) terms.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rollcall.llm.arrays import from_binary, find_run_boundaries, hash_uint64, to_binary
from rollcall.llm.bigrams import Sharding, group_by_shard, extract_bigrams
from rollcall.llm.seating import PitmanYor

BLOCK_SCHEMA = "shard int, contexts binary, words binary, customers binary"
COUNTS_SCHEMA = (
    "shard int, vocabulary binary, contexts binary, words binary, customers binary"
)
REPORT_SCHEMA = "shard int, partner int, words binary, numbers binary"
STATE_SCHEMA = "shard int, partner int, numbers binary, sums array<long>"
CHANCES_SCHEMA = "shard int, partner int, numbers binary, chances binary"

SEATING_ROW = -1
LOCAL_TOTALS_ROW = -2

_BIGRAMS_PER_BATCH = 1 << 21


class BigramCounts(NamedTuple):
    """A shard's bigram counts. ``contexts`` and ``words`` are indices into ``vocabulary``."""

    vocabulary: np.ndarray
    contexts: np.ndarray
    words: np.ndarray
    customers: np.ndarray

    @classmethod
    def read(cls, row: pa.Table | pa.RecordBatch) -> Self:
        dtypes = np.uint64, np.int32, np.int32, np.int64
        return cls(
            *(from_binary(row[name], dtype) for name, dtype in zip(cls._fields, dtypes))
        )

    def as_row(self, shard: pa.Scalar) -> pa.RecordBatch:
        return pa.record_batch(
            [[shard], *map(to_binary, self)], ["shard", *self._fields]
        )

    def repeated(self) -> Self:
        """Return the bigrams that occur more than once; only their table counts need sampling."""
        is_repeated = self.customers > 1
        is_used = np.zeros(len(self.vocabulary), bool)
        contexts = self.contexts[is_repeated]
        words = self.words[is_repeated]
        is_used[contexts] = is_used[words] = True
        index_map = np.cumsum(is_used, dtype=np.int32) - 1
        return BigramCounts(
            self.vocabulary[is_used],
            index_map[contexts],
            index_map[words],
            self.customers[is_repeated],
        )


class Totals(NamedTuple):
    """Customer and table counts in the root and as a context, per word or summed over words."""

    root_customers: np.ndarray
    tables: np.ndarray
    customers: np.ndarray
    root_tables: np.ndarray


class RootState(NamedTuple):
    """Global statistics from a completed sweep, shared with all tasks."""

    sweep: int
    n_types: int
    sums: Totals


@dataclass(frozen=True)
class Sampler:
    """The training steps, defined in execution order."""

    sharding: Sharding
    context_prior: PitmanYor
    root_prior: PitmanYor
    seed: int

    def count_chunks(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Count the bigrams in each chunk of texts and partition the counts by shard."""
        for _, bigrams in extract_bigrams(batches):
            vocabulary, word_ids = np.unique(bigrams.words, return_inverse=True)
            codes, customers = np.unique(
                np.roll(word_ids, 1) * len(vocabulary) + word_ids, return_counts=True
            )
            contexts, words = (
                vocabulary[ids] for ids in np.divmod(codes, len(vocabulary))
            )
            order, offsets, shards = group_by_shard(
                self.sharding.shard_of(contexts, words)
            )
            columns = {"contexts": contexts, "words": words, "customers": customers}
            blocks = {
                name: to_binary(values[order], offsets)
                for name, values in columns.items()
            }
            yield pa.record_batch({"shard": shards, **blocks})

    def merge_blocks(
        self, shard: pa.Scalar, blocks: Iterator[pa.RecordBatch]
    ) -> pa.RecordBatch:
        """Merge a shard's blocks incrementally, so memory scales with its distinct bigrams."""
        empty = np.empty(0, np.int32)
        counts = BigramCounts(
            self.sharding.contexts_spread_to(shard.as_py()), empty, empty, empty
        )
        buffer, n_buffered = [], 0
        for batch in blocks:
            if n_buffered > _BIGRAMS_PER_BATCH:
                counts = _merge_counts(counts, pa.Table.from_batches(buffer))
                buffer = []
                n_buffered = 0
            buffer.append(batch)
            n_buffered += _compute_offsets(batch["words"])[-1]
        return _merge_counts(counts, pa.Table.from_batches(buffer)).as_row(shard)

    def report_singles(self, row: pa.RecordBatch) -> pa.RecordBatch:
        """Report the singleton bigram counts for every word in a shard to that word's home shard."""
        counts = BigramCounts.read(row)
        is_singleton = counts.customers == 1
        return self._report(
            row["shard"][0], counts._replace(customers=is_singleton), is_singleton
        )

    def add_singles(self, reports: pa.Table) -> pa.Table:
        """Sum a home shard's singleton counts by word. These are constant across sweeps."""
        words, _, sums = _merge_reports(reports)
        return _build_local_row(
            reports["shard"][0], LOCAL_TOTALS_ROW, words, np.column_stack(sums)
        )

    def reseat_contexts(
        self, row: pa.Table, state: pa.Table, root: RootState | None
    ) -> pa.Table:
        """Resample and report a shard's table counts, initialized to one table per bigram."""
        counts = vocabulary, contexts, words, customers = BigramCounts.read(row)
        tables = np.ones_like(customers)
        if root:
            responses, seating = _split_by_kind(state, SEATING_ROW)
            totals = Totals(
                *self._in_order(vocabulary, responses, "numbers", np.int64, 4)
            )
            tables = self.context_prior.draw_tables(
                customers,
                totals.tables[contexts] - from_binary(seating["numbers"], np.int64),
                self._root_chances(totals, root)[words],
                self._keys(hash_uint64(vocabulary)[contexts] ^ vocabulary[words], root),
            )
        shard = row["shard"][0]
        reports = pa.table(self._report(shard, counts, tables))
        return pa.concat_tables(
            [reports, _build_local_row(shard, SEATING_ROW, vocabulary[:0], tables)]
        )

    def reseat_root(self, home_rows: pa.Table, root: RootState | None) -> pa.Table:
        """Aggregate a home shard's reports, resample root table counts and respond with totals."""
        reports, seating = _split_by_kind(home_rows, SEATING_ROW)
        words, word_ids, sums = _merge_reports(reports)
        totals = Totals(*sums, root_tables=np.ones(len(words), np.int64))
        if root:
            # A word's own tables are a negligible fraction of all root tables.
            totals.root_tables[:] = self.root_prior.draw_tables(
                totals.root_customers,
                np.full(len(words), root.sums.root_tables - 1),
                np.full(len(words), 1 / (root.n_types + 1)),
                self._keys(words, root),
            )
        is_local = pc.equal(reports["partner"], LOCAL_TOTALS_ROW)
        summary = [len(words), *(column.sum() for column in totals)]
        responses = {
            "shard": pc.if_else(is_local, reports["shard"], reports["partner"]),
            "partner": pc.if_else(is_local, reports["partner"], reports["shard"]),
            "numbers": to_binary(
                np.column_stack(totals)[word_ids], _compute_offsets(reports["words"])
            ),
            "sums": pc.if_else(is_local, pa.scalar(summary), None),
        }
        passthrough_rows = seating.drop_columns("words")
        return pa.concat_tables(
            [pa.table(responses), passthrough_rows], promote_options="default"
        )

    def ask_homes(self, row: pa.RecordBatch) -> pa.RecordBatch:
        """Build lookup requests to the home shards for every word in a shard's vocabulary."""
        vocabulary = from_binary(row["vocabulary"], np.uint64)
        return self._to_homes(
            row["shard"][0], vocabulary, np.empty((len(vocabulary), 0))
        )

    def tell_chances(
        self, home_rows: pa.Table, samples: pa.Table, roots: list[RootState]
    ) -> pa.Table:
        """Return each requested word's count and per-sample root probability and backoff weight."""
        requests, local_totals = _split_by_kind(home_rows, LOCAL_TOTALS_ROW)
        probs = []
        for packed_totals, root in zip(samples.sort_by("sample")["numbers"], roots):
            totals = Totals(
                *np.frombuffer(packed_totals.as_buffer(), np.int64).reshape(-1, 4).T
            )
            probs.append(self._root_chances(totals, root))
            probs.append(self.context_prior.backoff(totals.customers, totals.tables))
        word_ids = np.searchsorted(
            *(
                from_binary(rows["words"], np.uint64)
                for rows in (local_totals, requests)
            )
        )
        offsets = _compute_offsets(requests["words"])
        return pa.table(
            {
                "shard": requests["partner"],
                "partner": requests["shard"],
                "numbers": to_binary(totals.customers[word_ids], offsets),
                "chances": to_binary(
                    np.column_stack(probs).astype(np.float32)[word_ids], offsets
                ),
            }
        )

    def average(self, row: pa.Table, messages: pa.Table) -> pa.Table:
        """Build a shard's model row by averaging predictions over the samples."""
        vocabulary, contexts, words, customers = BigramCounts.read(row)
        responses, seatings = _split_by_kind(messages, SEATING_ROW)
        [counts] = self._in_order(vocabulary, responses, "numbers", np.int64, 1)
        probs = self._in_order(
            vocabulary, responses, "chances", np.float32, 2 * len(seatings)
        )
        root_probs, backoffs = probs[0::2], probs[1::2]
        tables = np.ones_like(customers)
        context_counts = counts[contexts]
        bigram_prob_sums = 0.0
        for sample, seating in enumerate(seatings.sort_by("sample")["numbers"]):
            tables[customers > 1] = np.frombuffer(seating.as_buffer(), np.int64)
            bigram_prob_sums += self.context_prior.own_share(
                customers, tables, context_counts
            )
            bigram_prob_sums += backoffs[sample, contexts] * root_probs[sample, words]
        root_probs = root_probs.mean(axis=0)
        backoffs = backoffs.mean(axis=0)
        bonuses = (
            bigram_prob_sums / len(seatings) / backoffs[contexts] / root_probs[words]
        )
        # Only contexts are looked up, so zero the other entries, which then compress away.
        is_context = np.isin(
            vocabulary, self.sharding.contexts_spread_to(row["shard"][0].as_py())
        )
        is_context[contexts] = True
        columns = {
            "counts": counts * is_context,
            "in_root": np.log10(root_probs) * is_context,
            "backoffs": np.log10(backoffs) * is_context,
            "bonuses": np.log10(bonuses).astype(np.float32),
        }
        key_columns = {
            name: row[name] for name in ("shard", "vocabulary", "contexts", "words")
        }
        return pa.table(
            key_columns | {name: to_binary(values) for name, values in columns.items()}
        )

    def unknown_chance(self, root: RootState) -> float:
        """Return the root probability of an out-of-vocabulary word."""
        backoff = self.root_prior.backoff(
            root.sums.root_customers, root.sums.root_tables
        )
        return backoff / (root.n_types + 1)

    def _root_chances(self, totals: Totals, root: RootState) -> np.ndarray:
        root_counts = (
            totals.root_customers,
            totals.root_tables,
            root.sums.root_customers,
        )
        return self.root_prior.own_share(*root_counts) + self.unknown_chance(root)

    def _keys(self, values: np.ndarray, root: RootState) -> np.ndarray:
        return hash_uint64(hash_uint64(values, self.seed), root.sweep)

    def _report(
        self, shard: pa.Scalar, counts: BigramCounts, tables: np.ndarray
    ) -> pa.RecordBatch:
        vocabulary, contexts, words, customers = counts
        aggregations = (words, tables), (contexts, tables), (contexts, customers)
        sums = [_sum_by(*aggregation, len(vocabulary)) for aggregation in aggregations]
        return self._to_homes(shard, vocabulary, np.column_stack(sums))

    def _to_homes(
        self, shard: pa.Scalar, words: np.ndarray, values: np.ndarray
    ) -> pa.RecordBatch:
        order, offsets, home_shards = group_by_shard(self.sharding.home_of(words))
        return pa.record_batch(
            {
                "shard": home_shards,
                "partner": pa.repeat(shard, len(home_shards)),
                "words": to_binary(words[order], offsets),
                "numbers": to_binary(values[order], offsets),
            }
        )

    def _in_order(
        self,
        vocabulary: np.ndarray,
        responses: pa.Table,
        column: str,
        dtype: type,
        width: int,
    ) -> np.ndarray:
        """Invert the ``_to_homes`` partitioning, returning ``width`` arrays in vocabulary order."""
        received = from_binary(responses.sort_by("partner")[column], dtype).reshape(
            -1, width
        )
        arrays = np.empty((width, len(vocabulary)), dtype)
        arrays[:, group_by_shard(self.sharding.home_of(vocabulary))[0]] = received.T
        return arrays


def _merge_counts(counts: BigramCounts, blocks: pa.Table) -> BigramCounts:
    hashes = (
        pa.array(from_binary(blocks[name], np.uint64)) for name in ("contexts", "words")
    )
    encoded_columns = [column.dictionary_encode() for column in hashes]
    all_hashes = np.sort(
        np.concatenate(
            [counts.vocabulary, *(column.dictionary for column in encoded_columns)]
        )
    )
    vocabulary = all_hashes[find_run_boundaries(all_hashes)[:-1]]
    index_map, codes = np.searchsorted(vocabulary, counts.vocabulary), 0
    for old_ids, encoded in zip((counts.contexts, counts.words), encoded_columns):
        new_ids = np.searchsorted(vocabulary, encoded.dictionary)[encoded.indices]
        codes = codes * len(vocabulary) + np.concatenate([index_map[old_ids], new_ids])
    order = np.argsort(codes)
    codes = codes[order]
    starts = find_run_boundaries(codes)[:-1]
    customers = np.concatenate(
        [counts.customers, from_binary(blocks["customers"], np.int64)]
    )
    contexts, words = (
        ids.astype(np.int32) for ids in np.divmod(codes[starts], len(vocabulary))
    )
    return BigramCounts(
        vocabulary, contexts, words, np.add.reduceat(customers[order], starts)
    )


def _merge_reports(
    reports: pa.Table,
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Aggregate reports by word, returning the distinct words, inverse indices and three sums."""
    words, word_ids = np.unique(
        from_binary(reports["words"], np.uint64), return_inverse=True
    )
    columns = from_binary(reports["numbers"], np.int64).reshape(-1, 3).T
    return (
        words,
        word_ids,
        [_sum_by(word_ids, column, len(words)) for column in columns],
    )


def _build_local_row(
    shard: pa.Scalar, kind: int, words: np.ndarray, values: np.ndarray
) -> pa.Table:
    columns = [
        [shard],
        pa.array([kind], pa.int32()),
        to_binary(words),
        to_binary(values),
    ]
    return pa.table(columns, ["shard", "partner", "words", "numbers"])


def _split_by_kind(rows: pa.Table, kind: int) -> tuple[pa.Table, pa.Table]:
    is_kind = pc.equal(rows["partner"], kind)
    return rows.filter(pc.invert(is_kind)), rows.filter(is_kind)


def _compute_offsets(words: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.append(0, np.cumsum(pc.binary_length(words).to_numpy() // 8))


def _sum_by(groups: np.ndarray, values: np.ndarray, n_groups: int) -> np.ndarray:
    return np.bincount(groups, values, n_groups).astype(np.int64)
