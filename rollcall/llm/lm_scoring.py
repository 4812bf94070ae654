"""Score documents with a sharded bigram model that is too large for a single machine.

Tokens are shuffled to the model shards, and each shard returns one partial sum per document. An
unseen bigram has probability ``backoff(context) * root(word)``, whose factors are stored on
different shards. Since every token is also the context of exactly one bigram, its root probability
is applied there together with its backoff weight. An observed bigram then adds a correction (its
*bonus*): the ratio of its probability to that product. Tokens are therefore shuffled only once.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    explode,
    expr,
    isnull,
    lit,
    pmod,
    shiftleft,
    xxhash64,
    zeroifnull,
)

from rollcall.llm.arrays import from_binary, find_run_boundaries, hash_uint64, to_binary
from rollcall.llm.bigrams import (
    BLOCK_SETTINGS,
    BOUNDARY_TOKEN,
    Sharding,
    group_by_shard,
    extract_bigrams,
)
from rollcall.llm.text import encode_utf8
from rollcall.session import with_settings
from rollcall.storage.workspace import materialize

MODEL_SCHEMA = (
    "shard int, vocabulary binary, counts binary, in_root binary, backoffs binary, "
    "contexts binary, words binary, bonuses binary"
)
_BLOCK_SCHEMA = (
    "shard int, contexts binary, words binary, ids binary, digests binary, sizes binary"
)
_DOCUMENT_KEY_COLUMNS = ["id", "digest"]
_SUMS_DTYPE = np.dtype(
    [
        (name, np.int64)
        for name in (*_DOCUMENT_KEY_COLUMNS, "n_copies", "n_tokens", "n_known")
    ]
    + [(name, np.float64) for name in ("base", "score")]
)
_SUMS_SCHEMA = "id long, digest long, n_copies long, n_tokens long, n_known long, base double, score double"
_BASE_SMOOTHING = 0.5


@dataclass(frozen=True)
class LanguageModel:
    """A bigram model stored as one row per shard; see ``lm_training.fit_language_model``.

    An observed bigram's probability is averaged over the samples. An unseen bigram's is the mean
    backoff weight times the mean root probability.
    """

    shards: DataFrame
    sharding: Sharding
    n_tokens: int
    n_types: int
    unknown_chance: float

    def score(
        self,
        documents: DataFrame,
        id_column: str = "doc_id",
        text_column: str = "text",
        passes: int = 3,
    ) -> DataFrame:
        """Return each row's integer id, ``n_tokens``, ``n_known``, two scores and ``perplexity``.

        ``score`` is the log10 probability of the text, and ``base_score`` is the same under a
        unigram model with add-0.5 smoothing. Documents are split by hash and scored over
        ``passes`` passes, which reduces the required scratch space by that factor.

        Null or blank text is scored as a single end token. Duplicate rows are preserved, and rows
        with null or duplicate ids are scored independently. Other columns are ignored.
        """
        # The lowest bit of the digest flags a null id.
        digest = shiftleft(xxhash64(text_column), 1) + isnull(id_column).cast("long")
        texts = documents.select(
            zeroifnull(id_column).cast("long").alias("id"),
            digest.alias("digest"),
            encode_utf8(text_column).alias("text"),
        )
        pass_id = pmod(xxhash64("id", "digest"), lit(passes))
        with with_settings(documents.sparkSession, BLOCK_SETTINGS):
            sums = [
                materialize(self._sum_up(texts.where(pass_id == i)))
                for i in range(passes)
            ]
        log_base_total = math.log10(
            self.n_tokens + _BASE_SMOOTHING * (self.n_types + 1)
        )
        return (
            reduce(DataFrame.union, sums)
            .select("*", explode(expr("sequence(1, n_copies)")))
            .select(
                expr("if(digest % 2 = 0, id, NULL)").alias(id_column),
                expr("n_tokens div n_copies AS n_tokens"),
                expr("n_known div n_copies AS n_known"),
                expr(f"(base - n_tokens * {log_base_total}D) / n_copies AS base_score"),
                expr("score / n_copies AS score"),
                expr("pow(10, -score / n_tokens) AS perplexity"),
            )
        )

    def _sum_up(self, texts: DataFrame) -> DataFrame:
        n_shards = self.sharding.n_shards
        score_shards = partial(_score_shards, self.sharding, self.unknown_chance)
        return (
            texts.mapInArrow(partial(_partition_tokens, self.sharding), _BLOCK_SCHEMA)
            .unionByName(self.shards, allowMissingColumns=True)
            .repartition(n_shards, "shard")
            .sortWithinPartitions("shard", isnull("vocabulary"))
            .mapInArrow(score_shards, "home int, sums binary")
            .groupBy("home")
            .applyInArrow(_aggregate_blocks, _SUMS_SCHEMA)
        )


class _ModelShard:
    """One model shard in log10 space. Each array ends with the default for failed lookups."""

    def __init__(self, row: pa.RecordBatch, unknown_chance: float):
        contexts, words = (
            from_binary(row[name], np.int32) for name in ("contexts", "words")
        )
        root_log_probs, log_backoffs = (
            from_binary(row[name], np.float32) for name in ("in_root", "backoffs")
        )
        self._vocabulary = pd.Index(from_binary(row["vocabulary"], np.uint64))
        self._pairs = pd.Index(self._pair_codes(contexts.astype(np.int64), words))
        self._counts = np.append(from_binary(row["counts"], np.int64), 0)
        self._charges = np.append(
            root_log_probs + log_backoffs, math.log10(unknown_chance)
        )
        self._bonuses = np.append(from_binary(row["bonuses"], np.float32), 0)

    def score(self, blocks: pa.RecordBatch) -> np.ndarray:
        """Return the partial sums for each document in the blocks as a ``_SUMS_DTYPE`` array."""
        context_hashes = from_binary(blocks["contexts"], np.uint64)
        context_ids = self._vocabulary.get_indexer(context_hashes)
        word_ids = self._vocabulary.get_indexer(from_binary(blocks["words"], np.uint64))
        bigram_ids = self._pairs.get_indexer(self._pair_codes(context_ids, word_ids))
        counts = self._counts[context_ids]
        sizes = from_binary(blocks["sizes"], np.int32)
        sum_per_document = partial(np.add.reduceat, indices=np.cumsum(sizes) - sizes)
        columns = [
            from_binary(blocks["ids"], np.int64),
            from_binary(blocks["digests"], np.int64),
            sum_per_document(context_hashes == BOUNDARY_TOKEN),
            sizes,
            sum_per_document(counts > 0),
            sum_per_document(np.log10(counts + _BASE_SMOOTHING)),
            sum_per_document(self._charges[context_ids] + self._bonuses[bigram_ids]),
        ]
        return _sum_by_document(np.rec.fromarrays(columns, _SUMS_DTYPE))

    def _pair_codes(self, context_ids: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        return context_ids * (len(self._vocabulary) + 1) + word_ids


def _partition_tokens(
    sharding: Sharding, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk, (contexts, words, doc_indices) in extract_bigrams(batches):
        shard_ids = sharding.shard_of(contexts, words)
        order, offsets, shards = group_by_shard(shard_ids)
        run_offsets = find_run_boundaries(shard_ids[order], doc_indices[order])
        run_docs = doc_indices[order[run_offsets[:-1]]]
        shard_run_offsets = np.searchsorted(run_offsets, offsets)
        yield pa.record_batch(
            {
                "shard": shards,
                "contexts": to_binary(contexts[order], offsets),
                "words": to_binary(words[order], offsets),
                "ids": to_binary(chunk["id"].to_numpy()[run_docs], shard_run_offsets),
                "digests": to_binary(
                    chunk["digest"].to_numpy()[run_docs], shard_run_offsets
                ),
                "sizes": to_binary(
                    np.diff(run_offsets).astype(np.int32), shard_run_offsets
                ),
            }
        )


def _score_shards(
    sharding: Sharding, unknown_chance: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Score token blocks by shard. Each shard's model row must precede its token blocks."""
    for batch in batches:
        is_model_row = batch["vocabulary"].is_valid().to_numpy(zero_copy_only=False)
        for start, end in pairwise(
            find_run_boundaries(batch["shard"].to_numpy(), is_model_row)
        ):
            if is_model_row[start]:
                shard = _ModelShard(batch[start:end], unknown_chance)
            else:
                sums = shard.score(batch[start:end])
                doc_keys = hash_uint64(sums["id"].astype(np.uint64)) ^ sums[
                    "digest"
                ].astype(np.uint64)
                order, offsets, home_shards = group_by_shard(sharding.home_of(doc_keys))
                yield pa.record_batch(
                    {"home": home_shards, "sums": to_binary(sums[order], offsets)}
                )


def _aggregate_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums = np.empty(0, _SUMS_DTYPE)
    for batch in batches:
        sums = _sum_by_document(
            np.concatenate([sums, from_binary(batch["sums"], _SUMS_DTYPE)])
        )
    yield pa.record_batch({name: sums[name] for name in _SUMS_DTYPE.names})


def _sum_by_document(sums: np.ndarray) -> np.ndarray:
    """Aggregate partial sums by document key, which also merges duplicate documents."""
    sums = sums[np.lexsort([sums[name] for name in _DOCUMENT_KEY_COLUMNS])]
    starts = find_run_boundaries(*(sums[name] for name in _DOCUMENT_KEY_COLUMNS))[:-1]
    totals = sums[starts]
    for name in _SUMS_DTYPE.names[len(_DOCUMENT_KEY_COLUMNS) :]:
        totals[name] = np.add.reduceat(sums[name], starts)
    return totals
