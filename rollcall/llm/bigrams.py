"""Extract hashed word bigrams from text and partition them into shards of bounded size.

Bigrams are sharded by their first word, the *context*. To limit skew, frequent contexts are salted
by the second word. Bigrams are shuffled as one block of arrays per text chunk and shard.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from rollcall.llm.arrays import find, find_run_boundaries, hash_uint64
from rollcall.llm.text import SMALL_BATCHES, split_batches

# Marks the end of a text and also serves as the context of its first word.
BOUNDARY_TOKEN = np.uint64(xxhash.xxh3_64_intdigest(b""))

# For steps that shuffle blocks and materialize their results: delete shuffle files when the step
# ends instead of waiting for garbage collection, and use small batches because rows are wide.
BLOCK_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    **SMALL_BATCHES,
}

_TEXT_BYTES_PER_CHUNK = 5 << 19
_MIN_SHARD_BYTES = 1 << 20
_SAMPLED_BYTES_PER_SHARD = 1 << 16
# Contexts are split so that none accounts for more than this fraction of a shard's load.
_MAX_CONTEXT_SHARD_FRACTION = 1 / 8
_MAX_SPLIT_CONTEXTS = 1 << 20


class Bigrams(NamedTuple):
    """The tokens in a chunk of texts, each with its preceding token and the index of its text."""

    contexts: np.ndarray
    words: np.ndarray
    owners: np.ndarray


def extract_bigrams(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Bigrams]]:
    """Yield chunks with their bigrams, ASCII-lowercasing each ``text`` and appending a boundary."""
    for chunk in split_batches(batches, _TEXT_BYTES_PER_CHUNK):
        token_hashes = [
            np.fromiter(
                map(xxhash.xxh3_64_intdigest, [*text.lower().split(), b""]), np.uint64
            )
            for text in chunk["text"].to_pylist()
        ]
        words = np.concatenate(token_hashes)
        text_indices = np.repeat(
            np.arange(len(token_hashes), dtype=np.int32), list(map(len, token_hashes))
        )
        yield chunk, Bigrams(np.roll(words, 1), words, text_indices)


@dataclass(frozen=True)
class Sharding:
    """Assigns bigrams to shards. Affects only load distribution, never results."""

    n_shards: int
    spread_contexts: np.ndarray
    widths: np.ndarray

    @classmethod
    def plan(cls, texts: DataFrame, shard_bytes: int) -> Self:
        """Plan shards of about ``shard_bytes`` of text each, sampling to detect frequent words."""
        [(total_bytes,)] = texts.agg(
            expr("coalesce(sum(octet_length(text) + 1), 1)")
        ).collect()
        parallelism = texts.sparkSession.sparkContext.defaultParallelism
        n_shards = math.ceil(
            max(
                total_bytes / shard_bytes,
                min(total_bytes / _MIN_SHARD_BYTES, parallelism),
            )
        )
        sample = texts.sample(
            min(n_shards * _SAMPLED_BYTES_PER_SHARD / total_bytes, 1.0), seed=0
        )
        top_words = (
            sample.mapInArrow(_extract_word_hashes, "word long")
            .groupBy("word")
            .count()
            .orderBy(desc("count"))
            .limit(
                min(round(n_shards / _MAX_CONTEXT_SHARD_FRACTION), _MAX_SPLIT_CONTEXTS)
            )
            .toArrow()
        )
        words = top_words["word"].to_numpy().view(np.uint64)
        counts = top_words["count"].to_numpy()
        salt_counts = np.ceil(
            counts / max(counts.sum(), 1) * n_shards / _MAX_CONTEXT_SHARD_FRACTION
        ).clip(1, n_shards)
        order = np.argsort(words)
        return cls(n_shards, words[order], salt_counts[order].astype(np.uint64))

    def home_of(self, words: np.ndarray) -> np.ndarray:
        """Return the shard that stores each word's totals."""
        return self._narrow(hash_uint64(words))

    def shard_of(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return the shard of each bigram."""
        salt_counts = np.append(self.widths, np.uint64(1))[
            find(self.spread_contexts, contexts)
        ]
        return self._narrow(contexts % self.n_shards + words % salt_counts)

    def contexts_spread_to(self, shard: int) -> np.ndarray:
        """Return frequent contexts that can map to a shard, even if it has no bigrams for them."""
        first_shards = (self.spread_contexts % self.n_shards).astype(np.int64)
        return self.spread_contexts[
            (shard - first_shards) % self.n_shards < self.widths
        ]

    def _narrow(self, values: np.ndarray) -> np.ndarray:
        return (values % self.n_shards).astype(np.min_scalar_type(self.n_shards))


def group_by_shard(shards: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices that stably sort by shard, the group bounds, and each group's shard."""
    order = np.argsort(shards, kind="stable")
    bounds = find_run_boundaries(shards[order])
    return order, bounds, shards[order[bounds[:-1]]].astype(np.int32)


def _extract_word_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, bigrams in extract_bigrams(batches):
        yield pa.record_batch({"word": bigrams.words.view(np.int64)})
