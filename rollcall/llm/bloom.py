"""Exact set membership over a known universe of keys, using a Bloom filter cascade.

The first level contains the member keys. The second contains the first level's false positives,
the third the members that pass the second, and so on until a level has no false positives
(Larisch et al., 2017). A key is a member if it passes an odd number of consecutive levels.

Keys are represented by a 128-bit ``digest``. Each level's bits are aggregated across the cluster.
"""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, expr, lit, struct, xxhash64

from rollcall.llm.arrays import hash_uint64
from rollcall.storage.workspace import materialize, release

# Each level costs a round of Spark jobs, so prefer a low false positive rate over minimal size.
_MIN_HASHES = 8
_MAX_HASHES = 40
# The first level uses 1.44 bits per hash and yields no more false positives than it has keys.
MAX_BYTES_PER_KEY = 10


def digest(key: Column) -> Column:
    """Return the 128-bit hash that represents a key in a cascade."""
    return struct(xxhash64(key).alias("low"), xxhash64(lit(1), key).alias("high"))


@dataclass(frozen=True)
class _LevelSpec:
    """The size and hash functions of one cascade level."""

    depth: int
    n_words: int
    n_hashes: int

    def bits_of(self, digests: pa.StructArray) -> np.ndarray:
        low, high = (half.to_numpy().view(np.uint64) for half in digests.flatten())
        seeds = hash_uint64(hash_uint64(low, self.depth) ^ high)
        hashes = [hash_uint64(seeds, salt) for salt in range(self.n_hashes)]
        return (np.array(hashes) % np.uint64(64 * self.n_words)).astype(np.int64)


@dataclass(frozen=True)
class BloomCascade:
    """A membership filter that is exact for the keys it was built on but may misclassify others."""

    spark: SparkSession
    levels: list[tuple[_LevelSpec, np.ndarray]]

    @classmethod
    def build(
        cls, members: DataFrame, universe: DataFrame, n_hashes: int | None = None
    ) -> Self:
        """Build from two ``digest`` DataFrames. ``universe`` may contain duplicates and members.

        The universe is scanned, but only keys that pass the first level are shuffled. The result
        uses at most ``MAX_BYTES_PER_KEY`` per member; the caller must ensure it can be broadcast.
        ``n_hashes`` overrides the hash count that each level otherwise derives from the key counts.
        """
        spark, levels = members.sparkSession, []
        included = materialize(members.distinct())
        excluded = universe.select("digest")
        n_included = included.count()
        n_excluded = excluded.count()
        while n_included:
            required_hashes = (n_excluded // n_included).bit_length()
            level_hashes = n_hashes or min(
                max(required_hashes, _MIN_HASHES), _MAX_HASHES
            )
            spec = _LevelSpec(
                len(levels),
                math.ceil(n_included * level_hashes / math.log(2) / 64),
                level_hashes,
            )
            levels.append((spec, _build_bit_array(spec, included)))
            matches = excluded.filter(cls(spark, levels[-1:]).holds(array("digest"))[0])
            false_positives = materialize(
                matches.distinct().join(included, "digest", "left_anti")
            )
            release(excluded)
            included, excluded = false_positives, included
            n_included, n_excluded = false_positives.count(), n_included
        release(included, excluded)
        return cls(spark, levels)

    def holds(self, digests: Column) -> Column:
        """Test each digest in an array column for membership."""
        specs = [spec for spec, _ in self.levels]
        broadcast_bit_arrays = self.spark.sparkContext.broadcast(
            [bit_array for _, bit_array in self.levels]
        )

        @arrow_udf("array<boolean>")
        def in_cascade(digest_lists: pa.Array) -> pa.Array:
            keys = digest_lists.flatten()
            is_member = np.zeros(len(keys), bool)
            active_indices = np.arange(len(keys))
            for spec, bit_array in zip(specs, broadcast_bit_arrays.value):
                bits = spec.bits_of(keys.take(active_indices))
                active_indices = active_indices[
                    (bit_array[bits // 64] >> bits % 64 & 1).all(axis=0)
                ]
                is_member[active_indices] ^= True
            return pa.ListArray.from_arrays(
                pc.subtract(digest_lists.offsets, digest_lists.offsets[0]), is_member
            )

        return in_cascade.asNondeterministic()(digests)


def _build_bit_array(spec: _LevelSpec, keys: DataFrame) -> np.ndarray:
    bits = keys.mapInArrow(
        lambda batches: (
            pa.record_batch({"bit": spec.bits_of(b[0]).ravel()}) for b in batches
        ),
        "bit long",
    )
    nonzero_words = (
        bits.groupBy(expr("bit div 64"))
        .agg(expr("bit_or(shiftleft(1L, CAST(bit % 64 AS int)))"))
        .toArrow()
    )
    bit_array = np.zeros(spec.n_words, np.int64)
    bit_array[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
    return bit_array
