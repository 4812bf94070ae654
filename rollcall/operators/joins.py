"""Skew-aware joins for data with hot keys, such as a popular feed, a common word or a hub vertex.

The lookup table is broadcast if its estimated size is below the limit. Otherwise a shuffle join is
used, with each hot key salted across tasks in proportion to its share of the rows.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property
from typing import Literal, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    StringType,
    TimestampType,
)

from rollcall.session import shuffle_partitions
from rollcall.storage.workspace import cached, checkpoint

# A selective join is an inner join where most rows have no match, e.g. tokens against entity names.
JoinType = Literal["inner", "left", "selective"]

BROADCAST_LIMIT_SETTING = "spark.rollcall.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 128 << 20

SAMPLE_FRACTION = 0.01
# Hot keys are stored as 64-bit hashes, so the list takes a few megabytes at most.
FREQUENT_KEYS = 100_000

_FIXED_WIDTH_TYPES = (BooleanType, DateType, NumericType, TimestampType)
_BYTES_PER_ROW = 32
_BYTES_PER_FIELD = 16
_UNHASHABLE = re.compile(r"\bmap<|\bvariant\b")


def broadcast_limit(spark: SparkSession) -> int:
    """Return the size in bytes below which a table may be broadcast."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def numeric_table_fits_broadcast(
    spark: SparkSession, n_rows: int, n_columns: int
) -> bool:
    """Return whether a numeric table of the given shape is small enough to broadcast."""
    return n_rows * (_BYTES_PER_ROW + _BYTES_PER_FIELD * n_columns) < broadcast_limit(
        spark
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Estimate a DataFrame's size in one pass and return whether it can be broadcast."""
    size_exprs = [f"{_BYTES_PER_ROW + _BYTES_PER_FIELD * len(df.columns)}L"] + [
        f"coalesce(octet_length(CAST(`{field.name}` AS string)), 0)"
        for field in df.schema
        if not isinstance(field.dataType, _FIXED_WIDTH_TYPES)
    ]
    [(size_bytes,)] = df.selectExpr(
        f"coalesce(sum({' + '.join(size_exprs)}), 0)"
    ).collect()
    return size_bytes < broadcast_limit(df.sparkSession)


def sample_rows(df: DataFrame) -> DataFrame:
    """Sample enough rows to detect the hot keys of a large table."""
    return df.sample(SAMPLE_FRACTION, seed=0)


class SkewedRows:
    """A DataFrame that may be skewed on ``key``, prepared for repeated joins on that key.

    ``sample`` is used to detect hot keys. Pass one if it is cheaper than sampling ``df``, or if
    ``df`` is streaming. It affects only how the work is distributed, never the result.
    """

    def __init__(self, df: DataFrame, key: str, sample: DataFrame | None = None):
        self._rows = df
        self._key = key
        self._sample = sample
        self._pinned: DataFrame | None = None

    @contextmanager
    def pinned(self) -> Iterator[Self]:
        """Cache the salted, sorted rows so joins in this context shuffle only the lookup table."""
        keys = (self._key, "_salt")
        partitioned = (
            self._salted_rows(self._salts)
            .repartition(*keys)
            .sortWithinPartitions(*keys)
        )
        with cached(partitioned) as self._pinned:
            yield self

    def join(
        self, lookup: DataFrame, how: JoinType = "inner", small: bool | None = None
    ) -> DataFrame:
        """Join with a lookup table that has few rows per key.

        ``lookup`` is scanned first to estimate its size, so it should be materialized or cheap to
        compute. Pass ``small`` to skip the scan if you already know whether it can be broadcast.
        """
        if small is None:
            small = fits_broadcast(lookup)
        spark_how = "left" if how == "left" else "inner"
        if small:
            return self._broadcast_join(lookup, spark_how)
        if self._rows.isStreaming and self._sample is None:
            return self._rows.join(lookup, self._key, spark_how)
        salt_counts = (
            self._salts_if_present(lookup) if how == "selective" else self._salts
        )
        return self._salted_join(lookup, spark_how, salt_counts)

    def _broadcast_join(self, lookup: DataFrame, how: str) -> DataFrame:
        if lookup.schema[self._key].dataType != StringType():
            return self._rows.join(broadcast(lookup), self._key, how)
        # Join on the hash: Spark looks up numbers several times faster than strings. The strings
        # are still compared, inside coalesce so the optimizer doesn't add them to the join key.
        left, right = col(self._key), col("_key")
        condition = (xxhash64(left) == xxhash64(right)) & coalesce(
            left == right, lit(False)
        )
        renamed = broadcast(lookup.withColumnRenamed(self._key, "_key"))
        return self._rows.join(renamed, condition, how).drop("_key")

    @cached_property
    def _salts(self) -> DataFrame:
        """The number of salt buckets for each of the most frequent keys in the sample."""
        sample = sample_rows(self._rows) if self._sample is None else self._sample
        counts = sample.groupBy(xxhash64(self._key).alias("_hash")).count()
        hot_keys = checkpoint(counts.orderBy(desc("count")).limit(FREQUENT_KEYS))
        n_tasks = shuffle_partitions(sample.sparkSession)
        rows_per_task = (hot_keys.agg(F.sum("count")).first()[0] or 1) / n_tasks
        return hot_keys.select(
            "_hash", ceil(col("count") / rows_per_task).alias("_salts")
        )

    def _salts_if_present(self, lookup: DataFrame) -> DataFrame:
        """Give hot keys missing from ``lookup`` zero buckets, to drop them before the shuffle."""
        hashes = lookup.select(xxhash64(self._key).alias("_hash"))
        matched = hashes.join(broadcast(self._salts), "_hash")
        combined = matched.unionByName(self._salts.withColumn("_salts", lit(0)))
        return checkpoint(
            combined.groupBy("_hash").agg(F.max("_salts").alias("_salts"))
        )

    def _salted_join(
        self, lookup: DataFrame, how: str, salt_counts: DataFrame
    ) -> DataFrame:
        salted = (
            self._salted_rows(salt_counts) if self._pinned is None else self._pinned
        )
        salt = explode(sequence(lit(0), col("_salts") - 1)).alias("_salt")
        replicated = self._with_salts(lookup, salt_counts).select(*lookup.columns, salt)
        return salted.join(replicated.hint("merge"), [self._key, "_salt"], how).drop(
            "_salt"
        )

    def _salted_rows(self, salt_counts: DataFrame) -> DataFrame:
        # Hashing the content spreads the rows of one partition; adding the partition id also
        # spreads identical rows from different partitions. Both are stable across task retries.
        hashable_cols = [
            name for name, dtype in self._rows.dtypes if not _UNHASHABLE.search(dtype)
        ]
        bucket = pmod(xxhash64(spark_partition_id(), *hashable_cols), col("_salts"))
        salt = when(col("_salts") > 1, bucket).otherwise(0).alias("_salt")
        return self._with_salts(self._rows, salt_counts).select(
            *self._rows.columns, salt
        )

    def _with_salts(self, df: DataFrame, salt_counts: DataFrame) -> DataFrame:
        hashed = df.withColumn("_hash", xxhash64(self._key))
        overrides = broadcast(salt_counts.filter("_salts != 1"))
        salted = hashed.join(overrides, "_hash", "left").fillna({"_salts": 1})
        return salted.filter("_salts > 0")


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    how: JoinType = "inner",
    small: bool | None = None,
    sample: DataFrame | None = None,
) -> DataFrame:
    """Join possibly skewed data with a lookup that has few rows per key; see ``SkewedRows``."""
    return SkewedRows(df, key, sample).join(lookup, how, small)
