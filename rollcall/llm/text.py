"""Word-splitting rules and helpers for running Python UDFs on text columns.

Words are delimited by ASCII whitespace. Executor code processes texts as UTF-8 bytes because
``bytes.split`` uses exactly those delimiters and ``bytes.lower`` changes only A to Z.
"""

from collections.abc import Callable, Hashable, Iterator
from string import ascii_lowercase, ascii_uppercase
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    btrim,
    coalesce,
    lit,
    regexp_count,
    translate,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from rollcall.llm.arrays import split_by_size

WORD = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = " \t\n\v\f\r"

SMALL_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20)}


def prefer_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a limit.

    The default batch of 10,000 documents uses hundreds of megabytes of buffers per task.
    """
    for name, value in SMALL_BATCHES.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def count_words(text: Column | str) -> Column:
    """Count the words in a text, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD)), lit(0)).cast("long")


def lower_ascii(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def strip(text: Column) -> Column:
    """Trim leading and trailing ASCII whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def encode_utf8(text: Column | str) -> Column:
    """Encode a text as UTF-8, returning empty bytes for null."""
    return coalesce(text, lit("")).cast("binary")


def code_points(text: str) -> np.ndarray:
    """Return an array of Unicode code points, one per character."""
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")


def apply_text_udf(
    function: Callable[[bytes], Any], return_type: str, text: Column | str
) -> Column:
    """Apply a function to each text's UTF-8 bytes as an Arrow UDF, treating null as empty."""
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    @arrow_udf(data_type)
    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.array([function(value.as_py()) for value in texts], arrow_type)

    # Mark the UDF nondeterministic so the optimizer does not duplicate it into filters.
    return process_batch.asNondeterministic()(encode_utf8(text))


def split_batches(
    batches: Iterator[pa.RecordBatch], n_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about ``n_bytes`` of ``text`` each."""
    for batch in batches:
        for chunk in split_by_size(
            pc.binary_length(batch["text"]).to_numpy() + 1, n_bytes
        ):
            yield batch[chunk]
    # Python workers outlive their tasks and would otherwise hold freed Arrow buffers while idle.
    pa.default_memory_pool().release_unused()


class MemoCache(dict):
    """Memoization cache for a single-argument function. Evicts all entries when full."""

    def __init__(self, function: Callable[[Any], Any], capacity: int = 400_000):
        super().__init__()
        self._function = function
        self._capacity = capacity

    def __missing__(self, key: Hashable) -> Any:
        if len(self) >= self._capacity:
            self.clear()
        result = self[key] = self._function(key)
        return result
