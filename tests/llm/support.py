"""Synthetic corpora and shared helpers for the LLM tests."""

import random
import re
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

VOCABULARY = [
    "".join(parts)
    for parts in product(["ba", "ko", "mi", "ren", "tu", "sal", "e"], repeat=3)
]

# Column names the operators use internally, added to test inputs to catch name collisions.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "id",
    "member",
    "fingerprint",
    "label",
    "site",
    "lines",
    "kept",
    "size",
    "rank",
    "count",
    "copies",
    "weight",
    "length",
    "score",
    "digest",
    "keys",
    "host",
    "leaf",
    "vector",
    "block",
    "_hash",
    "_salt",
    "_slice",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "É é\u00a0x \U0001f600\x00\x1c",
    "a\r\nb\n\n",
]


def prose(rng: random.Random, n_words: int) -> str:
    weights = [1 / rank for rank in range(1, len(VOCABULARY) + 1)]
    return " ".join(rng.choices(VOCABULARY, weights, k=n_words))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_words(text: str | None) -> list[str]:
    return split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def documents(spark: SparkSession, records: list[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text[, source])`` tuples and add conflicting columns."""
    padded = [(*record, None)[:3] for record in records]
    return with_conflicting_columns(
        create_df(spark, "doc_id long, text string, source string", padded)
    )


def sort_records(records) -> list[tuple]:
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )
