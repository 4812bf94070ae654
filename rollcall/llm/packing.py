"""Pack tokenized documents into training sequences, splitting only those that exceed the capacity.

The corpus is tokenized once. Only the histogram of piece lengths is collected to the driver, where
it is used to build a global packing plan (see ``packing_plan``). Pieces of equal length are
interchangeable, so the n-th piece of each length maps directly to the n-th slot without a sort.
"""

from collections import Counter
from collections.abc import Iterator
from functools import partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    lit,
    make_valid_utf8,
    sort_array,
    spark_partition_id,
    struct,
    zeroifnull,
)

from rollcall.llm.packing_plan import Configuration, plan_sequences
from rollcall.llm.text import split_batches
from rollcall.llm.tokenization import BYTES_PER_ID, Encoder, pack_ids
from rollcall.operators.joins import lookup_join
from rollcall.storage.workspace import materialize

_TEXT_BYTES_PER_CHUNK = 1 << 20
_PIECE_TYPE = pa.struct(
    {"owner": "int32", "piece": "int32", "turn": "int64", "ids": "binary"}
)


class _SlotRange(NamedTuple):
    """The range of slots for one piece length across all sequences of a configuration."""

    length: int
    first_slot: int
    end_slot: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    capacity: int = 2048,
    end_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Assign each document piece to a position in a sequence of at most ``capacity`` tokens.

    Documents are tokenized, terminated with ``end_id`` and split only if longer than ``capacity``.
    Each output row has the document id, the zero-based ``piece`` index, its ``start`` in the
    document, its ``length``, its ``ids`` as little-endian 32-bit integers, its ``sequence_id`` and
    its ``offset`` in that sequence. Pieces within a sequence are contiguous.

    Null or blank text produces only the end token. Duplicate rows are packed separately, as source
    mixing requires, and so are rows with null ids. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError(f"a sequence holds at least one token, not {capacity}")
    text = make_valid_utf8(coalesce(text_column, lit("")))
    id_type = documents.schema[id_column].dataType.simpleString()
    pieces = materialize(
        documents.select(col(id_column).alias("id"), text.alias("text"))
        .mapInArrow(
            partial(
                _tokenize_and_split,
                Path(tokenizer_file).read_text("utf-8"),
                capacity,
                end_id,
            ),
            f"id {id_type}, piece int, turn long, ids binary",
        )
        .withColumn("length", expr(f"octet_length(ids) div {BYTES_PER_ID}"))
        .withColumn("task", spark_partition_id()),
        compression="zstd",
    )
    length_window = Window.partitionBy("length").orderBy("task")
    preceding = length_window.rowsBetween(Window.unboundedPreceding, -1)
    partition_counts = materialize(
        pieces.groupBy("length", "task")
        .count()
        .withColumn("n_earlier", zeroifnull(F.sum("count").over(preceding)))
    )
    demand = np.zeros(capacity + 1, np.int64)
    for length, n_pieces in partition_counts.groupBy("length").sum("count").collect():
        demand[length] = n_pieces
    slot_ranges = documents.sparkSession.createDataFrame(
        _build_slot_ranges(plan_sequences(demand))
    )

    join_key = expr(f"task * {capacity}L + length").alias("share")
    with_offsets = lookup_join(
        pieces.select("*", join_key),
        partition_counts.select(join_key, "n_earlier"),
        "share",
    )
    return (
        with_offsets.withColumn("slot", col("n_earlier") + col("turn"))
        # Safe to broadcast: the number of configurations and slot ranges depends only on capacity.
        .join(broadcast(slot_ranges), "length")
        .filter("first_slot <= slot AND slot < end_slot")
        .select(
            col("id").alias(id_column),
            "piece",
            expr(f"piece * {capacity}L AS start"),
            "length",
            "ids",
            expr(
                "first_sequence + (slot - first_slot) div per_sequence AS sequence_id"
            ),
            expr(
                "first_offset + (slot - first_slot) % per_sequence * length AS offset"
            ),
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with concatenated ``ids`` and piece start ``offsets``."""
    pieces = sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    sequences = packed.groupBy("sequence_id").agg(pieces)
    return sequences.select(
        "sequence_id", ids.alias("ids"), col("pieces.offset").alias("offsets")
    )


def _tokenize_and_split(
    tokenizer: str, capacity: int, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Tokenize and split documents. ``turn`` indexes pieces of equal length within a partition."""
    encoder = Encoder(tokenizer)
    end_token = pack_ids([end_id])
    max_bytes = capacity * BYTES_PER_ID
    length_counts: Counter[int] = Counter()
    for chunk in split_batches(batches, _TEXT_BYTES_PER_CHUNK):
        pieces = []
        for row_index, encoded in enumerate(encoder.encode(chunk["text"])):
            document = encoded.as_py() + end_token
            for piece_index, start in enumerate(range(0, len(document), max_bytes)):
                ids = document[start : start + max_bytes]
                pieces.append((row_index, piece_index, length_counts[len(ids)], ids))
                length_counts[len(ids)] += 1
        row_indices, *columns = pa.array(pieces, _PIECE_TYPE).flatten()
        yield pa.record_batch(
            [chunk["id"].take(row_indices), *columns], ["id", "piece", "turn", "ids"]
        )


def _build_slot_ranges(plan: Counter[Configuration]) -> pa.Table:
    """Number the slots for each piece length, with one contiguous range per configuration."""
    slot_ranges, n_sequences = [], 0
    n_slots: Counter[int] = Counter()
    for configuration, n_uses in plan.items():
        offset = 0
        for length, per_sequence in Counter(configuration).items():
            first_slot = n_slots[length]
            n_slots[length] += per_sequence * n_uses
            slot_ranges.append(
                _SlotRange(
                    length,
                    first_slot,
                    n_slots[length],
                    n_sequences,
                    per_sequence,
                    offset,
                )
            )
            offset += per_sequence * length
        n_sequences += n_uses
    columns = np.array(slot_ranges, np.int64).reshape(-1, len(_SlotRange._fields)).T
    return pa.table(list(columns), list(_SlotRange._fields))
