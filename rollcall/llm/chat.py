"""Format multimodal conversations (text, images, audio and documents) for training.

Turns are shuffled once and streamed through the template. A conversation normally becomes one row.
Very long ones are split at turn boundaries into *segments* built by different tasks, so no single
row or task has to hold the entire conversation.
"""

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, expr, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rollcall.llm.chat_template import PART_SCHEMA, ChatTemplate

_ROWS_AT_ONCE = 64
_SEGMENT_FIELDS = """
    segment struct<block long, piece int>, n_turns long, text string,
    loss_spans array<struct<start long, stop long>>,
    attachments array<struct<type string, uri string, position long, n_tokens long>>,
    attachment_tokens long
"""
_AUDIT_FIELDS = """
    n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long,
    n_attachments long, attachment_tokens long
"""


def text_parts(text: Column | str) -> Column:
    """Wrap a text column in a content array with a single text part."""
    return array(struct(lit("text"), text, *[lit(None)] * 5).cast(PART_SCHEMA))


def format_conversations(
    turns: DataFrame,
    parts: Column | str,
    template: ChatTemplate = ChatTemplate(),
    segment_turns: int = 1024,
    segment_chars: int = 1 << 20,
) -> DataFrame:
    """Format rows of ``conv_id, turn, role`` whose content is an array of ``PART_SCHEMA``.

    Returns ``conv_id``, ``segment`` (the sort key within a conversation), ``n_turns``, ``text``,
    ``loss_spans`` (the assistant's text), ``attachments`` (one per placeholder) and
    ``attachment_tokens`` (their total token count). Positions are zero-based code point offsets.
    A segment ends at each multiple of ``segment_turns``, or once it reaches ``segment_chars``.

    A null role, content or text is treated as empty. A part of unknown type is treated as a
    document if it has a URI, otherwise as text. Null turn numbers sort last, ties are broken by
    role and content, and duplicate rows are kept. Rows with a null ``conv_id`` form one
    conversation. Other columns are ignored.
    """
    base_cols = "conv_id", "turn", "role"
    content = turns.select(*base_cols, parts).toDF(*base_cols, "parts")
    last_block = lit(2**63 - 1)
    sorted_turns = (
        content.withColumn(
            "block", coalesce(expr(f"turn div {segment_turns}"), last_block)
        )
        .repartition("conv_id", "block")
        .sortWithinPartitions("conv_id", "block", "turn", "role", "parts")
    )
    return _map_partitions(
        sorted_turns,
        partial(_format_segments, template, segment_chars),
        _SEGMENT_FIELDS,
    )


def audit_conversations(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted conversations and return one row of counts and SHA-256 digests for each.

    ``turns_sha256`` covers role, ``\\n``, content and ``\\n`` of every turn, and ``loss_sha256``
    covers the unescaped text under the loss mask. Both can be recomputed from the source to verify
    that no data was lost.
    """
    sorted_segments = formatted.repartition("conv_id").sortWithinPartitions(
        "conv_id", "segment"
    )
    return _map_partitions(
        sorted_segments, partial(_audit_segments, template), _AUDIT_FIELDS
    )


@dataclass
class _Segment:
    template: ChatTemplate
    turns: list[str] = field(default_factory=list)
    length: int = 0
    loss_spans: list[tuple[int, int]] = field(default_factory=list)
    attachments: list[tuple] = field(default_factory=list)

    def add(self, role: str, parts: list) -> None:
        header = self.template.header(role)
        content, attachments = self.template.flatten(parts)
        start = self.length + len(header)
        attachments = [
            attachment._replace(position=start + attachment.position)
            for attachment in attachments
        ]
        if role == self.template.trained_role:
            starts = [start, *(attachment.end for attachment in attachments)]
            stops = [
                *(attachment.position for attachment in attachments),
                start + len(content),
            ]
            self.loss_spans += [
                span for span in zip(starts, stops) if span[0] < span[1]
            ]
        self.attachments += attachments
        self.turns.append(header + content + self.template.turn_end)
        self.length += len(self.turns[-1])

    def columns(self) -> tuple:
        n_tokens = sum(attachment.n_tokens for attachment in self.attachments)
        return (
            len(self.turns),
            "".join(self.turns),
            self.loss_spans,
            self.attachments,
            n_tokens,
        )


def _format_segments(
    template: ChatTemplate, max_chars: int, rows: Iterable[dict]
) -> Iterator[tuple]:
    for (conv_id, block), turns in groupby(rows, itemgetter("conv_id", "block")):
        segment_index, segment = 0, _Segment(template)
        for turn in turns:
            if segment.length >= max_chars:
                yield conv_id, (block, segment_index), *segment.columns()
                segment_index = segment_index + 1
                segment = _Segment(template)
            segment.add(turn["role"] or "", turn["parts"] or [])
        yield conv_id, (block, segment_index), *segment.columns()


def _audit_segments(template: ChatTemplate, rows: Iterable[dict]) -> Iterator[tuple]:
    for conv_id, segments in groupby(rows, itemgetter("conv_id")):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = n_chars = n_attachments = n_tokens = 0
        for segment in segments:
            for role, content in template.read_turns(segment["text"]):
                turns_hash.update(f"{role}\n{content}\n".encode())
                n_turns += 1
            for span in segment["loss_spans"]:
                loss_text = template.unescape(
                    segment["text"][span["start"] : span["stop"]]
                )
                loss_hash.update(loss_text.encode())
                loss_chars += len(loss_text)
            n_chars += len(segment["text"])
            n_attachments += len(segment["attachments"])
            n_tokens += segment["attachment_tokens"]
        digests = n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest()
        yield conv_id, *digests, n_chars, n_attachments, n_tokens


def _map_partitions(rows: DataFrame, transform: partial, fields_ddl: str) -> DataFrame:
    """Stream each partition in small batches through ``transform``, a generator of tuples."""
    schema = StructType([rows.schema["conv_id"], *StructType.fromDDL(fields_ddl)])
    row_type = pa.struct(to_arrow_schema(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = transform(
            row
            for batch in batches
            for start in range(0, batch.num_rows, _ROWS_AT_ONCE)
            for row in batch.slice(start, _ROWS_AT_ONCE).to_pylist()
        )
        while chunk := list(islice(results, _ROWS_AT_ONCE)):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, row_type))

    return rows.mapInArrow(process_partition, schema)
