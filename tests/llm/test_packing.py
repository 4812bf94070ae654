"""Tests that check packing plans against known bounds and sequences against the tokenizer."""

import os
import random
from bisect import bisect_left, insort
from collections import Counter
from itertools import combinations_with_replacement
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rollcall.llm.packing import assemble_sequences, pack_documents
from rollcall.llm.packing_plan import (
    plan_sequences,
    price_configurations,
    solve_relaxation,
)
from rollcall.llm.queries import default_tokenizer
from rollcall.llm.tokenization import Encoder, pack_ids
from tests.llm.support import EDGE_CASE_TEXTS, documents, sort_records, prose
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoders(request):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], request.param).read_text("utf-8")
    encoder = Encoder(tokenizer_json)
    assert encoder.goes_by_word == request.param.startswith("word")
    return Tokenizer.from_str(tokenizer_json), encoder


def best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


TEXT_FRAGMENTS = [
    *" \t\n\x0b\x0c\r\x1c\x85\xa0.,!'1aZÉßÿΣİ\u0301",
    "'s",
    "<|endoftext|>",
    "Word",
    "日本",
]


@settings(deadline=None, max_examples=500, database=None)
@given(
    st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=2), max_size=12).map(
        "".join
    )
)
def test_per_word_encoding_matches_tokenizer_ids(encoders, text):
    tokenizer, encoder = encoders
    expected = pack_ids(tokenizer.encode(text, add_special_tokens=False).ids)
    texts = pa.array(["skipped", text, "", text]).slice(1)
    assert encoder.encode(texts).to_pylist() == [expected, b"", expected]


@settings(deadline=None, max_examples=40, database=None)
@given(st.lists(st.sampled_from([0, 0, 1, 2, 7, 10**10]), min_size=1, max_size=24))
def test_plan_allocates_exactly_one_slot_per_piece(counts):
    plan = plan_sequences(np.array([0, *counts]), rounds=5)
    slot_counts = Counter()
    for configuration, n_sequences in plan.items():
        assert sum(configuration) <= len(counts) and n_sequences > 0
        for length in configuration:
            slot_counts[length] += n_sequences
    assert slot_counts == Counter(dict(enumerate(counts, 1)))


def test_pricing_matches_brute_force():
    rng = np.random.default_rng(0)
    lengths = (2, 3, 5, 7, 11)
    prices = rng.random(14) * np.arange(14)
    demand = np.isin(np.arange(14), lengths).astype(int)
    feasible_configs = [
        c
        for n in range(7)
        for c in combinations_with_replacement(lengths, n)
        if sum(c) <= 13
    ]

    for length, config in zip(
        lengths, price_configurations(prices, demand, 0, rng), strict=True
    ):
        max_price = max(prices[list(c)].sum() for c in feasible_configs if length in c)
        assert prices[list(config)].sum() == pytest.approx(max_price)


def test_linear_program_outperforms_best_fit_decreasing():
    # Johnson's worst case: best-fit decreasing uses 11 sequences for every 9 in the optimum.
    demand = np.zeros(101, np.int64)
    demand[[51, 27, 26, 23]] = 6000, 6000, 6000, 12000

    assert sum(solve_relaxation(demand).values()) == pytest.approx(9000, rel=0.01)
    assert plan_sequences(demand).total() <= 9090


def test_sequences_contain_every_token_once_and_are_nearly_full(any_spark):
    rng, capacity = random.Random(0), 64
    texts = [prose(rng, int(rng.expovariate(0.1))) for _ in range(400)]
    records = list(
        enumerate([*texts, *EDGE_CASE_TEXTS, prose(rng, 20_000), "a " * 63, "a " * 64])
    )
    records += [records[0]] * 200 + [(None, "no id")]
    tokenizer = Tokenizer.from_file(default_tokenizer())
    expected = []
    for doc_id, text in records:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            piece_tokens = ids[start : start + capacity]
            expected.append(
                (doc_id, piece_index, start, len(piece_tokens), pack_ids(piece_tokens))
            )

    packed_df = pack_documents(
        documents(any_spark, records).repartition(3), default_tokenizer(), capacity
    )
    sequences = {
        seq_id: ids
        for seq_id, ids, _ in collect_sorted_rows(assemble_sequences(packed_df))
    }
    pieces = collect_sorted_rows(packed_df)

    assert sort_records(row[:5] for row in pieces) == sort_records(expected)
    assert len({row[5:] for row in pieces}) == len(pieces)
    assert all(
        sequences[seq_id].startswith(ids, 4 * offset)
        for *_, ids, seq_id, offset in pieces
    )
    assert max(map(len, sequences.values())) == 4 * capacity
    assert len(sequences) <= 1.002 * best_fit_decreasing(
        [row[3] for row in expected], capacity
    )
