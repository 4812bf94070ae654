"""Tests for SimHash near-duplicate detection, checked against brute force."""

import random

import numpy as np
import pytest
import xxhash

from rollcall.llm.simhash import (
    drop_near_duplicates,
    near_duplicate_groups,
    find_spanning_edges,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    sort_records,
    lower_words,
    prose,
)
from tests.support import create_df, collect_sorted_rows


def simhash(text: str | None) -> int:
    words = lower_words(text)
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    set_bits = (
        bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )
    return sum(-(1 << 63) if bit == 63 else 1 << bit for bit in set_bits)


def find_hamming_pairs(
    fingerprints: list[int], max_distance: int
) -> list[tuple[int, int]]:
    values = np.array(fingerprints, np.int64)
    return [
        (value, other)
        for value in fingerprints
        for other in values[
            np.bitwise_count((values ^ value).view(np.uint64)) <= max_distance
        ].tolist()
    ]


def connected_components(
    vertices: list[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    parents = {vertex: vertex for vertex in vertices}

    def find_root(vertex: int) -> int:
        while parents[vertex] != vertex:
            vertex = parents[vertex]
        return vertex

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {vertex: find_root(vertex) for vertex in vertices}


def test_groups_match_brute_force_on_edge_case_rows(any_spark):
    rng = random.Random(0)
    originals = [prose(rng, 400) for _ in range(8)]
    variants = [
        f"{text.upper()} {prose(rng, n)}" for text in originals for n in range(0, 24, 3)
    ]
    records = list(
        enumerate([*EDGE_CASE_TEXTS, *variants, *originals, prose(rng, 30_000)], -3)
    )
    records += [records[10]] * 40 + [
        (None, originals[0]),
        (None, "all alone"),
        (7, "the same id"),
    ]

    fingerprints = [simhash(text) for _, text in records]
    components = connected_components(fingerprints, find_hamming_pairs(fingerprints, 4))
    members = [
        (doc_id, components[value])
        for (doc_id, _), value in zip(records, fingerprints)
        if doc_id is not None
    ]
    expected = [
        (
            doc_id,
            value,
            min(
                (member_id for member_id, root in members if root == components[value]),
                default=None,
            ),
        )
        for (doc_id, _), value in zip(records, fingerprints)
    ]
    assert len(set(components.values())) < len(components) - 10
    assert collect_sorted_rows(
        near_duplicate_groups(documents(any_spark, records))
    ) == sort_records(expected)


@pytest.mark.parametrize(
    "n_random, distance, block_size", [(17_000, 4, 16), (300, 7, 512), (300, 1, 4)]
)
def test_posting_list_intersection_and_tiling_preserve_components(
    spark, n_random, distance, block_size
):
    rng = random.Random(distance)
    fingerprints = [rng.getrandbits(64) for _ in range(n_random)]
    for value in fingerprints[:300]:
        # Worst case: each differing bit is in a separate byte.
        for n_bits in (distance, distance + 1):
            flip_mask = sum(
                1 << 8 * byte + rng.randrange(8)
                for byte in rng.sample(range(8), n_bits)
            )
            fingerprints.append(value ^ flip_mask)
    fingerprints += [fingerprints[0] ^ rng.getrandbits(20) for _ in range(200)]
    fingerprints = sorted({value - 2**63 for value in fingerprints})

    fingerprints_df = create_df(
        spark, "fingerprint long", [(value,) for value in fingerprints]
    )
    edges = collect_sorted_rows(
        find_spanning_edges(fingerprints_df, distance, block_size)
    )
    assert connected_components(fingerprints, edges) == connected_components(
        fingerprints, find_hamming_pairs(fingerprints, distance)
    )


def test_deduplication_keeps_one_row_per_group_with_all_columns(any_spark):
    a, b, c, d = (prose(random.Random(seed), 200) for seed in range(4))
    records = [
        (None, a),
        (5, a),
        (2, a),
        (2, a),
        (2, b),
        (None, c),
        (None, c),
        (8, None),
        (9, ""),
        (3, d),
    ]
    deduplicated_df = drop_near_duplicates(documents(any_spark, records))

    assert collect_sorted_rows(deduplicated_df) == collect_sorted_rows(
        documents(any_spark, [(2, a), (2, b), (None, c), (8, None), (3, d)])
    )


def test_rejects_hamming_distance_above_seven(spark):
    with pytest.raises(ValueError, match="0 to 7"):
        find_spanning_edges(spark.range(1).toDF("fingerprint"), 8)
