"""Test graph algorithms, co-occurrence counts and the similarity join against brute force."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from rollcall.operators import graphs, network, similarity
from rollcall.operators.frequent_sets import frequent_term_sets
from rollcall.operators.matching import Matcher
from rollcall.operators.similarity import generate_candidate_pairs, similar_feeds
from tests.support import entries, create_df, post, collect_sorted_rows, create_input_df


def make_posts_and_matcher(spark, baskets: list[list[str]]):
    """Return one post per basket of names, each in its own feed, and a matcher for the names."""
    posts = [post(i, " ".join(names), feed_id=i) for i, names in enumerate(baskets)]
    dictionary = entries(*sorted({name for names in baskets for name in names}))
    return create_input_df(spark, "posts", posts), Matcher(
        create_input_df(spark, "gazetteer", dictionary)
    )


def collect_components(labeled_rows: list[tuple]) -> list[set]:
    groups = defaultdict(set)
    for member, label, *_ in labeled_rows:
        groups[label].add(member)
    return sorted(groups.values(), key=min)


def test_pagerank_matches_exact_solution_on_star_chain_and_isolated_pair(any_spark):
    edges = [(0, leaf, leaf**3) for leaf in range(1, 40)]
    edges += [(40, 41, 1), (41, 42, 1000), (42, 43, 1), (44, 45, 7)]
    weights = np.zeros((46, 46))
    for a, b, weight in edges:
        weights[a, b] = weights[b, a] = weight
    expected = np.linalg.solve(
        np.eye(46) - 0.85 * weights / weights.sum(0), np.full(46, 0.15 / 46)
    )

    result = collect_sorted_rows(
        graphs.pagerank(create_df(any_spark, "a long, b long, weight long", edges))
    )
    assert [degree for _, degree, _ in result] == list((weights > 0).sum(0))
    assert [score for _, _, score in result] == pytest.approx(list(expected), rel=1e-8)


def test_connected_components_of_long_chains(spark):
    ids = random.Random(0).sample(range(10**6), 1500)
    chains = [ids[:1000], ids[1000:1498], ids[1498:]]
    edges = [edge for chain in chains for edge in zip(chain, chain[1:])]

    labels_df = graphs.connected_components(create_df(spark, "a long, b long", edges))
    assert collect_components(collect_sorted_rows(labels_df)) == sorted(
        map(set, chains), key=min
    )


def test_detects_communities_connected_by_hub_term(spark):
    rng = random.Random(0)
    topics = [[f"{topic}{i}" for i in range(12)] for topic in "abcd"]
    all_names = [name for names in topics for name in names]
    baskets = [["popular", *rng.sample(rng.choice(topics), 3)] for _ in range(400)]
    baskets += [rng.sample(all_names, 2) for _ in range(40)] + [all_names, ["solitary"]]

    result = collect_sorted_rows(
        network.term_communities(*make_posts_and_matcher(spark, baskets))
    )
    groups = [
        group - {"popular"}
        for group in collect_components(result)
        if group != {"popular"}
    ]
    assert groups == [*map(set, topics), {"solitary"}]
    assert {(label, size) for _, label, size in result} == {
        (min(group), len(group)) for group in collect_components(result)
    }


def test_tiling_preserves_pairs_for_posts_with_many_terms(spark):
    names = [f"n{i:03}" for i in range(420)]
    baskets = [names, names[100:], names[::2], names[-3:], names[-3:]]
    expected = Counter(pair for basket in baskets for pair in combinations(basket, 2))

    pairs_df = network.cooccurring_terms(
        *make_posts_and_matcher(spark, baskets), min_posts=1
    )
    assert len(names) ** 2 > 3 * network.PAIRS_PER_TILE
    assert {(a, b): n for a, b, n, *_ in collect_sorted_rows(pairs_df)} == expected


def test_frequent_sets_handle_post_containing_all_frequent_terms(spark):
    names = [f"n{i:03}" for i in range(900)]
    triples = [names[start : start + 3] for start in range(0, 900, 3)]
    expected = [
        (" ".join(subset), size, 5)
        for triple in triples
        for size in (2, 3)
        for subset in combinations(triple, size)
    ]
    assert collect_sorted_rows(
        frequent_term_sets(*make_posts_and_matcher(spark, triples * 4 + [names]))
    ) == sorted(expected)


@pytest.mark.parametrize("min_percent, min_shared", [(50, 5), (25, 1), (80, 2)])
def test_similar_feeds_matches_brute_force(spark, min_percent, min_shared):
    rng = random.Random(min_percent)
    names = [f"n{i}" for i in range(40)]
    weights = [1 / (i + 2) for i in range(40)]
    term_sets = [
        set(rng.choices(names, weights, k=rng.randint(1, 60))) for _ in range(200)
    ]
    term_sets += term_sets[:3] * 4 + [
        terms | set(rng.sample(names, 4)) for terms in term_sets[:40]
    ]
    expected = [
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(enumerate(term_sets), 2)
        if len(x & y) >= min_shared and 100 * len(x & y) >= min_percent * len(x | y)
    ]

    assert len(expected) > 30
    assert (
        collect_sorted_rows(
            similar_feeds(
                *make_posts_and_matcher(spark, term_sets), min_percent, min_shared
            )
        )
        == expected
    )


def test_candidate_pairs_scale_near_linearly_for_small_feeds_with_common_terms(spark):
    def count_candidate_pairs(n_feeds: int) -> int:
        rng = random.Random(0)
        weights = [1 / (i + 1) for i in range(300)]
        term_sets = (
            set(rng.choices(range(300), weights, k=12)) for _ in range(n_feeds)
        )
        ranked_terms = [
            (feed_id, str(term), rank, len(terms), [0, 0])
            for feed_id, terms in enumerate(term_sets)
            for rank, term in enumerate(sorted(terms, reverse=True), 1)
        ]
        schema = "feed_id long, term string, rank long, size long, bitmap array<long>"
        return generate_candidate_pairs(
            create_df(spark, schema, ranked_terms), min_percent=50, min_shared=5
        ).count()

    assert count_candidate_pairs(16_000) < 8 * count_candidate_pairs(4_000)


def generate_near_duplicate_feeds(sizes: list[int]) -> tuple[list[set], list[tuple]]:
    """Return a random term set per size, a near-duplicate of every fifth, and the similar pairs."""
    rng = random.Random(0)
    names = [f"n{i}" for i in range(1000)]
    term_sets = [set(rng.sample(names, size)) for size in sizes]
    term_sets += [
        terms | set(rng.sample(names, len(terms) * 3 // 4)) for terms in term_sets[::5]
    ]
    return term_sets, [
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(enumerate(term_sets), 2)
        if len(x & y) >= 5 and 2 * len(x & y) >= len(x | y)
    ]


def test_signatures_and_dissimilar_large_feed_pairs_are_not_materialized(
    spark, monkeypatch
):
    materialized_dfs = []
    materialize = similarity.materialize

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(similarity, "materialize", materialize_spy)
    term_sets, expected = generate_near_duplicate_feeds(list(range(100, 200)))

    assert (
        collect_sorted_rows(similar_feeds(*make_posts_and_matcher(spark, term_sets)))
        == expected
    )
    assert sum(df.count() for df in materialized_dfs if "x" in df.columns) <= 2 * len(
        expected
    )
    assert max(df.count() for df in materialized_dfs) <= sum(map(len, term_sets))


def test_tiling_and_chunking_preserve_similar_feed_pairs(spark, monkeypatch):
    monkeypatch.setattr(similarity, "_SIGNATURES_PER_GROUP", 60)
    monkeypatch.setattr(similarity, "_ROWS_AT_ONCE", 3)
    term_sets, expected = generate_near_duplicate_feeds([600, *range(5, 70)])

    assert len(expected) > 10
    assert (
        collect_sorted_rows(similar_feeds(*make_posts_and_matcher(spark, term_sets)))
        == expected
    )
