"""Evaluate models on held-out annotations and on small synthetic datasets with known results."""

import random
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import GroupedData

from rollcall.learning import neighbours
from rollcall.learning.disambiguation import score_hits
from rollcall.learning.feed_subjects import cluster_feeds
from rollcall.learning.neighbours import nearest_neighbours
from rollcall.learning.related import related_terms
from rollcall.learning.tagger import tag_names
from rollcall.operators.matching import Matcher
from rollcall.plans import common_sql, curation_sql, models
from tests.support import (
    entries,
    create_df,
    post,
    read_records,
    collect_sorted_rows,
    run_sql,
    create_input_df,
    get_token_set,
)


def extract_annotations(posts: list[dict]) -> set[tuple]:
    return {
        (row["sample_id"], annotation["entity_type"], annotation["entity"].lower())
        for row in posts
        for annotation in row["marks"] or []
        if annotation and None not in annotation.values()
    }


@pytest.fixture(scope="module")
def held_out(sample_dir) -> dict[int, dict]:
    posts = read_records(sample_dir, "labeled_posts")
    return {row["sample_id"]: row for row in posts if row["holdout"]}


def test_true_mentions_score_higher_than_false_positives(spark, sample_dir, held_out):
    dictionary = read_records(sample_dir, "gazetteer")
    senses = {(entry["entity_type"], entry["entity"].lower()) for entry in dictionary}
    token_sets = {sample_id: get_token_set(row) for sample_id, row in held_out.items()}
    scored = collect_sorted_rows(models.mention_disambiguation(spark, sample_dir))

    assert [row[:3] for row in scored] == sorted(
        (sample_id, entity_type, term)
        for sample_id in token_sets
        for entity_type, term in senses
        if term in token_sets[sample_id]
    )
    annotations = extract_annotations(held_out.values())
    labeled = [row for row in scored if held_out[row[0]]["marks"] is not None]
    positive_scores = np.array([row[3] for row in labeled if row[:3] in annotations])
    negative_scores = np.array(
        [row[3] for row in labeled if row[:3] not in annotations]
    )
    assert (positive_scores[:, None] > negative_scores).mean() >= 0.95
    assert all(0 <= row[3] <= 1 for row in scored)


def test_tagger_meets_f1_threshold_on_held_out_posts(spark, sample_dir, held_out):
    tagged = collect_sorted_rows(models.entity_tagger(spark, sample_dir))
    annotations = extract_annotations(held_out.values())
    predictions = {row for row in tagged if held_out[row[0]]["marks"] is not None}

    assert (
        2 * len(predictions & annotations) / (len(predictions) + len(annotations))
        >= 0.9
    )
    assert any(" " in entity for _, _, entity in predictions & annotations)
    for sample_id, _, entity in tagged:
        fields = (held_out[sample_id]["title"], held_out[sample_id]["selftext"])
        assert any(entity in field.lower() for field in fields if field)


@pytest.mark.parametrize(
    "training", [[], [{"sample_id": 1, "title": "Ada", "marks": [None]}]]
)
def test_models_handle_training_data_without_annotations(spark, training):
    training_df = create_input_df(spark, "labeled_posts", training)
    posts_df = create_input_df(
        spark, "labeled_posts", [{"sample_id": 2, "selftext": "Ada"}, {"sample_id": 3}]
    )

    scored_df = score_hits(
        training_df, posts_df, create_input_df(spark, "gazetteer", entries("Ada"))
    )
    assert collect_sorted_rows(scored_df) == [(2, "Person", "ada", 0.0)]
    assert collect_sorted_rows(tag_names(training_df, posts_df)) == []


def test_tagger_finds_entity_at_end_of_long_text(spark):
    annotations = [{"entity_type": "Person", "entity": "Ada Day-Lewis"}]
    training = [
        {"sample_id": 1, "selftext": "we met Ada Day-Lewis there", "marks": annotations}
    ] * 20
    text = "there " * 20_000 + "a-" * 20_000 + " we met Ada Day-Lewis."
    tagged_df = tag_names(
        create_input_df(spark, "labeled_posts", training),
        create_input_df(spark, "labeled_posts", [{"sample_id": 2, "selftext": text}]),
    )
    assert collect_sorted_rows(tagged_df) == [(2, "Person", "ada day-lewis")]


def test_predicted_types_match_annotations(spark, sample_dir):
    annotated_types = defaultdict(set)
    for _, entity_type, name in extract_annotations(
        read_records(sample_dir, "labeled_posts")
    ):
        annotated_types[name].add(entity_type)
    predictions = collect_sorted_rows(
        models.candidate_type_prediction(spark, sample_dir)
    )
    is_correct = [
        entity_type in annotated_types[word]
        for word, entity_type, _ in predictions
        if word in annotated_types
    ]

    candidates = collect_sorted_rows(
        run_sql(sample_dir, curation_sql.CANDIDATE_ENTITIES)
    )
    assert [row[0] for row in predictions] == [row[0] for row in candidates]
    assert len(is_correct) >= 15 and np.mean(is_correct) >= 0.9
    assert all(1 / 6 <= confidence <= 1 for _, _, confidence in predictions)


def test_feed_clusters_are_compact_with_exact_centroid_distances(spark, sample_dir):
    feed_terms = run_sql(
        sample_dir, f"WITH {common_sql.HELD} SELECT feed_id, term FROM held"
    ).to_pandas()
    counts = pd.crosstab(feed_terms.feed_id, feed_terms.term)
    counts = counts.loc[:, 100 * (counts > 0).sum() >= len(counts)]
    profiles = counts.div(np.linalg.norm(counts, axis=1), axis=0).dropna()
    result = collect_sorted_rows(models.feed_clusters(spark, sample_dir))
    feed_ids, clusters, distances = map(np.array, zip(*result))

    assert list(feed_ids) == list(profiles.index) and set(clusters) == set(range(8))
    centroids = profiles.groupby(clusters).mean().to_numpy()
    centroid_distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids, axis=2
    )
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(clusters)), clusters], abs=1e-9
    )
    assert (centroid_distances.argmin(axis=1) == clusters).mean() >= 0.95
    assert (distances**2).sum() <= 0.88 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()


def test_fewer_profiles_than_clusters(spark):
    posts = [
        post(n, text, feed_id=n)
        for n, text in enumerate(["Ada", "Ada", "Ada Bo", "none"])
    ]
    matcher = Matcher(create_input_df(spark, "gazetteer", entries("Ada", "Bo")))
    first, second, third = collect_sorted_rows(
        cluster_feeds(create_input_df(spark, "posts", posts), matcher)
    )

    assert first[1] == second[1] != third[1]
    assert first[2] == second[2] == third[2] == 0


def test_single_feed_forms_one_cluster(spark):
    matcher = Matcher(create_input_df(spark, "gazetteer", entries("Ada", "Bo")))
    assert collect_sorted_rows(
        cluster_feeds(create_input_df(spark, "posts", [post(1, "Ada Bo")]), matcher)
    ) == [(1, 0, 0.0)]


def test_related_terms_share_contexts(spark):
    rng = random.Random(0)
    templates = {
        "city": ["in {} today", "near {} now"],
        "tool": ["using {} today", "install {} first"],
    }
    names = [f"{category}{i}" for category in templates for i in range(6)]
    posts = [
        post(post_id, rng.choice(templates[name[:4]]).format(name))
        for post_id, name in enumerate(names * 8)
    ]
    matcher = Matcher(create_input_df(spark, "gazetteer", entries(*names, "unseen")))
    related = collect_sorted_rows(
        related_terms(create_input_df(spark, "posts", posts), matcher, k=5)
    )

    assert [row[:2] for row in related] == [
        (name, rank) for name in names for rank in range(1, 6)
    ]
    assert all(name[:4] == other[:4] and name != other for name, _, other, _ in related)


@pytest.mark.parametrize(
    "n_clusters, noise, block_size, least_recall",
    [
        (100, 0.3, 2000, 1.0),
        (100, 0.3, 150, 0.95),
        (40, 0.8, 32, 0.9),
        (400, 0.8, 32, 0.9),
    ],
)
def test_neighbour_recall_against_brute_force(
    spark, n_clusters, noise, block_size, least_recall
):
    rng = np.random.default_rng(0)
    points = np.repeat(rng.standard_normal((n_clusters, 32)), 12, axis=0)
    points += noise * rng.standard_normal(points.shape)
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    nearest = np.argsort(-unit_vectors @ unit_vectors.T, axis=1)[:, 1:6]
    exact_pairs = {
        (str(key), str(other)) for key, others in enumerate(nearest) for other in others
    }

    rows = [
        (str(key), list(range(32)), list(point)) for key, point in enumerate(points)
    ]
    vectors_df = create_df(
        spark, "key string, axes array<int>, values array<double>", rows
    )
    neighbours_df = nearest_neighbours(vectors_df, 32, 5, block_size)
    assert len(
        set(collect_sorted_rows(neighbours_df.select("key", "neighbour"))) & exact_pairs
    ) >= least_recall * len(exact_pairs)


def measure_recall_on_random_points(spark, n_points: int, block_size: int) -> float:
    points = np.random.default_rng(0).standard_normal((n_points, 10))
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    nearest = np.argsort(-unit_vectors @ unit_vectors.T, axis=1)[:, 1:11]
    exact_pairs = {
        (str(key), str(other)) for key, others in enumerate(nearest) for other in others
    }

    rows = [
        (str(key), list(range(10)), list(point)) for key, point in enumerate(points)
    ]
    vectors_df = create_df(
        spark, "key string, axes array<int>, values array<double>", rows
    )
    neighbours_df = nearest_neighbours(vectors_df, 10, 10, block_size)
    return len(
        set(collect_sorted_rows(neighbours_df.select("key", "neighbour"))) & exact_pairs
    ) / len(exact_pairs)


def test_vector_replication_across_search_groups_is_bounded(spark, monkeypatch):
    group_sizes = []
    apply_in_arrow = GroupedData.applyInArrow

    def record_group_sizes(groups, *args):
        group_sizes.extend(group["count"] for group in groups.count().collect())
        return apply_in_arrow(groups, *args)

    monkeypatch.setattr(GroupedData, "applyInArrow", record_group_sizes)

    assert measure_recall_on_random_points(spark, 3000, block_size=8) >= 0.95
    assert sum(group_sizes) <= 20 * 3000


def test_tiling_oversized_cells_preserves_recall(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_MOST_CELLS", 3)
    monkeypatch.setattr(neighbours, "_VECTORS_PER_TILE", 40)

    assert measure_recall_on_random_points(spark, 300, block_size=8) == 1
