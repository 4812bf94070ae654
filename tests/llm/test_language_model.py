"""Tests for the Pitman-Yor model: exact distributions, normalization and held-out scoring."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh3_64_intdigest

from rollcall.llm.lm_training import fit_language_model
from rollcall.llm.seating import PitmanYor
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    VOCABULARY,
    documents,
    sort_records,
    lower_words,
    prose,
)
from tests.support import collect_sorted_rows


def table_count_probabilities(
    prior: PitmanYor, n_customers: int, n_other_tables: int, parent_prob: float
) -> np.ndarray:
    """Return the exact table-count distribution for one dish in the Chinese restaurant process."""
    table_counts = np.arange(n_customers + 1)
    weights = (table_counts == 1).astype(float)
    for n_seated in range(1, n_customers):
        new_table_weights = (
            weights
            * (prior.concentration + prior.discount * (n_other_tables + table_counts))
            * parent_prob
        )
        weights = weights * (n_seated - prior.discount * table_counts) + np.roll(
            new_table_weights, 1
        )
        weights /= weights.sum()
    return weights


def sample_table_counts(prior: PitmanYor, *dish_params) -> np.ndarray:
    return prior.draw_tables(
        *(np.full(20_000, x) for x in dish_params), np.arange(20_000, dtype=np.uint64)
    )


def generate_bigram_text(rng: random.Random, n_pairs: int) -> str:
    """Generate ``the <word> <reversed word>`` triples, so each sampled word has one successor."""
    return " ".join(f"the {word} {word[::-1]}" for word in prose(rng, n_pairs).split())


@pytest.mark.parametrize(
    "dish", [(1, 5, 0.5), (2, 0, 0.1), (9, 30, 0.05), (128, 10**9, 0.3)]
)
def test_sampled_table_counts_match_chinese_restaurant_process(dish):
    prior = PitmanYor(0.7, 2.0)
    frequencies = (
        np.bincount(sample_table_counts(prior, *dish), minlength=dish[0] + 1) / 20_000
    )
    assert frequencies == pytest.approx(
        table_count_probabilities(prior, *dish), abs=0.015
    )


@pytest.mark.parametrize(
    "dish", [(200, 50, 1e-6), (200, 2000, 0.01), (3000, 10**5, 0.03)]
)
def test_table_counts_for_many_customers_have_expected_mean_and_std(dish):
    prior = PitmanYor(0.85, 20.0)
    table_counts = np.arange(dish[0] + 1)
    probs = table_count_probabilities(prior, *dish)
    samples = sample_table_counts(prior, *dish)
    mean = probs @ table_counts

    assert samples.mean() == pytest.approx(mean, rel=0.03)
    assert samples.std() == pytest.approx(
        math.sqrt(probs @ (table_counts - mean) ** 2), rel=0.1, abs=0.1
    )


def test_scores_match_hand_computed_values_for_deterministic_seating(spark):
    priors = {"context_prior": PitmanYor(0.5, 1.0), "root_prior": PitmanYor(0.25, 2.0)}
    model = fit_language_model(
        documents(spark, [(1, "a B")]), burn_in=0, n_samples=2, **priors
    )
    p_unknown = (2 + 0.25 * 3) / (2 + 3) / 4
    p_unigram = 0.75 / (2 + 3) + p_unknown
    p_bigram = 0.5 / 2 + 0.75 * p_unigram
    backoff = 0.75
    expected = {
        "a b": p_bigram**3,
        "": backoff * p_unigram,
        "a zz": p_bigram * backoff * p_unknown * p_unigram,
    }

    scores = collect_sorted_rows(
        model.score(documents(spark, list(enumerate(expected))), passes=1)[
            "doc_id", "score"
        ]
    )
    assert [10**score for _, score in scores] == pytest.approx(list(expected.values()))


def test_next_word_probabilities_sum_to_one(spark):
    rng, words = random.Random(0), VOCABULARY[:12]
    corpus = [(n, " ".join(rng.choices(words, range(1, 13), k=30))) for n in range(40)]
    model = fit_language_model(
        documents(spark, corpus), burn_in=1, n_samples=1, shard_bytes=3000
    )
    texts = ["", "? ?", "?", *words, *(f"? {word}" for word in words)]
    scores = collect_sorted_rows(
        model.score(documents(spark, list(enumerate(texts))), passes=1)[
            "doc_id", "score"
        ]
    )
    text_probs = {text: 10**score for text, (_, score) in zip(texts, scores)}

    # The model backs off fully to unigrams after an unknown word, so we can derive P(word | start).
    unigram_probs = {}
    for shard in model.shards.collect():
        hashes, log_probs = np.frombuffer(shard.vocabulary, np.uint64), np.frombuffer(
            shard.in_root, "f4"
        )
        unigram_probs |= {
            h: 10**log_prob
            for h, log_prob in zip(hashes.tolist(), log_probs.tolist())
            if log_prob
        }
    p_first_unknown = text_probs["?"] / unigram_probs[xxh3_64_intdigest(b"")]
    prob_ratios = {
        word.encode(): text_probs[word] / text_probs[f"? {word}"] for word in words
    }
    first_word_probs = [
        ratio * p_first_unknown * unigram_probs[xxh3_64_intdigest(w)]
        for w, ratio in prob_ratios.items()
    ]
    assert sum(unigram_probs.values()) + text_probs["? ?"] / text_probs[
        "?"
    ] == pytest.approx(1)
    assert text_probs[""] + p_first_unknown + sum(first_word_probs) == pytest.approx(1)


def test_scores_edge_cases_and_held_out_text_regardless_of_sharding(spark):
    rng = random.Random(0)
    train_records = list(
        enumerate(
            [*EDGE_CASE_TEXTS, *(generate_bigram_text(rng, 40) for _ in range(60))]
        )
    )
    train_records += [train_records[-1]] * 3 + [
        (None, generate_bigram_text(rng, 30_000))
    ]
    eval_records = [
        *train_records,
        (0, "the same id"),
        (None, "THE unseen"),
        (-1, generate_bigram_text(rng, 300)),
    ]
    counts = Counter(
        token for _, text in train_records for token in [*lower_words(text), None]
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    expected = []
    for doc_id, text in eval_records:
        token_counts = [counts[token] for token in [*lower_words(text), None]]
        unigram_score = sum(
            math.log10((n + 0.5) / smoothed_total) for n in token_counts
        )
        expected.append(
            (doc_id, len(token_counts), sum(map(bool, token_counts)), unigram_score)
        )

    def fit_and_score(shard_bytes: int, passes: int) -> list[tuple]:
        model = fit_language_model(
            documents(spark, train_records), 1, 2, shard_bytes=shard_bytes
        )
        assert (model.n_tokens, model.n_types) == (counts.total(), len(counts))
        return collect_sorted_rows(
            model.score(documents(spark, eval_records), passes=passes)
        )

    unsharded_rows = fit_and_score(1 << 30, 1)
    assert [row[:4] for row in unsharded_rows] == [
        pytest.approx(row) for row in sort_records(expected)
    ]
    assert fit_and_score(100_000, 2) == [pytest.approx(row) for row in unsharded_rows]
    [(_, n_tokens, _, unigram_score, score, perplexity)] = [
        row for row in unsharded_rows if row[0] == -1
    ]
    assert score > 0.5 * unigram_score and perplexity == pytest.approx(
        10 ** (-score / n_tokens)
    )
