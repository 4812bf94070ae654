"""Toxicity scoring on deobfuscated text.

The model is learned entirely from the corpus and its labels; there is no built-in word list. Texts
are first normalized by a ``Deobfuscator``. A lexicon is then built from the *stems* (whole words or
prefixes) that are significantly more frequent in toxic examples, and a logistic regression maps the
count and density of matching words in a text to a probability.

Each distinct word in an example counts as one *vote* for each of its stems, so a family of related
insults can be learned even if every variant is too rare to be significant on its own.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_min,
    broadcast,
    col,
    concat,
    explode,
    expr,
    flatten,
    get,
    length,
    lit,
    size,
    sort_array,
    split,
    substring,
    transform,
    when,
    xxhash64,
)

from rollcall.functions.evaluation import evaluate_once
from rollcall.llm.deobfuscation import Deobfuscator
from rollcall.llm.lexicon import STEM_LENGTHS, WORD_END, Lexicon, extract_words
from rollcall.llm.rows import unwrap, wrap
from rollcall.llm.text import apply_text_udf
from rollcall.storage.workspace import materialize, release

_MIN_VOTES = 3
_MAX_VOTES_PER_EXAMPLE = 5
_MIN_RATE_RATIO = 12.0
_L2_PENALTY = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier combining a deobfuscator, a stem lexicon and logistic regression."""

    deobfuscator: Deobfuscator
    stems: frozenset[str]
    weights: tuple[float, float, float]

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_examples: int = 10_000,
        max_stems: int = 50_000,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> Self:
        """Fit the deobfuscator on the corpus, the classifier on up to ``max_examples`` per class.

        ``labels`` has the id column and ``toxic`` (0 or 1). Rows with a null label or id are
        ignored, conflicting labels resolve to toxic, and examples are deduplicated. If there are no
        toxic examples, every text scores below 0.5.
        """
        deobfuscator = Deobfuscator.fit(documents, text_column=text_column)
        texts = documents.select(
            col(id_column).alias("id"), col(text_column).alias("text")
        )
        sampled_labels = _sample_by_label(
            labels.select(col(id_column).alias("id"), "toxic"), max_examples
        )
        examples = _build_training_examples(texts, sampled_labels, deobfuscator)
        stems = _learn_stems(examples, max_stems)
        weights = _fit_logistic(_count_hits(examples, stems).collect())
        release(sampled_labels, examples)
        return cls(deobfuscator, stems, weights)

    def assess(self, text: Column | str) -> Column:
        """Return a struct with the full text's ``score`` (0 to 1) and its distinct ``toxic_words``.

        The score depends only on the text. Null and empty texts score the same as any text with no
        toxic words.
        """
        deobfuscator = self.deobfuscator
        lexicon = Lexicon(self.stems)
        weights = self.weights

        def score_text(raw: bytes) -> tuple[float, list[str]]:
            hits, n_words = lexicon.scan(
                deobfuscator.restore(raw.decode(errors="replace"))
            )
            return _sigmoid(
                np.dot(weights, _build_features(len(hits), n_words))
            ), sorted(set(hits))

        return apply_text_udf(
            score_text, "score double, toxic_words array<string>", text
        )

    def drop_toxic(
        self, documents: DataFrame, threshold: float = 0.5, text_column: str = "text"
    ) -> DataFrame:
        """Return rows scoring below the threshold unchanged, keeping duplicates and null texts."""
        scored = wrap(documents, assessment=self.assess(text_column))
        return unwrap(scored.filter(col("assessment.score") < threshold))


def _deobfuscate_words(deobfuscator: Deobfuscator, raw: bytes) -> list[str]:
    return extract_words(deobfuscator.restore(raw.decode(errors="replace")))


def _build_features(n_hits: int, n_words: int) -> tuple[float, float, float]:
    return 1.0, math.log1p(n_hits), math.log1p(200 * n_hits / (n_words + 50))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _sample_by_label(labels: DataFrame, max_examples: int) -> DataFrame:
    """Take a deterministic stratified sample, with a ``weight`` that restores class proportions."""
    labels = materialize(
        labels.dropna().groupBy("id").agg(expr("max(int(toxic)) = 1 AS toxic"))
    )
    class_counts = dict(labels.groupBy("toxic").count().collect())
    toxic, clean = (
        labels.filter(col("toxic") == label)
        .orderBy(xxhash64("id"))
        .limit(max_examples)
        .withColumn("weight", lit(max(class_counts.get(label, 0) / max_examples, 1.0)))
        for label in (True, False)
    )
    sampled_labels = materialize(toxic.union(clean))
    release(labels)
    return sampled_labels


def _build_training_examples(
    texts: DataFrame, sampled_labels: DataFrame, deobfuscator: Deobfuscator
) -> DataFrame:
    """Return the deobfuscated ``words`` of the sampled documents.

    Examples are deduplicated by the MinHash of their word trigrams. Otherwise, every word in a
    heavily duplicated toxic text would appear toxic.
    """
    trigram_hashes = (
        "transform(words, (w, i) -> xxhash64(w, get(words, i + 1), get(words, i + 2)))"
    )
    deduped = (
        texts.join(broadcast(sampled_labels), "id")
        .groupBy("id", "toxic", "weight")
        .agg(F.max("text").alias("text"))
        .select("*", evaluate_once(split("text", " ")).alias("words"))
        .groupBy(array_min(expr(trigram_hashes)), "toxic", "weight")
        .agg(F.max("text").alias("text"))
        .repartition(texts.sparkSession.sparkContext.defaultParallelism)
    )
    words = apply_text_udf(
        partial(_deobfuscate_words, deobfuscator), "array<string>", "text"
    )
    return materialize(deduped.select("toxic", "weight", words.alias("words")))


def _learn_stems(examples: DataFrame, max_stems: int) -> frozenset[str]:
    """Learn the stems of toxic words from labelled examples.

    A short stem may appear toxic only because a longer one is, so each stem is re-evaluated on the
    words for which it is the longest matching candidate.
    """
    # The probability that a text contains a stem grows roughly with the square root of its length.
    exposure = dict(
        examples.groupBy("toxic").agg(expr("sum(sqrt(size(words)))")).collect()
    )
    toxic_share = (exposure.get(True, 0) + 1) / (sum(exposure.values()) + 2)
    min_odds = _MIN_RATE_RATIO * toxic_share / (1 - toxic_share)
    significant = _select_significant_stems(examples, toxic_share, min_odds, max_stems)
    prefixes = {stem.removesuffix(WORD_END) for stem in significant}
    candidates = significant | {stem for stem in prefixes if len(stem) in STEM_LENGTHS}
    candidate_lexicon = Lexicon(candidates)

    def match_longest_stems(words: list[str]) -> list[str]:
        return [
            candidate_lexicon.longest_stem(word)
            for word in set(candidate_lexicon.pick(words))
        ]

    matched = _apply_words_udf(match_longest_stems, "array<string>")
    stem_counts = _count_votes(
        examples.withColumn("words", matched), col("words")
    ).collect()
    is_toxic = {row.stem: row.n_toxic >= min_odds * row.n_clean for row in stem_counts}
    # Treat suffixed forms of a toxic word as toxic unless the examples show otherwise.
    return frozenset(
        stem for stem in candidates if is_toxic.get(stem, is_toxic.get(stem + WORD_END))
    )


def _count_hits(examples: DataFrame, stems: frozenset[str]) -> DataFrame:
    lexicon = Lexicon(stems)
    n_hits = _apply_words_udf(lambda words: len(lexicon.pick(words)), "int")
    return examples.select(n_hits, size("words"), "toxic", "weight")


def _apply_words_udf(
    function: Callable[[list[str]], object], return_type: str
) -> Column:
    return apply_text_udf(
        lambda raw: function(raw.decode().split()),
        return_type,
        array_join("words", " "),
    )


def _select_significant_stems(
    examples: DataFrame, toxic_share: float, min_odds: float, max_stems: int
) -> frozenset[str]:
    """Select stems that pass a likelihood-ratio test corrected for multiple comparisons."""

    def extract_stems(word: Column) -> Column:
        prefixes = (when(length(word) > n, substring(word, 1, n)) for n in STEM_LENGTHS)
        return array(concat(word, lit(WORD_END)), *prefixes)

    stems = flatten(transform(array_distinct("words"), extract_stems))
    counts = _count_votes(examples, stems).withColumn(
        "n", col("n_toxic") + col("n_clean")
    )
    counts = materialize(counts.filter(col("n") >= _MIN_VOTES))
    log_likelihood_ratio = expr(
        f"n_toxic * ln(n_toxic / n / {toxic_share}D)"
        f" + zeroifnull(n_clean * ln(n_clean / n / {1 - toxic_share}D))"
    )
    significant = (
        counts.filter(col("recurs") & (col("n_toxic") >= min_odds * col("n_clean")))
        .filter(log_likelihood_ratio >= math.log(counts.count() + 1) + 1)
        .orderBy(log_likelihood_ratio.desc(), "stem")
        .limit(max_stems)
        .collect()
    )
    release(counts)
    return frozenset(row.stem for row in significant)


def _count_votes(examples: DataFrame, stems: Column) -> DataFrame:
    """Count each stem's votes by label. ``recurs`` flags stems seen in multiple toxic examples."""
    example_stems = examples.select(
        "toxic",
        when(col("toxic"), xxhash64("words")).alias("voter"),
        evaluate_once(sort_array(array_compact(stems))).alias("stems"),
    )
    capped_votes = F.filter(
        "stems",
        lambda stem, i: ~stem.eqNullSafe(get("stems", i - _MAX_VOTES_PER_EXAMPLE)),
    )
    return (
        example_stems.select("toxic", "voter", explode(capped_votes).alias("stem"))
        .groupBy("stem")
        .agg(
            expr("count_if(toxic) AS n_toxic"),
            expr("count_if(NOT toxic) AS n_clean"),
            expr("min(voter) < max(voter) AS recurs"),
        )
    )


def _fit_logistic(examples: list[tuple]) -> tuple[float, ...]:
    """Fit an L2-regularized logistic regression using Newton's method.

    One synthetic clean example with no toxic words is always added to the training data.
    """
    n_hits, n_words, y, weight = np.array(
        sorted([(0, 0, False, 1.0), *examples]), float
    ).T
    x = np.array(list(map(_build_features, n_hits, n_words)))
    coefs = np.zeros(x.shape[1])
    for _ in range(200):
        probs = _sigmoid(x @ coefs)
        gradient = x.T @ (weight * (probs - y)) + _L2_PENALTY * coefs
        hessian = (x.T * weight * probs * (1 - probs)) @ x + _L2_PENALTY * np.eye(
            len(coefs)
        )
        step = np.linalg.solve(hessian, gradient)
        coefs -= step / max(np.linalg.norm(step), 1)
    return tuple(coefs.tolist())
