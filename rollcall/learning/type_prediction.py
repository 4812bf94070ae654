"""Predict entity types for new names from how dictionary names of each type are used."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    col,
    exp,
    explode,
    isnotnull,
    isnull,
    lit,
    log,
    when,
)

from rollcall.entity_types import ENTITY_TYPES
from rollcall.functions import text
from rollcall.functions.arithmetic import total
from rollcall.learning.features import build_feature_array, ending, explode_with_context
from rollcall.operators.joins import lookup_join, sample_rows
from rollcall.operators.posts import post_text
from rollcall.storage.workspace import materialize

# Pseudocount of names added to each feature, distributed according to the dictionary's type priors.
_SMOOTHING = 2.0


def predict_types(
    candidates: DataFrame, posts: DataFrame, dictionary: DataFrame
) -> DataFrame:
    """Predict an ``entity_type`` and a ``confidence`` from 0 to 1 for each candidate ``word``.

    Uses naive Bayes over a name's suffix and adjacent words, implemented with joins so the model
    need not fit on one machine. All names are weighted equally, regardless of frequency.
    """
    words = materialize(
        _get_unambiguous_names(dictionary).unionByName(
            candidates.select("word"), allowMissingColumns=True
        )
    )
    profiles = materialize(_build_word_profiles(posts, words))
    labelled = profiles.filter(isnotnull("entity_type"))
    type_weights = dict(labelled.groupBy("entity_type").agg(F.sum("share")).collect())
    priors = {
        entity_type: (type_weights.get(entity_type, 0) + 1)
        / (sum(type_weights.values()) + len(ENTITY_TYPES))
        for entity_type in ENTITY_TYPES
    }

    def compute_log_lift(entity_type: str) -> Column:
        observed = total(when(col("entity_type") == entity_type, col("share")))
        return log(
            (observed / priors[entity_type] + _SMOOTHING)
            / (F.sum("share") + _SMOOTHING)
        ).alias(entity_type)

    feature_weights = materialize(
        labelled.groupBy("trait").agg(*map(compute_log_lift, ENTITY_TYPES))
    )
    odds = (
        exp(total(col("share") * col(entity_type)) + math.log(priors[entity_type]))
        for entity_type in priors
    )
    scored = (
        lookup_join(
            profiles.filter(isnull("entity_type")), feature_weights, "trait", "left"
        )
        .groupBy("word")
        .agg(array(*odds).alias("odds"))
    )
    max_odds = array_max("odds")
    return scored.select(
        "word",
        lit(list(priors))[array_position("odds", max_odds) - 1].alias("entity_type"),
        (max_odds / aggregate("odds", lit(0.0), lambda acc, x: acc + x)).alias(
            "confidence"
        ),
    )


def _get_unambiguous_names(dictionary: DataFrame) -> DataFrame:
    """Return the single-token dictionary names that have exactly one of the six entity types."""
    entries = dictionary.select(text.phrase("entity").alias("word"), "entity_type")
    return (
        entries.filter(
            text.is_token(col("word")) & col("entity_type").isin(*ENTITY_TYPES)
        )
        .groupBy("word")
        .agg(
            F.min("entity_type").alias("entity_type"),
            F.max("entity_type").alias("other"),
        )
        .filter("entity_type = other")
        .drop("other")
    )


def _build_word_profiles(posts: DataFrame, words: DataFrame) -> DataFrame:
    """Compute the ``share`` of each word's capitalized occurrences per feature (``trait``)."""

    def extract_capitalized_words(df: DataFrame) -> DataFrame:
        occurrences = explode_with_context(
            df, text.words(post_text()), before=-1, written=0, after=1
        )
        # A cheap check on the first byte skips the regex for most words.
        raw_word = col("written")
        capitalized = occurrences.filter(
            ~raw_word.between("a", "{") & text.is_capitalized(raw_word)
        )
        return capitalized.select(text.lower(raw_word).alias("word"), "before", "after")

    features = build_feature_array(
        any_use=lit(""),
        before=text.lower("before"),
        after=text.lower("after"),
        ending=ending("word", 3),
    )
    sample = extract_capitalized_words(sample_rows(posts))
    counts = materialize(
        lookup_join(
            extract_capitalized_words(posts), words, "word", "selective", sample=sample
        )
        .withColumn("trait", explode(features))
        .groupBy("word", "entity_type", "trait")
        .count()
    )
    word_totals = counts.filter("trait = 'any_use='").selectExpr(
        "word", "count AS uses"
    )
    return lookup_join(counts, word_totals, "word").selectExpr(
        "word", "entity_type", "trait", "count / uses AS share"
    )
