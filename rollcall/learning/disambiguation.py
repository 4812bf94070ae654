"""Distinguish true entity mentions from common words, wrong types and partial name matches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    collect_list,
    flatten,
    least,
    length,
    lit,
)

from rollcall.functions import text
from rollcall.learning.classifier import DEFAULT_NUM_FEATURES, Classifier
from rollcall.learning.features import (
    build_feature_array,
    ending,
    shape,
    explode_with_context,
)
from rollcall.operators.curation import extract_annotated_names
from rollcall.operators.joins import lookup_join
from rollcall.operators.matching import Matcher
from rollcall.operators.posts import post_text

_HIT_KEY_COLUMNS = ["sample_id", "entity_type", "term"]


def score_hits(
    annotated_posts: DataFrame,
    posts: DataFrame,
    dictionary: DataFrame,
    n_features: int = DEFAULT_NUM_FEATURES,
) -> DataFrame:
    """Train on ``annotated_posts`` and assign each hit in ``posts`` a ``score`` from 0 to 1.

    A hit is a distinct ``sample_id, entity_type, term``; it is a true positive if an annotator
    would label it. ``n_features`` sets the number of feature hash buckets.
    """
    matcher = Matcher(dictionary)
    positives = (
        extract_annotated_names(annotated_posts)
        .distinct()
        .withColumn("label", lit("real"))
    )
    examples = (
        _extract_hit_features(annotated_posts, matcher)
        .join(positives, _HIT_KEY_COLUMNS, "left")
        .fillna({"label": "false"})
    )
    classifier = Classifier.fit(examples, n_features=n_features)
    score = F.round(classifier.chance_of("real"), 6).alias("score")
    return classifier.predict(_extract_hit_features(posts, matcher)).select(
        *_HIT_KEY_COLUMNS, score
    )


def _extract_hit_features(posts: DataFrame, matcher: Matcher) -> DataFrame:
    """Return each hit with the distinct features (``traits``) of all its occurrences in the post."""
    tokens = explode_with_context(
        posts, text.tokens(post_text()), left=-1, written=0, right=1
    ).select(
        "sample_id", "left", "written", "right", text.lower("written").alias("term")
    )
    term_types = matcher.entries.select("term", "entity_type").distinct()
    left_context = text.phrase("left")
    right_context = text.phrase("right")
    features = build_feature_array(
        term="term",
        type="entity_type",
        sense=("entity_type", "term"),
        short_ending=("entity_type", ending("term", 2)),
        ending=("entity_type", ending("term", 3)),
        length=least(length("term"), lit(10)),
        shape=shape("written"),
        left_shape=(shape("left"), shape("written")),
        right_shape=(shape("written"), shape("right")),
        before=left_context,
        after=right_context,
        typed_before=("entity_type", left_context),
        typed_after=("entity_type", right_context),
    )
    return (
        lookup_join(tokens, term_types, "term", small=matcher.is_small)
        .groupBy(*_HIT_KEY_COLUMNS)
        .agg(array_distinct(flatten(collect_list(features))).alias("traits"))
    )
