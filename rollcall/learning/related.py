"""Find related terms by the distributional similarity of their context words."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    greatest,
    lit,
    log,
    pmod,
    signum,
    struct,
    xxhash64,
)

from rollcall.functions import text
from rollcall.learning.features import build_feature_array, explode_with_context
from rollcall.learning.neighbours import nearest_neighbours
from rollcall.operators.joins import lookup_join, sample_rows
from rollcall.operators.matching import Matcher
from rollcall.operators.posts import post_text
from rollcall.storage.workspace import materialize


def related_terms(
    posts: DataFrame, matcher: Matcher, k: int = 10, dimensions: int = 256
) -> DataFrame:
    """Return ``term, rank, related_term, similarity``: each matched term's top ``k`` by cosine."""
    vectors = materialize(
        term_vectors(posts, matcher, dimensions).withColumnRenamed("term", "key")
    )
    neighbours = nearest_neighbours(vectors, dimensions, k)
    return neighbours.toDF("term", "rank", "related_term", "similarity")


def term_vectors(posts: DataFrame, matcher: Matcher, dimensions: int) -> DataFrame:
    """Build a sparse vector (``axes``, ``values``) for each matched term from its adjacent tokens.

    Contexts are weighted by positive pointwise mutual information (PPMI) and by how many terms
    share them, since a context unique to one term says nothing about similarity. Signed feature
    hashing into a fixed number of dimensions bounds the vector size even for frequent terms.
    """
    counts = materialize(_context_counts(posts, matcher))
    context_totals = materialize(
        counts.groupBy("context").agg(
            count("*").alias("n_terms"), F.sum("n").alias("n_context")
        )
    )
    term_totals = counts.groupBy("term").agg(F.sum("n").alias("n_term"))
    n_total = context_totals.select(F.sum("n_context")).scalar()

    lift = col("n") / col("n_term") / (col("n_context") / n_total)
    context_hash = xxhash64("context")
    weight = signum(context_hash) * greatest(log(lift), lit(0)) * log("n_terms")
    counts_with_totals = lookup_join(counts, context_totals, "context")
    vectors = (
        lookup_join(
            counts_with_totals,
            term_totals,
            "term",
            small=matcher.is_small,
            sample=sample_rows(counts),
        )
        .groupBy("term", pmod(context_hash, dimensions).cast("int").alias("axis"))
        .agg(F.sum(weight).cast("float").alias("value"))
        .groupBy("term")
        .agg(collect_list(struct("axis", "value")).alias("cells"))
    )
    return vectors.selectExpr("term", "cells.axis AS axes", "cells.value AS values")


def _context_counts(posts: DataFrame, matcher: Matcher) -> DataFrame:
    def extract_occurrences(df: DataFrame) -> DataFrame:
        tokens = text.tokens(text.lower(post_text()))
        return explode_with_context(df, tokens, before=-1, term=0, after=1)[
            "term", "before", "after"
        ]

    contexts = build_feature_array(
        before=text.phrase("before"), after=text.phrase("after")
    )
    sample = extract_occurrences(sample_rows(posts))
    return (
        lookup_join(
            extract_occurrences(posts),
            matcher.terms,
            "term",
            "selective",
            matcher.is_small,
            sample,
        )
        .withColumn("context", explode(contexts))
        .groupBy("term", "context")
        .agg(count("*").alias("n"))
    )
