"""Expand a dictionary using the cue words that precede its names (mutual bootstrapping)."""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, isnotnull, lit, posexplode_outer, when

from rollcall.functions.text import lower, tokens
from rollcall.operators.joins import SkewedRows, fits_broadcast
from rollcall.storage.workspace import materialize


def bootstrap_names(
    posts: DataFrame,
    dictionary: DataFrame,
    min_cue_pairs: int = 5,
    min_name_pairs: int = 2,
) -> DataFrame:
    """Discover new entity names and return them as ``token, entity_type, round_no, support``.

    A token is a *cue* for a type if most of the tokens that follow it are known names of that type.
    A token not in the dictionary becomes a name of a type if it mostly follows that type's cues.
    The two steps alternate until no names are added. Posts are scanned once, to count bigrams.
    """
    bigrams = materialize(_count_adjacent_pairs(posts))
    vocabulary = materialize(_vocabulary(bigrams, dictionary))
    candidate_cues = vocabulary.filter(col("starts") >= min_cue_pairs).selectExpr(
        "token AS cue", "starts AS n_pairs"
    )
    candidate_names = vocabulary.filter(
        ~col("is_listed") & (col("ends") >= min_name_pairs)
    )
    candidate_names = candidate_names.selectExpr("token", "ends AS n_pairs")
    known_names = vocabulary.filter(isnotnull("entity_type")).select(
        "token", "entity_type"
    )
    by_token = SkewedRows(bigrams, "token")
    by_cue = SkewedRows(bigrams, "cue")
    # Names and cues are subsets of the vocabulary, so they only need their own size checks
    # if the vocabulary is too large to broadcast.
    is_small = fits_broadcast(vocabulary) or None

    round_results = []
    for round_no in count(1):
        cues = _find_majority_types(
            by_token.join(known_names, small=is_small),
            "cue",
            candidate_cues,
            min_cue_pairs,
        )
        cues = cues.drop("support") if is_small else materialize(cues.drop("support"))
        names = _find_majority_types(
            by_cue.join(cues, small=is_small), "token", candidate_names, min_name_pairs
        )
        new_names = materialize(
            names.join(known_names, "token", "left_anti").selectExpr(
                "token", "entity_type", f"{round_no}L AS round_no", "support"
            )
        )
        round_results.append(new_names)
        if new_names.isEmpty():
            return reduce(DataFrame.union, round_results)
        known_names = known_names.union(new_names.select("token", "entity_type"))


def _find_majority_types(
    typed_bigrams: DataFrame, key: str, totals: DataFrame, min_support: int
) -> DataFrame:
    """Return each key's majority entity type, if at least ``min_support`` bigrams have it."""
    support = col("support")
    return (
        typed_bigrams.groupBy(key, "entity_type")
        .agg(F.sum("n").alias("support"))
        .filter(support >= min_support)
        .join(totals, key)
        .filter(2 * support > col("n_pairs"))
        .drop("n_pairs")
    )


def _count_adjacent_pairs(posts: DataFrame) -> DataFrame:
    """Count the occurrences (``n``) of each ``cue, token`` bigram in post bodies."""
    tokenized = posts.select(tokens(lower("selftext")).alias("tokens"))
    return (
        tokenized.select("tokens", posexplode_outer("tokens").alias("pos", "token"))
        .filter("pos > 0")
        .groupBy(get("tokens", col("pos") - 1).alias("cue"), "token")
        .agg(F.count("*").alias("n"))
    )


def _vocabulary(bigrams: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Count the bigrams each token ``starts`` and ``ends``; add its dictionary type if unique."""
    occurrences = bigrams.selectExpr(
        "stack(2, cue, n, 0L, token, 0L, n) AS (token, starts, ends)"
    )
    entries = dictionary.select(lower("entity").alias("token"), "entity_type")
    unique_type = when(
        F.min("entity_type") == F.max("entity_type"), F.min("entity_type")
    )
    totals = occurrences.groupBy("token").agg(
        F.sum("starts").alias("starts"), F.sum("ends").alias("ends")
    )
    dictionary_tokens = entries.groupBy("token").agg(
        unique_type.alias("entity_type"), lit(True).alias("is_listed")
    )
    return totals.join(dictionary_tokens, "token", "left").fillna({"is_listed": False})
