"""Dictionary curation: quality checks, coverage gaps and matching accuracy."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    left,
    length,
    levenshtein,
    lit,
    sequence,
    split,
    substr,
    try_divide,
    when,
    xxhash64,
)

from rollcall.functions import text
from rollcall.functions.arithmetic import total
from rollcall.operators.joins import lookup_join, sample_rows
from rollcall.operators.matching import Matcher
from rollcall.operators.posts import is_kept, post_text, post_tokens
from rollcall.storage.workspace import materialize

_ALL_LETTERS = r"\A\p{L}++\z"


def audit_entries(gazetteer: DataFrame) -> DataFrame:
    """Run quality checks on the gazetteer, returning one row per term and ``finding``.

    Possible findings are ``repeated``, ``case_variants``, ``several_types`` and ``unmatchable``.
    """
    entry_counts = gazetteer.groupBy("entity_type", "entity").agg(
        count("*").alias("n"), F.min("entry_id").alias("entry_id")
    )
    checks = {
        "repeated": F.max("n") > 1,
        "case_variants": F.min("entity") != F.max("entity"),
        "several_types": F.min("entity_type") != F.max("entity_type"),
        "unmatchable": ~text.is_token(col("term")),
    }
    terms = (
        entry_counts.withColumn("term", text.lower("entity"))
        .groupBy("term")
        .agg(
            array(*(when(check, name) for name, check in checks.items())).alias(
                "findings"
            ),
            F.sum("n").alias("n_entries"),
            F.min("entry_id").alias("first_entry_id"),
        )
    )
    finding = explode("findings").alias("finding")
    return terms.select("term", finding, "n_entries", "first_entry_id").dropna(
        subset="finding"
    )


def find_unused_entries(all_posts: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return entries not mentioned in any post that passes ``is_kept``, with the ``reason``.

    ``all_posts`` must be unfiltered.
    """
    matcher = Matcher(dictionary)
    seen_terms = (
        matcher.possible_terms(
            all_posts, coalesce(is_kept(), lit(False)).alias("in_kept")
        )
        .groupBy("term")
        .agg(F.max("in_kept").alias("in_kept"))
    )
    reason = (
        when(~text.is_token(col("entity")), "unmatchable")
        .when(isnull("in_kept"), "not_seen")
        .when(~col("in_kept"), "only_in_filtered")
    )
    entries = dictionary.withColumn("term", text.lower("entity"))
    entries = lookup_join(entries, seen_terms, "term", "left", matcher.is_small)
    return entries.select(*dictionary.columns, reason.alias("reason")).dropna(
        subset="reason"
    )


def find_candidate_names(
    posts: DataFrame,
    dictionary: DataFrame,
    min_posts: int = 3,
    min_percent_capitalized: int = 80,
) -> DataFrame:
    """Find out-of-dictionary words that recur across posts and are nearly always capitalized.

    Counting distinct posts for every word would shuffle the entire corpus. The first pass therefore
    counts only occurrences, which are partially aggregated before the shuffle. The second pass
    counts distinct posts for the few remaining candidates.
    """

    def explode_words(df: DataFrame) -> DataFrame:
        raw_words = df.select(
            "post_id", explode(text.words(post_text())).alias("written")
        )
        return raw_words.withColumn("word", text.lower("written"))

    known_words = dictionary.select(
        explode(split(text.phrase("entity"), " ")).alias("word")
    )
    occurrences = col("occurrences")
    capitalized = col("capitalized")
    candidates = materialize(
        explode_words(posts)
        .groupBy("written")
        .count()
        .groupBy(text.lower("written").alias("word"))
        .agg(
            F.sum("count").alias("occurrences"),
            total(when(text.is_capitalized(col("written")), col("count"))).alias(
                "capitalized"
            ),
        )
        .filter(occurrences >= min_posts)
        .filter(100 * capitalized >= min_percent_capitalized * occurrences)
        .join(known_words.distinct(), "word", "left_anti")
    )
    return (
        lookup_join(
            explode_words(posts),
            candidates,
            "word",
            "selective",
            sample=explode_words(sample_rows(posts)),
        )
        .groupBy("word", "occurrences", "capitalized")
        .agg(count_distinct("post_id").alias("n_posts"))
        .filter(col("n_posts") >= min_posts)
        .select("word", "n_posts", "occurrences", "capitalized")
    )


def find_misspellings(
    posts: DataFrame, dictionary: DataFrame, min_length: int = 6
) -> DataFrame:
    """Find out-of-dictionary tokens at Levenshtein distance 1 from a dictionary term.

    Two such words become equal after deleting at most one letter from each. Using these deletion
    variants as the join key finds every pair, and only a few words can share a variant.
    """
    terms = Matcher(dictionary).terms
    targets = terms.filter(
        col("term").rlike(_ALL_LETTERS) & (length("term") >= min_length)
    )
    max_term_length = dictionary.select(F.max(length(text.lower("entity")))).scalar()
    tokens = (
        post_tokens(posts)
        .filter(length("token").between(min_length - 1, max_term_length + 1))
        .filter(col("token").rlike(_ALL_LETTERS))
        .groupBy("token")
        .agg(count("*").alias("n_posts"))
        .join(terms.withColumnRenamed("term", "token"), "token", "left_anti")
    )
    # Force a sort-merge join so Spark does not broadcast the variants based on their
    # pre-explode size estimate.
    candidates = _explode_deletion_variants(tokens, "token").join(
        _explode_deletion_variants(targets, "term").hint("merge"), "rest"
    )
    pairs = candidates.filter(levenshtein("token", "term", threshold=1) == 1)
    return pairs.select("token", "term", "n_posts").distinct()


def extract_annotated_names(labeled_posts: DataFrame) -> DataFrame:
    """Return null-free annotations as ``sample_id, entity_type, term``, keeping duplicates."""
    annotations = labeled_posts.select("sample_id", inline("marks")).dropna()
    return annotations.select(
        "sample_id", "entity_type", text.lower("entity").alias("term")
    )


def matching_accuracy(labeled_posts: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Compute precision and recall of token matching against human annotations, per entity type."""
    annotated = labeled_posts.filter(isnotnull("marks"))
    key_columns = ("sample_id", "entity_type", "term")
    predictions = (
        Matcher(dictionary).held_names(annotated, "sample_id").select(*key_columns)
    )
    outcomes = (
        predictions.withColumn("is_hit", lit(True))
        .unionByName(
            extract_annotated_names(annotated).withColumn("is_hit", lit(False))
        )
        .groupBy(*key_columns)
        .agg(F.max("is_hit").alias("found"), (~F.min("is_hit")).alias("marked"))
    )
    is_predicted = col("found")
    is_annotated = col("marked")
    true_positives = count_if(is_predicted & is_annotated)
    return outcomes.groupBy("entity_type").agg(
        true_positives.alias("n_correct"),
        count_if(~is_annotated).alias("n_spurious"),
        count_if(~is_predicted).alias("n_missed"),
        try_divide(true_positives, count_if(is_predicted)).alias("match_precision"),
        try_divide(true_positives, count_if(is_annotated)).alias("match_recall"),
    )


def _explode_deletion_variants(df: DataFrame, word_column: str) -> DataFrame:
    """Emit one row for the original word and each single-letter deletion, hashed into ``rest``."""
    position = col("cut")
    variant_hash = xxhash64(
        concat(left(word_column, position - 1), substr(word_column, position + 1))
    )
    exploded = df.withColumn("cut", explode(sequence(lit(0), length(word_column))))
    return exploded.select(*df.columns, variant_hash.alias("rest"))
