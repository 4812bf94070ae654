"""Word-level matching, which unlike token matching finds phrases and names next to punctuation."""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_except,
    array_join,
    array_repeat,
    coalesce,
    col,
    collect_set,
    concat_ws,
    element_at,
    get,
    inline,
    length,
    lit,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
    when,
)

from rollcall.functions import text
from rollcall.functions.arithmetic import floor_mean, coalesce_zero
from rollcall.operators.joins import fits_broadcast, lookup_join, sample_rows
from rollcall.operators.matching import Matcher
from rollcall.operators.posts import DOWNLOAD_KEY, post_fields

_FIELD_KEY = (*DOWNLOAD_KEY, "field")
_WORDS_PER_BLOCK = 64


class PhraseMatcher:
    """Match dictionary entries against consecutive words within a single field.

    Matching uses two joins. The first keeps words that start an entry and attaches that entry's
    word count; the second looks up the n-gram of that length.
    """

    def __init__(self, dictionary: DataFrame):
        self.entries = dictionary.withColumn("phrase", text.phrase("entity")).filter(
            "phrase != ''"
        )
        self._openers = self.entries.select(
            substring_index("phrase", " ", 1).alias("word"),
            size(F.split("phrase", " ")).alias("n_words"),
        )

    @cached_property
    def is_small(self) -> bool:
        """Whether the dictionary, and therefore any aggregate of it, can be broadcast."""
        return fits_broadcast(self.entries)

    @cached_property
    def most_words(self) -> int:
        """The number of words in the longest entry."""
        return self._openers.agg(F.max("n_words")).first()[0] or 1

    def split(self, fields: DataFrame) -> DataFrame:
        """Explode ``text`` into lowercase ``word`` rows with ``pos`` and lookahead ``ahead``."""
        return (
            fields.withColumn("words", text.words("text"))
            .select("*", posexplode_outer("words").alias("pos", "word"))
            .withColumn("word", text.lower(coalesce("word", lit(""))))
            .withColumn("ahead", F.slice("words", col("pos") + 1, self.most_words))
            .drop("text", "words")
        )

    def find(
        self,
        fields: DataFrame,
        tokenize: Callable[[DataFrame], DataFrame],
        phrases: DataFrame,
    ) -> DataFrame:
        """Return all matches, including overlapping ones, joined to ``phrases`` on ``phrase``.

        ``tokenize`` is this matcher's ``split`` method, or a wrapper that adds columns to it.
        """
        if self.is_small:
            candidates = self._candidates(tokenize(fields), None)
            sample = None
        else:
            sampled_words = tokenize(sample_rows(fields))
            candidates = self._candidates(tokenize(fields), sampled_words)
            sample = self._candidates(sampled_words, sampled_words)
        return lookup_join(
            candidates, phrases, "phrase", small=self.is_small, sample=sample
        )

    def _candidates(self, words: DataFrame, sample: DataFrame | None) -> DataFrame:
        first_words = self._openers.distinct()
        phrase_starts = lookup_join(
            words, first_words, "word", "selective", self.is_small, sample
        )
        phrase = text.lower(concat_ws(" ", F.slice("ahead", 1, col("n_words"))))
        has_enough_words = size("ahead") >= col("n_words")
        return (
            phrase_starts.filter(has_enough_words)
            .withColumn("phrase", phrase)
            .drop("word", "ahead")
        )


def count_phrases(posts: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Count the posts for each matched entry, by phrase (``n_phrase``) and token (``n_token``)."""
    matcher = PhraseMatcher(dictionary)
    phrases = matcher.entries.select("phrase").distinct()
    # Duplicate rows of a download match a phrase at the same positions.
    n_positions = size(collect_set(struct("field", "pos")))
    phrase_counts = (
        matcher.find(post_fields(posts, *DOWNLOAD_KEY), matcher.split, phrases)
        .groupBy(*DOWNLOAD_KEY, "phrase")
        .agg(floor_mean(F.count("*"), n_positions).alias("copies"))
        .groupBy("phrase")
        .agg(F.sum("copies").alias("n_phrase"))
    )
    token_matcher = Matcher(dictionary)
    term_counts = token_matcher.possible_terms(posts).groupBy("term").count()
    entries = matcher.entries.withColumn("term", text.lower("entity"))
    sample = sample_rows(entries)
    entries = lookup_join(
        entries, phrase_counts, "phrase", "inner", matcher.is_small, sample
    )
    entries = lookup_join(
        entries, term_counts, "term", "left", token_matcher.is_small, sample
    )
    return entries.select(
        *dictionary.columns, "n_phrase", coalesce_zero("count").alias("n_token")
    )


def find_spans(posts: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Find non-overlapping, leftmost-longest entity spans, deduplicated per download.

    ``start_pos`` is the zero-based code point offset in the original field, and ``surface`` is the
    original text. Ties between entries with the same words go to the smallest ``entry_id``.
    """
    matcher = PhraseMatcher(gazetteer)
    phrases = matcher.entries.groupBy("phrase").agg(F.min("entry_id").alias("entry_id"))
    matches = matcher.find(
        post_fields(posts, *DOWNLOAD_KEY),
        lambda fields: _tokenize_with_offsets(fields, matcher),
        phrases,
    )
    raw_text = array_join(F.slice("written_ahead", 1, col("n_words")), "")
    surface = text.strip_leading_gap(raw_text)
    span = struct(
        "pos",
        (-col("n_words")).alias("longest_first"),
        (col("offset") + length(raw_text) - length(surface))
        .cast("long")
        .alias("start_pos"),
        "entry_id",
        surface.alias("surface"),
    )
    per_field = matches.groupBy(*_FIELD_KEY).agg(
        sort_array(collect_set(span)).alias("spans")
    )
    selected_spans = per_field.select(
        *_FIELD_KEY, inline(_non_overlapping_spans(col("spans")))
    )
    return selected_spans.select(*_FIELD_KEY, "start_pos", "entry_id", "surface")


def _tokenize_with_offsets(fields: DataFrame, matcher: PhraseMatcher) -> DataFrame:
    """Tokenize fields, keeping each word's raw text and the ``offset`` of its leading separator.

    Offsets use per-block prefix sums, so the cost per word does not grow with its position in the
    text.
    """
    block_size = _WORDS_PER_BLOCK

    def slice_length(start: Column, count: Column | int) -> Column:
        return length(array_join(F.slice("pieces", start + 1, count), ""))

    block_offsets = aggregate(
        array_repeat(lit(0), (size("pieces") / block_size).cast("int")),
        array(lit(0)),
        lambda acc, _: array_append(
            acc,
            element_at(acc, -1)
            + slice_length((size(acc) - 1) * block_size, block_size),
        ),
    )
    pos = col("pos")
    pos_in_block = pos % block_size
    offset = get("block_offsets", (pos / block_size).cast("int")) + slice_length(
        pos - pos_in_block, pos_in_block
    )
    with_pieces = fields.withColumn("pieces", text.words_with_gaps("text"))
    return (
        matcher.split(with_pieces.withColumn("block_offsets", block_offsets))
        .withColumn("offset", offset)
        .withColumn("written_ahead", F.slice("pieces", pos + 1, matcher.most_words))
        .drop("pieces", "block_offsets")
    )


def _non_overlapping_spans(spans: Column) -> Column:
    """Greedily select from sorted spans, skipping any that start inside a selected span."""
    indexes = sequence(lit(0), size(spans) - 1)

    def make_state(next_free_pos: Column, skipped_indexes: Column) -> Column:
        return struct(
            next_free_pos.alias("free_from"), skipped_indexes.alias("covered")
        )

    def update_state(acc: Column, index: Column) -> Column:
        span = get(spans, index)
        if_selected = make_state(span["pos"] - span["longest_first"], acc["covered"])
        if_skipped = make_state(acc["free_from"], array_append(acc["covered"], index))
        return when(span["pos"] >= acc["free_from"], if_selected).otherwise(if_skipped)

    initial_state = make_state(lit(0), array().cast("array<int>"))
    selected = array_except(
        indexes, aggregate(indexes, initial_state, update_state)["covered"]
    )
    return transform(selected, lambda index: get(spans, index))
