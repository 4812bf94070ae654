"""Entity detection by joining post tokens with dictionary entries.

A *term* is a lowercased dictionary name. A post *contains* a term if one of its lowercased tokens
equals it, and has one *mention* for every entry with that term. Matching ignores case and repeats
within a post, but is sensitive to accents and attached punctuation. Names with spaces never match.
"""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, broadcast, col, explode, lit, posexplode

from rollcall.functions.text import is_token, lower, token_set, tokens
from rollcall.operators.joins import fits_broadcast, lookup_join, sample_rows
from rollcall.operators.posts import post_text

# Sentinel term that no token can equal. ``every_post=True`` adds it to each post, so a single pass
# computes both the per-name post counts and the total post count.
ALL_POSTS_TERM = ""


class Matcher:
    """Matches a dictionary of any size against posts or any other DataFrame with a text column.

    The dictionary size is estimated once. A small dictionary is broadcast, so only matches are
    shuffled; a large one uses a shuffle join in which frequent tokens are filtered out or salted.

    ``text`` is the column to search, by default title and body. ``typical_posts`` is a static
    DataFrame used to detect frequent tokens when the posts are streaming.
    """

    def __init__(
        self,
        dictionary: DataFrame,
        text: Column | str | None = None,
        typical_posts: DataFrame | None = None,
    ):
        self.entries = dictionary.withColumn("term", lower("entity")).filter(
            is_token(col("entity"))
        )
        text = col(text) if isinstance(text, str) else text
        self._text = post_text() if text is None else text
        self._typical_posts = typical_posts

    @cached_property
    def is_small(self) -> bool:
        """Whether the dictionary, and therefore any aggregate of it, can be broadcast."""
        return fits_broadcast(self.entries)

    @cached_property
    def terms(self) -> DataFrame:
        """The distinct terms."""
        return self.entries.select("term").distinct()

    @cached_property
    def names(self) -> DataFrame:
        """Entries deduplicated by type and spelling, with their original count in ``n_entries``."""
        return self.entries.groupBy("term", "entity_type", "entity").agg(
            F.count("*").alias("n_entries")
        )

    def mentions(self, posts: DataFrame, *cols: Column | str) -> DataFrame:
        """Return one row per post and matching entry, with ``cols`` and the entry's columns."""
        return self._match_token_sets(posts, cols, self.entries)

    def held_terms(
        self, posts: DataFrame, *cols: Column | str, every_post: bool = False
    ) -> DataFrame:
        """Return one row per post and matching ``term``, with the post's ``cols``."""
        return self._match_token_sets(posts, cols, self.terms, every_post)

    def held_names(
        self, posts: DataFrame, *cols: Column | str, every_post: bool = False
    ) -> DataFrame:
        """Like ``mentions``, but collapse duplicate entries to a row weighted by ``n_entries``."""
        return self._match_token_sets(posts, cols, self.names, every_post)

    def occurrences(self, posts: DataFrame, *cols: Column | str) -> DataFrame:
        """Return each token matching a ``term``, including repeats, with its 0-based ``pos``."""
        indexed_tokens = posexplode(tokens(lower("_text"))).alias("pos", "term")
        return self._match(posts, cols, indexed_tokens, self.terms)

    def count(self, posts: DataFrame, *by: str, weight: str | None = None) -> DataFrame:
        """Count mentions ``n`` of each ``entity_type, entity``, overall or per group of posts.

        If ``weight`` is given, each post is weighted by that column.
        """
        post_weight = (lit(1) if weight is None else col(weight)).alias("n")
        if by or self.is_small:
            matches = self.held_names(posts, *by, post_weight)
            mentions = F.sum(col("n") * col("n_entries"))
            return matches.groupBy(*by, "entity_type", "entity").agg(
                mentions.alias("n")
            )
        counts = (
            self.possible_terms(posts, post_weight)
            .groupBy("term")
            .agg(F.sum("n").alias("n"))
        )
        return self.counts_by_name(counts)

    def possible_terms(self, posts: DataFrame, *cols: Column | str) -> DataFrame:
        """Like ``held_terms``, but without a shuffle, so it may include non-dictionary tokens.

        For callers that aggregate by term, which removes the skew, and look up names afterwards.
        """
        if self.is_small:
            return self.held_terms(posts, *cols)
        return self._split(posts, cols, explode(token_set("_text")).alias("term"))

    def counts_by_name(self, term_counts: DataFrame) -> DataFrame:
        """Convert post counts ``n`` per ``term`` to mention counts per ``entity_type, entity``."""
        names = broadcast(self.names) if self.is_small else self.names
        extra_cols = [name for name in term_counts.columns if name not in ("term", "n")]
        mentions = (col("n") * col("n_entries")).alias("n")
        return term_counts.join(names, "term").select(
            "entity_type", "entity", mentions, *extra_cols
        )

    def _match_token_sets(
        self, posts: DataFrame, cols: tuple, lookup: DataFrame, every_post: bool = False
    ) -> DataFrame:
        candidates = token_set("_text")
        if every_post:
            candidates = array_append(candidates, ALL_POSTS_TERM)
            sentinel = lookup.sparkSession.sql(
                "SELECT :term AS term", {"term": ALL_POSTS_TERM}
            )
            lookup = lookup.unionByName(sentinel, allowMissingColumns=True)
        return self._match(posts, cols, explode(candidates).alias("term"), lookup)

    def _match(
        self, posts: DataFrame, cols: tuple, terms: Column, lookup: DataFrame
    ) -> DataFrame:
        static_posts = self._typical_posts if posts.isStreaming else posts
        sample = None
        if static_posts is not None and not self.is_small:
            sample = self._split(sample_rows(static_posts), (), terms)
        post_tokens = self._split(posts, cols, terms)
        return lookup_join(
            post_tokens, lookup, "term", "selective", self.is_small, sample
        )

    def _split(self, posts: DataFrame, cols: tuple, terms: Column) -> DataFrame:
        """Apply the generator ``terms`` to the text, evaluating ``cols`` only once per post."""
        return (
            posts.select(*cols, self._text.alias("_text"))
            .select("*", terms)
            .drop("_text")
        )


def count_entities(
    df: DataFrame, text: Column | str, dictionary: DataFrame
) -> DataFrame:
    """Count mentions of each dictionary entity in the ``text`` column of any DataFrame."""
    return Matcher(dictionary, text).count(df)
