"""Term co-occurrence: pairs mentioned in the same post, and the graph they form."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    sort_array,
)

from rollcall.functions.arithmetic import floor_mean
from rollcall.operators import graphs
from rollcall.operators.joins import lookup_join
from rollcall.operators.matching import ALL_POSTS_TERM, Matcher
from rollcall.operators.posts import DOWNLOAD_KEY
from rollcall.storage.workspace import materialize

PAIRS_PER_TILE = 50_000


class CoMentions:
    """Matched ``terms`` and the co-occurrence edges between those in at least ``min_posts`` posts.

    Callers need the edges themselves, so the pairs must be enumerated. To limit the cost, rare
    terms are filtered first, terms are encoded as ids, posts with the same terms are processed
    once, and posts with very many terms are split into tiles that run in different tasks.
    """

    def __init__(self, posts: DataFrame, matcher: Matcher, min_posts: int = 1):
        self._small = matcher.is_small
        self._min_posts = min_posts
        self._held = materialize(
            matcher.held_terms(posts, *DOWNLOAD_KEY, every_post=True)
        )
        self._counts = materialize(
            self._held.groupBy("term")
            .agg(count("*").alias("n_posts"))
            .orderBy("term")
            .withColumn("id", monotonically_increasing_id())
        )
        self.terms = self._counts.filter(col("term") != ALL_POSTS_TERM)

    @cached_property
    def links(self) -> DataFrame:
        """One row per pair of term ids ``a < b``, with the count ``n`` of posts containing both.

        ``affinity`` deduplicates repeated downloads and weights each post by
        ``1 / (term count - 1)``, because a long list of names is weak evidence for any one pair.
        """
        ids, size = col("ids"), F.size("ids")
        frequent_terms = self.terms.filter(col("n_posts") >= self._min_posts).select(
            "term", "id"
        )
        baskets = (
            lookup_join(self._held, frequent_terms, "term", small=self._small)
            .groupBy(*DOWNLOAD_KEY)
            .agg(
                sort_array(collect_set("id")).alias("ids"), count("*").alias("matches")
            )
            .filter(size > 1)
        )
        # A tile is a suffix of a basket; each of its first ``stride`` ids pairs with all later ids.
        width = col("width")
        stride = ceil(PAIRS_PER_TILE / width).cast("int")
        tiles = (
            baskets.withColumn("width", size)
            .withColumn("start", explode(sequence(lit(1), width - 1, stride)))
            .groupBy(F.slice(ids, col("start"), width).alias("ids"), "width")
            .agg(
                floor_mean(F.sum("matches"), width).alias("n"),
                (count_distinct("post_id") / (width - 1)).alias("affinity"),
            )
        )
        return (
            tiles.select("*", posexplode(F.slice(ids, 1, stride)).alias("pos", "a"))
            .withColumn("b", explode(F.slice(ids, col("pos") + 2, size)))
            .groupBy("a", "b")
            .agg(F.sum("n").alias("n"), F.sum("affinity").alias("affinity"))
        )

    def pairs(self) -> DataFrame:
        """Return pairs in at least ``min_posts`` posts, with their terms, counts and ``lift``."""
        pairs = self.links.filter(col("n") >= self._min_posts)
        if not self._small:
            pairs = materialize(pairs)
        for side in "ab":
            terms = self.terms.toDF(f"term_{side}", f"n_{side}", side)
            pairs = lookup_join(pairs, terms, side, small=self._small)
        n_total = (
            self._counts.filter(col("term") == ALL_POSTS_TERM)
            .select("n_posts")
            .scalar()
        )
        return pairs.withColumn("lift", col("n") / col("n_a") * (n_total / col("n_b")))

    def name_groups(self, labels: DataFrame, prefix: str) -> DataFrame:
        """Return each term with its group's minimum term and size, given ``id, label`` rows.

        Unlabelled terms form singleton groups.
        """
        members = materialize(
            self.terms.join(labels, "id", "left").select(
                "term", coalesce("label", "id").alias("label")
            )
        )
        groups = members.groupBy("label").agg(
            F.min("term").alias(f"{prefix}_term"), count("*").alias(f"{prefix}_size")
        )
        return lookup_join(members, groups, "label", small=self._small).drop("label")


def cooccurring_terms(
    posts: DataFrame, matcher: Matcher, min_posts: int = 3
) -> DataFrame:
    """Return term pairs that co-occur in at least ``min_posts`` posts, with their lift."""
    pairs = CoMentions(posts, matcher, min_posts).pairs()
    return pairs.select("term_a", "term_b", "n", "n_a", "n_b", "lift")


def central_terms(posts: DataFrame, matcher: Matcher) -> DataFrame:
    """Compute each linked term's PageRank ``score``, weighting edges by co-occurrence count."""
    network = CoMentions(posts, matcher)
    scores = graphs.pagerank(network.links.select("a", "b", col("n").alias("weight")))
    return scores.join(network.terms, "id").select("term", "n_links", "score")


def term_clusters(
    posts: DataFrame, matcher: Matcher, min_posts: int = 2, min_percent: int = 20
) -> DataFrame:
    """Cluster terms into connected components over strong edges.

    An edge is strong if the Jaccard similarity of its terms' posts is at least ``min_percent``%.
    """
    network = CoMentions(posts, matcher, min_posts)
    union_size = col("n_a") + col("n_b") - col("n")
    edges = network.pairs().filter(100 * col("n") >= min_percent * union_size)
    return network.name_groups(
        graphs.connected_components(edges.select("a", "b")), "cluster"
    )


def term_communities(posts: DataFrame, matcher: Matcher) -> DataFrame:
    """Group all matched terms into communities by optimizing co-occurrence graph modularity."""
    network = CoMentions(posts, matcher)
    links = network.links.select("a", "b", col("affinity").alias("weight"))
    return network.name_groups(graphs.communities(links), "community")
