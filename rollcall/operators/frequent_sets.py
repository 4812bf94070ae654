"""Level-wise frequent itemset mining over terms that co-occur in posts.

An itemset can be frequent only if its subsets are. Each post's frequent itemsets are therefore
grouped by prefix (all but the last term), and only itemsets with the same prefix are combined into
larger candidates (Zaki, 2000). MLlib's FP-growth is unsuitable because a single post with several
hundred terms causes a stack overflow.
"""

import math
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    concat_ws,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
)

from rollcall.operators.joins import lookup_join
from rollcall.operators.matching import ALL_POSTS_TERM, Matcher
from rollcall.operators.network import PAIRS_PER_TILE
from rollcall.storage.workspace import materialize, release


def frequent_term_sets(
    posts: DataFrame, matcher: Matcher, min_posts: int = 5, one_in: int = 1000
) -> DataFrame:
    """Find sets of two or more terms in at least ``min_posts`` posts and ``1 / one_in`` of posts.

    A post's terms are the union across all its downloads. Only frequent terms are collected per
    post, and their number is bounded by ``one_in`` times the mean number of terms per post.
    """
    is_total = col("term") == ALL_POSTS_TERM
    post_terms = materialize(
        matcher.held_terms(posts, "post_id", every_post=True).distinct()
    )
    min_support = max(
        min_posts, math.ceil(post_terms.filter(is_total).count() / one_in)
    )
    candidates = post_terms.filter(~is_total).selectExpr(
        "post_id AS basket", "string(NULL) AS stem", "term", "1L AS n_posts"
    )

    levels, previous_df = [], post_terms
    for n_terms in count(1):
        candidates = candidates.withColumn("terms", concat_ws(" ", "stem", "term"))
        frequent = materialize(
            candidates.groupBy("terms")
            .agg(
                lit(n_terms).cast("long").alias("n_terms"),
                F.sum("n_posts").alias("n_posts"),
            )
            .filter(col("n_posts") >= min_support)
        )
        levels.append(frequent)
        frequent_candidates = lookup_join(candidates, frequent.select("terms"), "terms")
        prefix_groups = materialize(_group_by_prefix(frequent_candidates))
        release(previous_df)
        previous_df = prefix_groups
        if prefix_groups.isEmpty():
            return reduce(DataFrame.union, levels).filter("n_terms > 1")
        candidates = _combine(prefix_groups)


def _group_by_prefix(itemsets: DataFrame) -> DataFrame:
    """Collect the suffix terms (``endings``) of each prefix (``stem``) per basket.

    Identical groups are merged into one weighted basket. Large groups are split into tiles to
    spread the work across tasks. Each tile is a tail slice of ``endings``, and only its first
    ``n_heads`` terms extend the prefix.
    """
    return (
        itemsets.groupBy("basket", "stem", "n_posts")
        .agg(sort_array(collect_list("term")).alias("endings"))
        .filter(size("endings") > 1)
        .withColumn("n_heads", ceil(PAIRS_PER_TILE / size("endings")).cast("int"))
        .withColumn("start", explode(expr("sequence(1, size(endings) - 1, n_heads)")))
        .groupBy(
            "stem", expr("slice(endings, start, size(endings)) AS endings"), "n_heads"
        )
        .agg(F.sum("n_posts").alias("n_posts"))
        .withColumn("basket", monotonically_increasing_id())
    )


def _combine(prefix_groups: DataFrame) -> DataFrame:
    """Generate candidates by appending each suffix to its prefix and pairing it with later ones."""
    exploded = prefix_groups.selectExpr(
        "*", "posexplode(slice(endings, 1, n_heads)) AS (pos, ending)"
    )
    later_suffixes = F.slice("endings", col("pos") + 2, size("endings"))
    return exploded.withColumn("stem", concat_ws(" ", "stem", "ending")).select(
        "basket", "stem", explode(later_suffixes).alias("term"), "n_posts"
    )
