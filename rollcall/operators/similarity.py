"""Exact Jaccard similarity join on the term sets of feeds, without an all-pairs comparison.

Feeds with identical term sets are deduplicated to one representative. Remaining pairs must pass a
series of filters, none of which produces false negatives, before their overlap is computed:

1. Candidates are generated only from the rarest terms, and only if the set sizes and the remaining
   terms still allow a match (prefix and position filters; Xiao, Wang, Lin and Yu, 2008). If a
   one-term signature yields too many pairs, it is extended to two terms, then three, and so on.
2. The Hamming distance between their parity bitmaps must not exceed the allowed symmetric
   difference of the sets (Sandes, Teodoro and Melo, 2017). Larger sets get wider bitmaps, since
   they would otherwise always pass.
3. They must share at least two signatures.

Only one-term signatures are shuffled, a bounded number for each term of a feed. Longer signatures,
and the pairs pruned by the bitmap filter, exist only within a task and are processed in batches.
Sets are stored as one row per term, so even a very large feed is distributed across tasks.
"""

import sys
from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    broadcast,
    ceil,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    pmod,
    sequence,
    xxhash64,
)

from rollcall.operators.joins import (
    SAMPLE_FRACTION,
    fits_broadcast,
    lookup_join,
    sample_rows,
)
from rollcall.operators.matching import Matcher
from rollcall.operators.ordering import rank_within
from rollcall.session import shuffle_partitions
from rollcall.storage.workspace import materialize

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TERMS_PER_BITMAP_WORD = 16
_FEWEST_BITMAP_WORDS = 4
_MOST_BITMAP_WORDS = 32
# Sizes that differ by less than this factor tend to share a band.
_BAND_RATIO = 1.25
# Generating one signature costs about as much as filtering this many pairs.
_PAIRS_PER_SIGNATURE = 2
# Feeds above this size use only one-term signatures, as extending them would fan out too much.
_LARGEST_LENGTHENED = 64
_SIGNATURES_PER_GROUP = 100_000
_ROWS_AT_ONCE = 50_000


def similar_feeds(
    posts: DataFrame, matcher: Matcher, min_percent: int = 50, min_shared: int = 5
) -> DataFrame:
    """Find feed pairs with at least ``min_shared`` shared terms and ``min_percent``% similarity."""
    if not 0 < min_percent <= 100 or min_shared < 1:
        raise ValueError("min_percent must be from 1 to 100, and min_shared at least 1")
    feed_terms = materialize(matcher.held_terms(posts, "feed_id").distinct())
    small = fits_broadcast(feed_terms)
    feeds = _fingerprint_feeds(feed_terms, min_shared, small)
    representatives = feeds.filter("feed_id = leader").drop("leader")

    doc_freqs = feed_terms.groupBy("term").agg(count("*").alias("n_feeds"))
    term_sets = lookup_join(
        feed_terms, representatives.drop("bitmap"), "feed_id", small=small
    )
    term_sets = lookup_join(
        term_sets, doc_freqs, "term", small=small, sample=sample_rows(feed_terms)
    )
    ranked_terms = rank_within(term_sets, "feed_id", ["n_feeds", "term"]).filter(
        "n_feeds > 1"
    )
    ranked_terms = lookup_join(
        ranked_terms, representatives["feed_id", "bitmap"], "feed_id"
    )
    signature_matches = generate_candidate_pairs(ranked_terms, min_percent, min_shared)
    candidates = materialize(_candidates(signature_matches, min_shared))

    overlaps = (
        lookup_join(
            candidates, feed_terms.selectExpr("feed_id AS x", "term"), "x", small=small
        )
        .join(feed_terms.selectExpr("feed_id AS y", "term"), ["y", "term"])
        .groupBy("x", "y", "sizes")
        .agg(count("*").alias("n_shared"))
        .union(representatives.selectExpr("feed_id", "feed_id", "2 * size", "size"))
    )
    n_shared = col("n_shared")
    union_size = col("sizes") - n_shared
    similar = overlaps.filter(
        (n_shared >= min_shared) & (100 * n_shared >= min_percent * union_size)
    )
    similar = similar.withColumn("jaccard", n_shared / union_size)
    return _expand_to_member_pairs(
        similar if small else materialize(similar), feeds, small
    )


def generate_candidate_pairs(
    ranked_terms: DataFrame, min_percent: int, min_shared: int
) -> DataFrame:
    """Return one row per *signature* shared by feeds ``x`` and ``y`` that pass the bitmap filter.

    With terms ranked rarest first, a pair's n-th shared term must leave room for the remaining
    ones, which bounds its rank. A signature is a sequence of potentially consecutive shared terms,
    starting at the first or second, so a similar pair shares two at any signature length.
    A feed's leading ranks may be omitted if no other feed has those terms.
    """
    depth = max(min_shared - 2, 0)

    def process_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _generate_group_candidates(
            pa.Table.from_batches(batches), min_percent, depth
        )

    id_type = ranked_terms.schema["feed_id"].dataType.simpleString()
    return (
        _partition_signatures(
            _initial_signatures(ranked_terms, min_percent, min_shared, depth)
        )
        .repartition(shuffle_partitions(ranked_terms.sparkSession), "band", "group")
        .groupBy("band", "group")
        .applyInArrow(
            process_group, f"x {id_type}, y {id_type}, size_x long, size_y long"
        )
    )


def _fingerprint_feeds(feed_terms: DataFrame, min_size: int, small: bool) -> DataFrame:
    """Compute each feed's ``size``, ``bitmap`` and representative (``leader``).

    The representative is the smallest ``feed_id`` with the same 128-bit term set hash.
    """
    hash_halves = (bit_xor(xxhash64(lit(seed), "term")) for seed in (0, 1))
    bitmap_words = (
        expr(f"bit_xor(if(bit div 64 = {word_index}, shiftleft(1L, bit % 64), 0))")
        for word_index in range(_MOST_BITMAP_WORDS)
    )
    # Widths are powers of two, so that any bitmap can be folded to the width of a narrower one.
    target_width = (
        f"shiftleft(1, int(ceil(log2(ceil(size / {_TERMS_PER_BITMAP_WORD})))))"
    )
    width = (
        f"greatest({_FEWEST_BITMAP_WORDS}, least({target_width}, {_MOST_BITMAP_WORDS}))"
    )
    folded_bitmap = f"""transform(sequence(0, width - 1), word -> aggregate(
        sequence(word, {_MOST_BITMAP_WORDS - 1}, width), 0L, (bits, i) -> bits ^ bitmap[i]))"""
    feeds = (
        feed_terms.withColumn("bit", pmod(F.hash("term"), 64 * _MOST_BITMAP_WORDS))
        .groupBy("feed_id")
        .agg(
            count("*").alias("size"),
            array(*bitmap_words).alias("bitmap"),
            concat_ws(":", *hash_halves).alias("hash"),
        )
        .filter(col("size") >= min_size)
        .withColumn("width", expr(width))
        .selectExpr("feed_id", "size", f"{folded_bitmap} AS bitmap", "hash")
    )
    representatives = feeds.groupBy("hash").agg(F.min("feed_id").alias("leader"))
    return materialize(
        lookup_join(feeds, representatives, "hash", small=small).drop("hash")
    )


def _candidates(signature_matches: DataFrame, min_shared: int) -> DataFrame:
    """Return distinct pairs ``x, y`` that pass the filters, smaller feed first, with ``sizes``."""
    return (
        signature_matches.filter("size_x < size_y OR size_x = size_y AND x < y")
        .groupBy("x", "y", expr("size_x + size_y AS sizes"))
        .count()
        .filter(col("count") >= min(2, min_shared))
        .drop("count")
    )


def _initial_signatures(
    ranked_terms: DataFrame, min_percent: int, min_shared: int, depth: int
) -> DataFrame:
    """Generate a feed's one-term prefix signatures for each size band it could match.

    ``slack`` is how many more terms a match may skip. ``following`` holds the hashes of all terms
    that could be among the next ``depth`` shared, and is empty if the signature is not extensible.
    """
    feed_window = (
        Window.partitionBy("feed_id")
        .orderBy("rank")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    is_extensible = col("size") <= _LARGEST_LENGTHENED
    term_hashes = collect_list(F.hash("term")).over(feed_window)
    suffix = expr("slice(later, int(size(later) - size + rank + 1), int(size))")
    with_suffix = (
        ranked_terms.filter(is_extensible)
        .withColumn("later", term_hashes)
        .withColumn("later", suffix)
        .union(
            ranked_terms.filter(~is_extensible).withColumn(
                "later", array().cast("array<int>")
            )
        )
    )
    partner_size_bounds = f"""stack(2, false, size, size * 100 div {min_percent},
        true, ceil(size * {min_percent} / 100), size) AS (is_larger, smallest, largest)"""
    feed_band = _size_band(col("size"))
    partner_band = col("partner_band")
    bands = explode(sequence(_size_band(col("smallest")), _size_band(col("largest"))))
    min_partner_size = greatest(
        "smallest", ceil(F.pow(_BAND_RATIO, partner_band) - 1e-6)
    )
    min_overlap = ceil(
        (col("size") + min_partner_size) * min_percent / (100 + min_percent)
    )
    max_rank = col("size") - greatest(min_overlap, lit(min_shared)) + min(2, min_shared)
    bucket = xxhash64(
        "term", least(feed_band, partner_band), greatest(feed_band, partner_band)
    )
    following = expr(f"slice(later, 1, int(slack + {depth})) AS following")
    return (
        with_suffix.selectExpr("*", partner_size_bounds)
        .withColumn("partner_band", bands)
        .withColumns(
            {
                "band": least(feed_band, partner_band),
                "place": bucket,
                "slack": max_rank - col("rank"),
            }
        )
        .filter("slack >= 0")
        .select(
            "band",
            "place",
            "is_larger",
            "feed_id",
            "size",
            "bitmap",
            "slack",
            following,
        )
    )


def _partition_signatures(signatures: DataFrame) -> DataFrame:
    """Assign each signature to a task-sized ``group`` that co-locates it with its matches.

    A skewed bucket (``place``) is salted on both sides, and each pair of salts becomes a new
    bucket. Sampling affects only how the work is distributed, not the result.
    """
    load = (count("*") / SAMPLE_FRACTION / _SIGNATURES_PER_GROUP).alias("share")
    bucket_loads = materialize(
        sample_rows(signatures.select("place")).groupBy("place").agg(load)
    )
    n_groups = int(bucket_loads.agg(F.sum("share")).first()[0] or 0) + 1
    skewed_buckets = bucket_loads.filter("share > 1").select(
        "place", ceil("share").alias("parts")
    )
    salt = "pmod(xxhash64(feed_id), parts)"
    sub_bucket = expr(f"if(is_larger, {salt} * parts + other, other * parts + {salt})")
    return (
        signatures.join(broadcast(skewed_buckets), "place", "left")
        .fillna({"parts": 1})
        .withColumn("other", explode(sequence(lit(0), col("parts") - 1)))
        .withColumn("place", xxhash64("place", sub_bucket))
        .select(*signatures.columns, pmod("place", n_groups).alias("group"))
    )


class _Signatures(NamedTuple):
    """Task-local signatures with a bucket (``place``), source ``row`` and next-term ``cursor``."""

    place: np.ndarray
    is_larger: np.ndarray
    slack: np.ndarray
    cursor: np.ndarray
    row: np.ndarray

    def take(self, indexer: np.ndarray | slice) -> Self:
        return self._make(column[indexer] for column in self)


def _generate_group_candidates(
    group: pa.Table, min_percent: int, depth: int
) -> Iterator[pa.RecordBatch]:
    """Yield the candidate pairs in one signature group that pass the bitmap filter."""
    feed_ids = group["feed_id"].combine_chunks()
    sizes = group["size"].to_numpy()
    widths = pc.list_value_length(group["bitmap"]).to_numpy()
    folds = widths // widths.min()
    words = pc.list_flatten(group["bitmap"]).to_numpy().view(np.uint64)
    bitmaps = np.bitwise_xor.reduceat(
        words.reshape(-1, widths.min()), folds.cumsum() - folds
    )

    lengths = pc.list_value_length(group["following"]).to_numpy()
    term_hashes = pc.list_flatten(group["following"]).to_numpy().astype(np.uint32)
    signatures = _Signatures(
        *(group[name].to_numpy() for name in ("place", "is_larger", "slack")),
        cursor=np.where(lengths > 0, lengths.cumsum() - lengths, -1),
        row=np.arange(group.num_rows),
    )
    for x, y in _pairs(signatures, term_hashes, depth):
        hamming_dist = np.bitwise_count(bitmaps.take(x, 0) ^ bitmaps.take(y, 0)).sum(
            1, np.int64
        )
        is_close = hamming_dist * (100 + min_percent) <= (sizes[x] + sizes[y]) * (
            100 - min_percent
        )
        x, y = x[is_close], y[is_close]
        yield pa.record_batch(
            {
                "x": feed_ids.take(x),
                "y": feed_ids.take(y),
                "size_x": sizes[x],
                "size_y": sizes[y],
            }
        )


def _pairs(
    signatures: _Signatures, term_hashes: np.ndarray, depth: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indexes of (smaller, larger) feed pairs that share a bucket.

    Hot buckets are split recursively by extending their signatures.
    """
    signatures = signatures.take(np.lexsort((signatures.is_larger, signatures.place)))
    _, starts, bucket = np.unique(
        signatures.place, return_index=True, return_inverse=True
    )
    signatures = signatures._replace(place=bucket)
    n_larger = np.bincount(bucket, signatures.is_larger).astype(np.int64)
    n_smaller = np.bincount(bucket) - n_larger
    n_extended = np.bincount(
        bucket, np.where(signatures.cursor < 0, np.inf, signatures.slack + 1)
    )
    is_hot = (n_larger * n_smaller > _PAIRS_PER_SIGNATURE * n_extended) & (depth > 0)

    n_partners = np.where(signatures.is_larger & ~is_hot[bucket], n_smaller[bucket], 0)
    for batch in _split_into_batches(n_partners):
        larger, offset = _repeat_with_index(batch, n_partners[batch])
        yield signatures.row[starts[bucket[larger]] + offset], signatures.row[larger]
    for batch in _split_into_batches(np.where(is_hot, n_extended, 0)):
        bucket_start, offset = _repeat_with_index(
            starts[batch], n_smaller[batch] + n_larger[batch]
        )
        original = signatures.take(bucket_start + offset)
        extended = _extend_signatures(original, term_hashes)
        # Near-duplicates also share their extended signatures, so extending would only add pairs.
        reduces_pairs = (
            _count_remaining_pairs(extended, len(starts)) < n_larger * n_smaller
        )
        yield from _pairs(
            extended.take(reduces_pairs[extended.place >> 32]), term_hashes, depth - 1
        )
        yield from _pairs(original.take(~reduces_pairs[original.place]), term_hashes, 0)


def _extend_signatures(signatures: _Signatures, term_hashes: np.ndarray) -> _Signatures:
    """Extend each signature with every possible next shared term."""
    indexes, n_skipped = _repeat_with_index(
        np.arange(len(signatures.row)), signatures.slack + 1
    )
    bucket, is_larger, slack, cursor, row = signatures.take(indexes)
    bucket = bucket << 32 | term_hashes[cursor + n_skipped]
    return _Signatures(
        bucket, is_larger, slack - n_skipped, cursor + n_skipped + 1, row
    )


def _count_remaining_pairs(extended: _Signatures, n_buckets: int) -> np.ndarray:
    """Count the pairs produced by extended signatures, per parent bucket."""
    bucket_keys, bucket = np.unique(extended.place, return_inverse=True)
    n_pairs = np.bincount(bucket, extended.is_larger) * np.bincount(
        bucket, ~extended.is_larger
    )
    return np.bincount(bucket_keys >> 32, n_pairs, n_buckets)


def _split_into_batches(n_rows: np.ndarray) -> list[np.ndarray]:
    """Batch the nonzero positions of ``n_rows`` so each batch has about ``_ROWS_AT_ONCE`` rows."""
    positions = np.flatnonzero(n_rows)
    boundaries = (
        np.flatnonzero(np.diff(n_rows[positions].cumsum() // _ROWS_AT_ONCE)) + 1
    )
    return np.split(positions, boundaries) if len(positions) else []


def _repeat_with_index(
    values: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each value repeated ``counts`` times, and the zero-based index of each repetition."""
    return values.repeat(counts), np.arange(counts.sum()) - (
        counts.cumsum() - counts
    ).repeat(counts)


def _size_band(size: Column) -> Column:
    return floor(log(_BAND_RATIO, size))


def _expand_to_member_pairs(
    pairs: DataFrame, feeds: DataFrame, small: bool
) -> DataFrame:
    """Expand pairs of representatives, including self-pairs, into pairs of their member feeds."""
    x_members = lookup_join(
        pairs, feeds.selectExpr("leader AS x", "feed_id AS a"), "x", small=small
    )
    # Repartition by member so that a large group doesn't skew the second join.
    member_pairs = lookup_join(
        x_members.repartition("a"),
        feeds.selectExpr("leader AS y", "feed_id AS b"),
        "y",
        small=small,
    )
    return member_pairs.filter("x != y OR a < b").selectExpr(
        "least(a, b) AS feed_a", "greatest(a, b) AS feed_b", "n_shared", "jaccard"
    )
