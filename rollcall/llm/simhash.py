"""Near-duplicate detection using SimHash and an inverted index of fingerprint bytes.

Fingerprints at Hamming distance ``d`` match in at least ``8 - d`` of their eight bytes. The index
maps each (position, byte) pair to a posting list of fingerprints. Candidate pairs from the same
list are filtered on that minimum number of matching bytes, then verified by exact distance.

There are only 2,048 single-byte posting lists, so they are intersected until they are short. This
preserves recall: the first ``n`` matching bytes of a close pair lie within the first ``d + n``
positions.

Skewed lists, such as those for heavily duplicated texts, are split into blocks across tasks.
Searching within each block already connects most of a skewed list, so only the fringe (fingerprints
outside its largest component) is compared against all other blocks. Tasks emit only spanning edges
for the components they find, never all pairs.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, count, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    isnull,
    lit,
    max_by,
    pmod,
    sequence,
    sort_array,
    when,
    xxhash64,
)

from rollcall.llm.arrays import split_by_size
from rollcall.llm.rows import join_key, unwrap, wrap
from rollcall.llm.text import apply_text_udf
from rollcall.operators.graphs import connected_components
from rollcall.operators.joins import lookup_join
from rollcall.storage.workspace import materialize

_SEED = 42
_FINGERPRINT_BYTES = 8
_MEAN_LIST_LENGTH = 64
_MEMBERS_PER_BATCH = 1 << 14


def fingerprint(text: Column | str, shingle_length: int = 4) -> Column:
    """Compute the 64-bit SimHash of a text as a long.

    A bit is set if it is set in the XXH64 hash of more than half of the text's word shingles, after
    ASCII lowercasing. A text with fewer than ``shingle_length`` words forms a single shingle. Null
    and blank texts hash to 0.
    """
    if shingle_length < 1:
        raise ValueError(f"a shingle has at least one word, not {shingle_length}")
    return apply_text_udf(
        partial(_compute_fingerprint, shingle_length=shingle_length), "long", text
    )


def near_duplicate_groups(
    documents: DataFrame,
    shingle_length: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id`` (the minimum id in its component).

    Fingerprints are connected if they differ in at most ``max_distance`` bits. Null and blank texts
    share the fingerprint 0. Duplicate rows are preserved. Rows with null ids are matched normally;
    ``component_id`` is null only if every id in the connected component is null.
    """
    fingerprint_col = fingerprint(text_column, shingle_length).alias("fingerprint")
    members = documents.select(col(id_column).alias("member"), fingerprint_col)
    grouped = _assign_representatives(members, max_distance).select(
        "member", "fingerprint", "leader"
    )
    return grouped.toDF(id_column, "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_length: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate to exactly one row per ``near_duplicate_groups`` group, preserving all columns.

    The row with the smallest id is kept. Null ids sort last, and ties are broken by text hash.
    """
    row_key = join_key(isnull(id_column), id_column, xxhash64(text_column))
    fingerprint_col = fingerprint(text_column, shingle_length).alias("fingerprint")
    grouped = _assign_representatives(
        documents.select(row_key.alias("member"), fingerprint_col), max_distance
    )
    duplicate_keys = materialize(
        grouped.groupBy("member")
        .agg(
            expr("every(member = leader)").alias("leads"), F.count("*").alias("n_rows")
        )
        .filter("NOT leads OR n_rows > 1")
    )
    flagged = lookup_join(
        wrap(documents, member=row_key), duplicate_keys, "member", "left"
    )
    deduped = flagged.filter("leads IS NULL")
    if not duplicate_keys.filter("leads").isEmpty():
        deduped = deduped.unionByName(
            flagged.filter("leads").dropDuplicates(["member"])
        )
    return unwrap(deduped)


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, block_size: int = 4096
) -> DataFrame:
    """Return edges ``a, b`` with the same components as all pairs within ``max_distance`` bits.

    ``fingerprints`` must be materialized and have unique ``fingerprint`` values.
    """
    if not 0 <= max_distance < _FINGERPRINT_BYTES:
        raise ValueError(
            f"shared bytes only reveal distances from 0 to 7, not {max_distance}"
        )
    postings = _build_postings(fingerprints, max_distance)
    sizes = postings.groupBy("list").agg(
        ceil(F.count("*") / block_size).alias("n_blocks")
    )
    skewed_lists = materialize(sizes.filter("n_blocks > 1"))
    postings = lookup_join(postings, skewed_lists, "list", "left")
    edges = _find_edges(
        postings.withColumn("tile", _assign_block(col("n_blocks"))), max_distance
    )
    if skewed_lists.isEmpty():
        return edges
    edges = materialize(edges)
    labels = connected_components(edges).toDF("fingerprint", "label")
    skewed_postings = postings.filter("n_blocks > 1").join(
        labels, "fingerprint", "left"
    )
    return edges.union(
        _find_edges(
            _build_fringe_tiles(materialize(skewed_postings), block_size), max_distance
        )
    )


def _compute_fingerprint(text: bytes, shingle_length: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, start, None) for start in range(min(shingle_length, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()


def _assign_representatives(members: DataFrame, max_distance: int) -> DataFrame:
    """Add ``leader``, the minimum member of each component, to ``member, fingerprint`` rows."""
    members = materialize(members)
    distinct = materialize(
        members.groupBy("fingerprint").agg(F.min("member").alias("member"))
    )
    labels = connected_components(find_spanning_edges(distinct, max_distance))
    labelled = materialize(
        distinct.join(
            labels.toDF("fingerprint", "label"), "fingerprint", "left"
        ).withColumn("label", coalesce("label", "fingerprint"))
    )
    representatives = materialize(
        labelled.groupBy("label").agg(F.min("member").alias("leader"))
    )
    members = lookup_join(members, labelled.drop("member"), "fingerprint")
    return lookup_join(members, representatives, "label")


def _build_postings(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Explode fingerprints into postings so that every close pair shares at least one ``list``."""
    n_lists = fingerprints.count() / _MEAN_LIST_LENGTH
    n_key_bytes = 1
    while (
        256**n_key_bytes < n_lists and n_key_bytes < _FINGERPRINT_BYTES - max_distance
    ):
        n_key_bytes += 1
    # Hash collisions are harmless: the colliding lists are just searched together.
    list_keys = [
        xxhash64(
            *(expr(f"{pos} << 8 | fingerprint >> {8 * pos} & 255") for pos in positions)
        )
        for positions in combinations(range(max_distance + n_key_bytes), n_key_bytes)
    ]
    return fingerprints.select("fingerprint", explode(array(*list_keys)).alias("list"))


def _assign_block(n_blocks: Column) -> Column:
    return pmod(xxhash64("list", "fingerprint"), n_blocks)


def _build_fringe_tiles(skewed_postings: DataFrame, block_size: int) -> DataFrame:
    """Pair each fringe block with every other block in its posting list, one ``tile`` per pair.

    The core is the list's largest component so far, and the fringe is everything else. Pairs of
    core blocks are skipped because they are already connected.
    """
    cores = materialize(
        skewed_postings.groupBy("list", coalesce("label", "fingerprint").alias("label"))
        .count()
        .groupBy("list")
        .agg(
            max_by("label", "count").alias("core"),
            ceil(F.max("count") / block_size).alias("n_core"),
            ceil((F.sum("count") - F.max("count")) / block_size).alias("n_fringe"),
        )
        .filter("n_fringe > 0")
    )
    in_core = coalesce("label", "fingerprint") == col("core")
    n_core = col("n_core")
    n_fringe = col("n_fringe")
    block_id = when(in_core, n_fringe + _assign_block(n_core)).otherwise(
        _assign_block(n_fringe)
    )
    n_partners = n_fringe + when(in_core, 0).otherwise(n_core)
    return (
        lookup_join(skewed_postings, cores, "list")
        .withColumn("own", block_id)
        .withColumn("partner", explode(sequence(lit(0), n_partners - 1)))
        .filter("partner != own")
        .withColumn("tile", sort_array(array("own", "partner")))
    )


def _find_edges(postings: DataFrame, max_distance: int) -> DataFrame:
    lists = postings.groupBy("list", "tile").agg(
        collect_list("fingerprint").alias("members")
    )
    candidates = lists.select("members").filter("size(members) > 1")
    find_batch_edges = partial(_find_edges_in_batches, max_distance=max_distance)
    return candidates.mapInArrow(find_batch_edges, "a long, b long").distinct()


def _find_edges_in_batches(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in split_by_size(
            batch["members"].value_lengths().to_numpy(), _MEMBERS_PER_BATCH
        ):
            lists = batch["members"][chunk]
            members = lists.flatten().to_numpy()
            vertices, vertex_indices = np.unique(members, return_inverse=True)
            roots = np.arange(len(vertices))
            for a, b in _find_close_pairs(
                members, lists.value_lengths().to_numpy(), max_distance
            ):
                roots = _union_components(roots, vertex_indices[a], vertex_indices[b])
            non_root = vertices[roots] != vertices
            yield pa.record_batch(
                {"a": vertices[roots[non_root]], "b": vertices[non_root]}
            )


def _find_close_pairs(
    members: np.ndarray, list_lengths: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield indices of pairs within ``max_distance`` bits in each list, by increasing offset."""
    list_ends = np.repeat(np.cumsum(list_lengths), list_lengths)
    left = np.arange(len(members))
    for offset in count(1):
        left = left[left + offset < list_ends[left]]
        if not len(left):
            return
        diff_bits = (members[left] ^ members[left + offset]).view(np.uint64)
        matching_bytes = np.bitwise_count(
            (diff_bits.view(np.uint8) == 0).view(np.uint64)
        )
        is_candidate = matching_bytes >= _FINGERPRINT_BYTES - max_distance
        verified = left[is_candidate][
            np.bitwise_count(diff_bits[is_candidate]) <= max_distance
        ]
        yield verified, verified + offset


def _union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge edges into a union-find forest where each vertex points to its component's minimum."""
    while (disjoint := roots[a] != roots[b]).any():
        a, b = roots[a[disjoint]], roots[b[disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
