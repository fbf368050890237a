"""Near-duplicate detection with 64-bit SimHash fingerprints (Charikar, 2002).

Documents with identical fingerprints are grouped first. Then, following Manku, Jain and Das Sarma (2007), the bits are
split into more blocks than the maximum Hamming distance, so close fingerprints match on some combination of blocks and
share a bucket. Oversized buckets are split recursively on their unmasked bits, so no match is lost and bucket size does
not grow with the corpus. Each bucket is then divided into a few slices, and each pair of slices forms a *tile* that any
task can compare using ``bit_slices``. Tasks return a spanning forest instead of all matching pairs.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from loanshelf.llm.bit_slices import find_close_pairs
from loanshelf.llm.documents import document_key, select_documents_by_key
from loanshelf.llm.ragged import (
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    flag_run_starts,
)
from loanshelf.llm.words import TokenizedTexts
from loanshelf.llm.workers import apply_text_udf, ship_package
from loanshelf.operators.frames import union_all
from loanshelf.operators.graphs import connected_components
from loanshelf.operators.joins import skew_safe_join
from loanshelf.sources.scratch import materialize

_SEED = 42
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)
_ENTRIES_PER_GROUP = 100_000
_EXPECTED_BUCKET_SIZE = 512
_MAX_SLICES = 8

# A fingerprint's side within its tile. The first slice is compared with the second; a single slice with itself.
_FIRST, _SECOND, _LONE = range(3)


def simhash(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute the SimHash fingerprint as a signed long, by bitwise strict majority over the shingles' XXH64 hashes.

    ASCII letters are lowercased. Text shorter than a shingle counts as one shingle; null or blank text hashes to zero.
    """
    return apply_text_udf(
        text, partial(_compute_fingerprints, shingle_words=shingle_words), "long"
    )


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``fingerprint``, ``component_id`` and ``first`` per document.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``; all texts without words are
    connected to each other. ``component_id`` is the smallest id in the connected component, and is null only if all
    its ids are null. ``first`` is the ``document_key`` of the document with that id.
    """
    fingerprints_df = materialize(
        docs.select(
            document_key().alias("key"),
            simhash("text", shingle_words).alias("fingerprint"),
        )
    )
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min("key").alias("first"))
    )
    components_df = connected_components(
        build_spanning_edges(distinct_df, max_distance)
    )
    labeled_df = distinct_df.join(
        components_df, col("fingerprint") == col("node"), "left"
    ).select(
        "fingerprint", "first", coalesce("component", "fingerprint").alias("component")
    )
    labeled_df = materialize(labeled_df)
    canonical_df = skew_safe_join(
        labeled_df.drop("first"),
        labeled_df.groupBy("component").agg(F.min("first").alias("first")),
        "component",
    )
    return skew_safe_join(fingerprints_df, canonical_df, "fingerprint").select(
        "key.doc_id", "fingerprint", col("first.doc_id").alias("component_id"), "first"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the smallest id in each connected component unchanged."""
    components_df = find_near_duplicates(docs, shingle_words, max_distance)
    return select_documents_by_key(
        docs, components_df.select(col("first").alias("key")).distinct()
    )


def build_spanning_edges(
    distinct_df: DataFrame, max_distance: int, slice_size: int = 2048
) -> DataFrame:
    """Build (``source``, ``target``) edges between distinct ``fingerprint`` values.

    The edges yield the same connected components as the full set of pairs within ``max_distance``.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("the distance must be between 0 and 63 bits")
    spark = distinct_df.sparkSession
    ship_package(spark)
    entries_df, num_tile_rows = _build_bucket_entries(
        distinct_df, max_distance, slice_size
    )
    num_groups = max(
        num_tile_rows // _ENTRIES_PER_GROUP, spark.sparkContext.defaultParallelism
    )

    own_slice = pmod(xxhash64("fingerprint"), "slices")
    other_slice = col("other")
    tile = xxhash64(
        "mask", "bits", least(own_slice, other_slice), greatest(own_slice, other_slice)
    )
    side = (
        when(own_slice < other_slice, _FIRST)
        .when(own_slice > other_slice, _SECOND)
        .otherwise(_LONE)
    )
    return (
        entries_df.withColumn("other", explode(sequence(lit(0), col("slices") - 1)))
        .select(
            pmod(tile, lit(num_groups)).alias("group"),
            tile.alias("tile"),
            side.alias("side"),
            "fingerprint",
        )
        .groupBy("group")
        .applyInArrow(
            lambda tiles: _find_tile_edges(tiles, max_distance),
            "source long, target long",
        )
    )


def _build_bucket_entries(
    distinct_df: DataFrame, max_distance: int, slice_size: int
) -> tuple[DataFrame, int]:
    """Assign fingerprints to buckets, and return the bucket entries and the total row count across all tiles.

    Each entry holds a ``fingerprint`` and the ``mask``, ``bits`` and ``slices`` of a bucket with at least two members.
    Fingerprints are distinct, so a bucket falls within the size limit before its mask runs out of free bits.
    """
    masks = explode(
        lit(build_bucket_masks(distinct_df.count(), max_distance).view(np.int64))
    )
    entries_df = distinct_df.select("fingerprint", masks.alias("mask"))
    level_dfs = []
    num_tile_rows = 0
    is_oversized = (col("slices") > _MAX_SLICES) & (
        bit_count("mask") < 64 - max_distance
    )
    while True:
        entries_df = entries_df.withColumn(
            "bits", col("fingerprint").bitwiseAND(col("mask"))
        )
        sizes_df = entries_df.groupBy("mask", "bits").count().filter("count > 1")
        buckets_df = materialize(
            sizes_df.withColumn("slices", ceil(col("count") / slice_size))
        )
        row_counts = dict(
            buckets_df.groupBy(is_oversized)
            .agg(F.sum(col("count") * col("slices")))
            .collect()
        )
        level_dfs.append(
            skew_safe_join(
                entries_df,
                buckets_df.filter(~is_oversized),
                "mask",
                "bits",
                how="inner",
            )
        )
        num_tile_rows += row_counts.get(False, 0)
        if True not in row_counts:
            return union_all(level_dfs), num_tile_rows
        oversized_df = buckets_df.filter(is_oversized).withColumn(
            "finer", _refine_masks(col("mask"), max_distance + 1)
        )
        members_df = skew_safe_join(
            entries_df, oversized_df, "mask", "bits", how="inner"
        )
        entries_df = materialize(
            members_df.select("fingerprint", explode("finer").alias("mask")).distinct()
        )


def _refine_masks(mask: Column, num_blocks: int) -> Column:
    """Split the mask's free bits into ``num_blocks`` blocks and return one extended mask per block."""
    free_bits = F.filter(lit(1 << np.arange(64)), lambda bit: bit.bitwiseAND(mask) == 0)

    def extend_mask(block: Column) -> Column:
        block_bits = F.filter(free_bits, lambda _, index: index % num_blocks == block)
        return aggregate(block_bits, mask, lambda acc, bit: acc.bitwiseOR(bit))

    return transform(sequence(lit(0), lit(num_blocks - 1)), extend_mask)


def build_bucket_masks(num_fingerprints: int, max_distance: int) -> np.ndarray:
    """Build bit masks such that any two fingerprints within ``max_distance`` match under at least one.

    The masks cover more bits as the number of fingerprints grows.
    """
    num_blocks = max_distance + 1
    while (
        num_blocks < 64
        and num_fingerprints >> 64 * (num_blocks - max_distance) // num_blocks
        > _EXPECTED_BUCKET_SIZE
    ):
        num_blocks += 1
    block_masks = [
        sum(1 << bit for bit in range(block, 64, num_blocks))
        for block in range(num_blocks)
    ]
    return np.array(
        [
            sum(subset)
            for subset in combinations(block_masks, num_blocks - max_distance)
        ],
        np.uint64,
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = TokenizedTexts(pc.ascii_lower(texts))
    joined_words, word_offsets = words.spaced()
    shingle_counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    text_idx = parent_indices(sizes_to_offsets(shingle_counts))
    first_words = concat_ranges(words.bounds[:-1], shingle_counts)
    ends = (
        word_offsets[
            np.minimum(first_words + shingle_words, words.bounds[text_idx + 1])
        ]
        - 1
    )
    shingles = map(
        joined_words.__getitem__,
        map(slice, word_offsets[first_words].tolist(), ends.tolist()),
    )
    hash_bytes = (
        np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
        .view(np.uint8)
        .reshape(-1, 8)
    )

    bit_counts = [
        np.bincount(256 * text_idx + column, minlength=256 * len(texts)).reshape(
            -1, 256
        )
        @ _BITS_OF_BYTE
        for column in hash_bytes.T
    ]
    majority_bits = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return pa.array(
        np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()
    )


def _find_tile_edges(tiles: pa.Table, max_distance: int) -> pa.Table:
    tiles = tiles.sort_by([("tile", "ascending"), ("side", "ascending")])
    tile, side, fingerprints = (
        tiles[name].to_numpy() for name in ("tile", "side", "fingerprint")
    )
    own_slice = 3 * np.cumsum(flag_run_starts(tile)) + side
    other_slice = own_slice + (side == _FIRST)
    starts = np.where(
        side == _LONE, np.arange(len(side)) + 1, np.searchsorted(own_slice, other_slice)
    )
    stops = np.where(
        side == _SECOND, starts, np.searchsorted(own_slice, other_slice, "right")
    )

    nodes, node_idx = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(nodes))
    for left, right in find_close_pairs(fingerprints, starts, stops, max_distance):
        roots = _union_roots(roots, node_idx[left], node_idx[right])
    has_parent = roots != np.arange(len(nodes))
    return pa.table({"source": nodes[has_parent], "target": nodes[roots[has_parent]]})


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the union-find trees of each (``left``, ``right``) pair and return every node's root."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
