"""Near-duplicate detection using SimHash and covering locality-sensitive hashing (Pagh, 2016).

A covering family is a set of bit masks such that, for any `radius` bits, at least one mask clears them all. Every
pair within the radius therefore shares a bucket in some table, so there are no false negatives. An oversized bucket
is split by a covering family over the bits that its mask clears, which preserves that guarantee.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import cycle, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from termcast.functions.numbers import ColumnOrName
from termcast.llm.batches import map_slices, iter_slices
from termcast.llm.columns import utf8_bytes
from termcast.llm.components import connected_components
from termcast.llm.rows import (
    with_surrogate_key,
    row_identity,
    salted_join,
    join_full_rows,
)
from termcast.sources.scratch import keeps_only_result, materialize

SHINGLE_WORDS = 3
HAMMING_RADIUS = 2
SEED = 42
BUCKET_SIZE = 256

_SHINGLES_PER_CHUNK = 2**15
_FINGERPRINTS_PER_SLICE = 2**14


def simhash(text: ColumnOrName = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's 64-bit fingerprint: the bits set in more than half of its word shingles' XXH64 hashes.

    Text is ASCII-lowercased, and every occurrence of a shingle counts. A text with fewer than `shingle_words` words
    forms a single shingle, and a text with no words has fingerprint 0.
    """

    def fingerprint_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(
                [
                    _compute_fingerprint(text_bytes, shingle_words)
                    for text_bytes in texts.to_pylist()
                ],
                pa.int64(),
            )

    return map_slices(utf8_bytes(text), fingerprint_batches, "bigint")


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), dtype="<u8"
    )
    bit_counts = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_CHUNK):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_CHUNK].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


@keeps_only_result
def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance `radius`.

    Returns `doc_id`, `fingerprint`, `component_id` (the group's smallest id, or null if it has none), `group_size`,
    `kept` and `row_hash` for each input row. Exactly one row per group, with that smallest id, is marked `kept`,
    even among duplicate rows. Null, empty and blank texts have fingerprint 0 and are matched normally. Other
    columns only break ties, and empty input returns no rows.

    Args:
        bucket_size: maximum number of fingerprints compared pairwise in a bucket. Doesn't affect the result.
    """
    doc_fingerprints = with_surrogate_key(
        docs.select(
            *row_identity(docs), simhash("text", shingle_words).alias("fingerprint")
        )
    )
    sort_key = F.struct(F.isnull("doc_id"), "doc_id", "row_hash", "serial")
    distinct_fingerprints = with_surrogate_key(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("own_best"), F.count("*").alias("n_rows")
        )
    )

    components = connected_components(
        build_hamming_edges(distinct_fingerprints, radius, bucket_size)
    ).toDF("fingerprint", "component")
    assignments = distinct_fingerprints.join(components, "fingerprint", "left")
    assignments = materialize(
        assignments.withColumn("component", F.coalesce("component", "fingerprint"))
    )
    groups = assignments.groupBy("component").agg(
        F.min("own_best").alias("best"), F.sum("n_rows").alias("group_size")
    )
    fingerprint_groups = salted_join(assignments, groups, "component").select(
        "fingerprint", "best", "group_size"
    )
    return salted_join(doc_fingerprints, fingerprint_groups, "fingerprint").select(
        "doc_id",
        "fingerprint",
        F.col("best.doc_id").alias("component_id"),
        "group_size",
        (F.col("serial") == F.col("best.serial")).alias("kept"),
        "row_hash",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Return the rows that `near_duplicates` marks as `kept`, with all their original columns."""
    return join_full_rows(
        docs, near_duplicates(docs, shingle_words, radius).filter("kept")
    )


def covering_masks(radius: int, fixed_mask: int = 0) -> list[int]:
    """Return signed 64-bit masks that include `fixed_mask`, such that any `radius` other bits are clear in some mask.

    Each free bit is assigned a nonzero vector over GF(2) of dimension radius + 1. Each such vector v defines a mask
    of the bits whose vectors aren't orthogonal to v, and for any `radius` vectors some v is orthogonal to them all.
    Unit vectors are assigned first, so every mask sets a new bit as long as more than `radius` bits are free.
    """
    vectors = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    free_bits = [
        bit
        for bit in (*(1 << position for position in range(63)), -(1 << 63))
        if not fixed_mask & bit
    ]
    return [
        fixed_mask
        | sum(
            bit
            for bit, bit_vector in zip(free_bits, cycle(vectors))
            if (bit_vector & v).bit_count() % 2
        )
        for v in vectors
    ]


def build_hamming_edges(
    distinct_fingerprints: DataFrame, radius: int, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Build edges (`a`, `b`) over distinct `fingerprint` values with the same connectivity as all pairs within `radius`."""
    if radius < 0 or bucket_size < 2**radius:
        raise ValueError(
            "radius must not be negative, and bucket_size must be at least 2 ** radius"
        )
    bucket_keys = ["mask", "shown"]
    pending_df = distinct_fingerprints.select(
        "fingerprint", F.lit(0).cast("long").alias("coarse")
    )
    masks = [0]
    buckets_by_level = []
    while masks:
        hashed_df = pending_df.select(
            "fingerprint", F.explode(_refine_masks(masks, radius)).alias("mask")
        )
        hashed_df = hashed_df.withColumn("shown", F.expr("fingerprint & mask"))
        oversized_buckets = materialize(
            hashed_df.groupBy(*bucket_keys).count().filter(F.col("count") > bucket_size)
        )
        buckets_by_level.append(
            hashed_df.join(oversized_buckets, bucket_keys, "left_anti")
            .groupBy(*bucket_keys)
            .agg(F.collect_list("fingerprint"))
        )
        # The possible masks depend only on the radius, so this collect doesn't grow with the data.
        if masks := [
            row.mask for row in oversized_buckets.select("mask").distinct().collect()
        ]:
            overflow_df = hashed_df.join(
                oversized_buckets, bucket_keys, "left_semi"
            ).selectExpr("fingerprint", "mask AS coarse")
            pending_df = materialize(overflow_df.distinct())

    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_slices(batches, _FINGERPRINTS_PER_SLICE, by="members"):
            yield pa.record_batch(
                _spanning_forest_edges(
                    _find_pairs_within_radius(batch["members"], radius)
                ),
                names=["a", "b"],
            )

    buckets = (
        reduce(DataFrame.union, buckets_by_level).drop(*bucket_keys).toDF("members")
    )
    return buckets.filter(F.size("members") > 1).mapInArrow(
        generate_edges, "a bigint, b bigint"
    )


def _refine_masks(masks: list[int], radius: int) -> Column:
    """Look up the covering family that splits the buckets of each row's `coarse` mask, which must be in `masks`."""
    families = {
        mask: ", ".join(
            f"{refined_mask}L" for refined_mask in set(covering_masks(radius, mask))
        )
        for mask in masks
    }
    return F.expr(
        f"map({', '.join(f'{mask}L, array({family})' for mask, family in families.items())})[coarse]"
    )


def _find_pairs_within_radius(buckets: pa.ListArray, radius: int) -> np.ndarray:
    """Return each bucket's fingerprint pairs within Hamming distance `radius`, as one (2, n_pairs) array."""
    fingerprints = buckets.flatten().to_numpy()
    bucket_sizes = buckets.value_lengths().to_numpy()
    bucket_ends = np.repeat(np.cumsum(bucket_sizes), bucket_sizes)
    indices, pairs = np.arange(len(fingerprints)), []
    for offset in range(1, bucket_sizes.max()):
        indices = indices[indices + offset < bucket_ends[indices]]
        candidates = fingerprints[np.stack([indices, indices + offset])]
        pairs.append(
            candidates[
                :,
                np.bitwise_count((candidates[0] ^ candidates[1]).view(np.uint64))
                <= radius,
            ]
        )
    return np.hstack(pairs)


def _spanning_forest_edges(pairs: np.ndarray) -> list[np.ndarray]:
    """Reduce the pairs to at most one edge per node while preserving their connected components."""
    nodes, edges = np.unique(pairs, return_inverse=True)
    edges = edges.reshape(pairs.shape)
    root = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        edges = root[edges]
        edges = edges[:, edges[0] != edges[1]]
    has_parent = root != np.arange(len(nodes))
    return [nodes[has_parent], nodes[root[has_parent]]]
