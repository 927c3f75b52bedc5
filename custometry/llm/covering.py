"""Link 64-bit fingerprints within a Hamming radius using covering LSH (Pagh, 2016), with no false negatives.

Each bit position is assigned a non-zero vector of `radius + 1` bits. Each non-zero vector v then defines
a mask: the positions whose vector has an odd inner product with v. The vectors of `radius` positions
cannot span the whole space, so some v is orthogonal to all of them, and its mask excludes them all.
Two fingerprints within the radius are therefore equal under at least one mask.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custometry.execution import (
    broadcast_if_small,
    materialize_and_count,
    skew_safe_join,
    materialize,
    union_all,
)

FINGERPRINT_BITS = 64
MAX_BUCKET_SIZE = 16_384


def build_covering_masks(radius: int, fixed_mask: int = 0) -> list[int]:
    """Build covering masks, as signed integers, for fingerprints known to match on the bits in `fixed_mask`."""
    fixed_mask %= 2**FINGERPRINT_BITS
    # Sort unit vectors first so that every mask gains a bit even when few free positions remain.
    vectors = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    free_bits = [bit for bit in range(FINGERPRINT_BITS) if not fixed_mask >> bit & 1]
    masks = (
        fixed_mask
        | sum(
            1 << bit
            for i, bit in enumerate(free_bits)
            if (vectors[i % len(vectors)] & v).bit_count() % 2
        )
        for v in vectors
    )
    return [
        mask - 2**FINGERPRINT_BITS if mask >> (FINGERPRINT_BITS - 1) else mask
        for mask in masks
    ]


def _union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the union-find sets of each pair in `a` and `b`. `roots` maps each element to its set's lowest member."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots


def _find_spanning_edges(
    fingerprints: np.ndarray, buckets: np.ndarray, radius: int
) -> pa.RecordBatch:
    """Return a spanning forest of the near duplicates within each bucket, emitting at most one edge per fingerprint."""
    distinct, node_ids = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(distinct))
    left = np.arange(len(fingerprints))
    bits = fingerprints.view(np.uint64)
    remaining_in_bucket = np.searchsorted(buckets, buckets, "right") - left - 1
    for offset in range(1, remaining_in_bucket.max(initial=0) + 1):
        left = left[remaining_in_bucket[left] >= offset]
        matches = left[np.bitwise_count(bits[left] ^ bits[left + offset]) <= radius]
        roots = _union_sets(roots, node_ids[matches], node_ids[matches + offset])
    non_roots = np.flatnonzero(roots != np.arange(len(distinct)))
    return pa.record_batch({"a": distinct[non_roots], "b": distinct[roots[non_roots]]})


def _find_edges_in_buckets(entries: DataFrame, radius: int) -> DataFrame:
    """Compare fingerprints within each bucket in sorted order, carrying incomplete buckets over to the next batch."""

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        masks = fingerprints = np.empty(0, np.int64)
        for batch in batches:
            masks = np.concatenate([masks, batch["mask"]])
            fingerprints = np.concatenate([fingerprints, batch["fingerprint"]])
            buckets = np.cumsum(
                np.r_[0, (np.diff(masks) != 0) | (np.diff(fingerprints & masks) != 0)]
            )
            last_bucket_start = np.searchsorted(buckets, buckets[-1])
            yield _find_spanning_edges(
                fingerprints[:last_bucket_start], buckets[:last_bucket_start], radius
            )
            masks = masks[last_bucket_start:]
            fingerprints = fingerprints[last_bucket_start:]
        yield _find_spanning_edges(fingerprints, np.zeros_like(fingerprints), radius)

    sorted_df = entries.repartition(_bucket_key(), "mask").sortWithinPartitions(
        _bucket_key(), "mask", "fingerprint"
    )
    return sorted_df.mapInArrow(find_edges, "a bigint, b bigint")


def _bucket_key() -> Column:
    return F.col("fingerprint").bitwiseAND(F.col("mask"))


def _split_buckets(entries: DataFrame, radius: int) -> DataFrame:
    """Split buckets into smaller ones using masks that cover the bits the current mask excludes."""

    @F.arrow_udf("array<bigint>")
    def refine_masks(masks: pa.Array) -> pa.Array:
        encoded = masks.dictionary_encode()
        mask_families = [
            build_covering_masks(radius, mask)
            for mask in encoded.dictionary.to_pylist()
        ]
        return pa.array(mask_families, pa.list_(pa.int64())).take(encoded.indices)

    return entries.select(
        "fingerprint", F.explode(refine_masks("mask")).alias("mask")
    ).distinct()


def find_near_duplicate_edges(
    fingerprints: DataFrame, radius: int, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return edges (`a`, `b`) between distinct `fingerprint` values, with the same connectivity as all pairs within `radius`.

    Buckets larger than `max_bucket_size` are split recursively on the bits in which their members can still
    differ. Each split preserves all pairs and halves those bits, so no task ever holds an oversized bucket.
    """
    if max_bucket_size < 2**radius:
        raise ValueError(
            f"Buckets cannot be split below {2**radius} fingerprints at this radius."
        )
    masks = F.array(
        *(F.lit(mask).cast("bigint") for mask in build_covering_masks(radius))
    )
    entries = fingerprints.select("fingerprint", F.explode(masks).alias("mask"))
    bounded_dfs = []
    while True:
        bucketed_df = entries.withColumn("bucket", _bucket_key())
        oversized_df, n_oversized = materialize_and_count(
            bucketed_df.groupBy("mask", "bucket")
            .count()
            .filter(F.col("count") > max_bucket_size)
        )
        if not n_oversized:
            return _find_edges_in_buckets(union_all([*bounded_dfs, entries]), radius)
        oversized_df = broadcast_if_small(oversized_df, n_oversized)
        bounded_dfs.append(
            skew_safe_join(
                bucketed_df, oversized_df, ["mask", "bucket"], "left_anti"
            ).drop("bucket")
        )
        entries = materialize(
            _split_buckets(
                skew_safe_join(
                    bucketed_df, oversized_df, ["mask", "bucket"], "left_semi"
                ),
                radius,
            )
        )
