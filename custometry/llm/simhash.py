"""Near-duplicate detection with SimHash: group documents whose fingerprints are within a small Hamming distance."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from custometry.execution import skew_safe_join, materialize, measure
from custometry.llm.corpus import (
    document_key,
    pack_columns,
    filter_documents_by_keys,
    text_or_empty,
    configure_arrow_batch_size,
)
from custometry.llm.covering import (
    FINGERPRINT_BITS,
    MAX_BUCKET_SIZE,
    find_near_duplicate_edges,
)
from custometry.operators.linking import connected_components

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 2**16 - 1


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8")
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash fingerprint of a text from the XXH64 hashes of its word shingles.

    A bit is set if it is set in more than half of the hashes, counting repeated shingles. Only ASCII
    letters are lowercased. A text shorter than `shingle_words` is a single shingle, and a text with
    no words has fingerprint 0.
    """

    @F.arrow_udf("bigint")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        fingerprint_bytes = b"".join(
            _compute_fingerprint(text.as_py() or b"", shingle_words) for text in texts
        )
        return pa.array(np.frombuffer(fingerprint_bytes, ">i8").astype(np.int64))

    return fingerprint_udf(text.cast("binary"))


def _with_canonical_key(
    docs: DataFrame, shingle_words: int, max_distance: int, max_bucket_size: int
) -> DataFrame:
    """Return each row's `key` and `fingerprint`, with the lowest key in its group as `first`.

    Fingerprints are deduplicated before the search, so any number of exact duplicates is a single graph node.
    """
    configure_arrow_batch_size(docs.sparkSession)
    fingerprints = materialize(
        docs.select(
            document_key(), simhash(text_or_empty(), shingle_words).alias("fingerprint")
        )
    )
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("key").alias("first"))
    )
    components = connected_components(
        find_near_duplicate_edges(nodes, max_distance, max_bucket_size), "a", "b"
    )
    node_roots = nodes.join(
        components, F.col("fingerprint") == F.col("node"), "left"
    ).select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    canonical_keys = node_roots.groupBy("root").agg(F.min("first").alias("first"))
    return skew_safe_join(
        fingerprints,
        skew_safe_join(node_roots.drop("first"), canonical_keys, ["root"]).drop("root"),
        ["fingerprint"],
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return each document's hex `fingerprint` and `component_id`, the lowest id in its connected component.

    Fingerprints are connected if their Hamming distance is at most `max_distance`, and grouping is
    transitive. The result is exact regardless of `max_bucket_size`. Null and blank texts have
    fingerprint 0, so they share a group. Identical rows count as duplicates. `component_id` is null
    only if every id in the group is null. Empty input returns an empty result.
    """
    return _with_canonical_key(
        docs, shingle_words, max_distance, max_bucket_size
    ).select(
        "key.doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), FINGERPRINT_BITS // 4, "0")).alias(
            "fingerprint"
        ),
        F.col("first.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Keep exactly one row per group from `find_near_duplicate_groups`: the lowest id, with ties broken by content."""
    is_canonical = F.col("key") == F.col("first")
    groups = _with_canonical_key(docs, shingle_words, max_distance, max_bucket_size)
    duplicate_keys = (
        groups.groupBy("key", "first")
        .count()
        .filter(~is_canonical | (F.col("count") > 1))
    )
    duplicate_keys, metrics = measure(
        duplicate_keys, repeated_firsts=F.count_if(is_canonical)
    )
    unique_docs = filter_documents_by_keys(docs, duplicate_keys, "left_anti")
    if not metrics["repeated_firsts"]:
        return unique_docs
    tied_docs = pack_columns(
        filter_documents_by_keys(
            docs, duplicate_keys.filter(is_canonical), "left_semi"
        ),
        document_key(),
    )
    return unique_docs.union(
        tied_docs.groupBy("key")
        .agg(F.min_by("row", F.to_json("row")).alias("row"))
        .select("row.*")
    )
