import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from custometry.execution import create_local_df
from custometry.llm.corpus import WORD_PATTERN, read_corpus
from custometry.llm.covering import build_covering_masks, find_near_duplicate_edges
from custometry.llm.queries import simhash_groups
from custometry.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.corpora import EDGE_CASE_ROWS, normalize_rows, prose


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        WORD_PATTERN, re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = (
        [words[i : i + 4] for i in range(max(1, len(words) - 3))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict:
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def reference_near_pairs(fingerprints, radius: int = 4) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def reference_duplicate_groups(rows) -> list[tuple]:
    doc_fingerprints = [
        (doc_id, reference_fingerprint(text)) for doc_id, text, *_ in rows
    ]
    fingerprints = [fp for _, fp in doc_fingerprints]
    components = reference_connected_components(
        fingerprints, reference_near_pairs(fingerprints)
    )
    min_doc_ids = {}
    for doc_id, fp in sorted(pair for pair in doc_fingerprints if pair[0] is not None):
        min_doc_ids.setdefault(components[fp], doc_id)
    return normalize_rows(
        (doc_id, f"{fp:016x}", min_doc_ids.get(components[fp]))
        for doc_id, fp in doc_fingerprints
    )


@pytest.mark.parametrize(
    "agreed",
    [
        0,
        build_covering_masks(4)[9],
        build_covering_masks(4, build_covering_masks(4)[0])[30],
    ],
)
def test_masks_cover_every_four_bit_difference(agreed):
    free_bits = [1 << bit for bit in range(64) if not agreed >> bit & 1]
    differences = np.fromiter(map(sum, combinations(free_bits, 4)), np.uint64)
    masks = np.array(build_covering_masks(4, agreed), np.int64).view(np.uint64)
    assert np.any([differences & mask == 0 for mask in masks], axis=0).all()
    assert len(masks) == 31 and agreed not in build_covering_masks(4, agreed)


@pytest.mark.parametrize(("radius", "max_bucket"), [(4, 10_000), (4, 16), (2, 4)])
def test_connected_components_match_brute_force_with_small_buckets_and_batches(
    strained, radius, max_bucket
):
    rng, fingerprints = random.Random(1), set()
    for size, bits in [(400, range(14)), (300, range(64)), *[(3, range(64))] * 100]:
        centre = rng.getrandbits(64)
        fingerprints |= {
            centre ^ sum(1 << bit for bit in rng.sample(bits, rng.randint(0, 6)))
            for _ in range(size)
        }
    fingerprints = [fp - 2**63 for fp in fingerprints]
    session = strained.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "97")
    df = create_local_df(session, [(fp,) for fp in fingerprints], "fingerprint bigint")
    edges = find_near_duplicate_edges(df, radius, max_bucket).distinct().collect()
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(
        fingerprints, reference_near_pairs(fingerprints, radius)
    )


def test_sample_groups_match_brute_force(spark, sample):
    assert normalize_rows(
        simhash_groups(spark, sample).collect()
    ) == reference_duplicate_groups(read_corpus(spark, sample).collect())


def test_edge_case_groups_match_brute_force(odd_docs):
    assert normalize_rows(
        find_near_duplicate_groups(odd_docs).collect()
    ) == reference_duplicate_groups(EDGE_CASE_ROWS)


def test_deduplication_keeps_exactly_one_row_per_group(odd_docs):
    duplicates = {
        (3, prose(1)),
        (5, ""),
        EDGE_CASE_ROWS[7][:2],
        (None, prose(2)),
        (None, None),
    }
    deduped_df = drop_near_duplicates(odd_docs)
    assert deduped_df.columns == odd_docs.columns
    assert normalize_rows(row[:4] for row in deduped_df.collect()) == normalize_rows(
        {r for r in EDGE_CASE_ROWS if r[:2] not in duplicates}
    )


def test_empty_input_returns_no_rows(no_docs):
    assert (
        find_near_duplicate_groups(no_docs).collect()
        == drop_near_duplicates(no_docs).collect()
        == []
    )
