"""Tests for SimHash fingerprints and near-duplicate groups against an all-pairs comparison."""

import random
import re

import numpy as np
import pytest
import xxhash

from stallhouse.llm.hamming import choose_segment_count, find_similarity_edges
from stallhouse.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.building import make_df
from tests.comparing import assert_rows, assert_same_rows
from tests.llm.building import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)


def fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_near_duplicate_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


@pytest.mark.parametrize(
    "distance, segments", [(4, 2), (4, 3), (4, 5), (0, None), (7, None)]
)
def test_similarity_edges_yield_same_components_as_brute_force(
    spark, distance, segments
):
    rng = random.Random(distance)
    fingerprints = {0, -1}
    for _ in range(100):
        value = rng.getrandbits(64)
        for _ in range(5):
            fingerprints.add(value - 2**63)
            flipped_bits = rng.sample(range(64), distance + rng.randint(0, 1))
            value ^= sum(1 << bit for bit in flipped_bits)
    edges_df = find_similarity_edges(
        make_df(spark, "fingerprint bigint", zip(fingerprints)), distance, segments
    )
    assert find_connected_components(
        fingerprints, edges_df.collect()
    ) == find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, distance)
    )


def test_tiling_skewed_bucket_preserves_components_without_emitting_all_pairs(spark):
    rng = random.Random(3)
    fingerprints = {*range(512), *(rng.getrandbits(30) << 9 for _ in range(400))}
    edges = find_similarity_edges(
        make_df(spark, "fingerprint bigint", zip(fingerprints)), 4, 3, 200
    ).collect()
    pairs = find_near_duplicate_pairs(fingerprints, 4)
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, pairs
    )
    assert len(set(edges)) < len(pairs) / 10


def test_segment_count_decreases_as_fingerprint_count_grows():
    segment_counts = [choose_segment_count(10**power, 4) for power in range(3, 13)]
    assert (
        segment_counts == sorted(segment_counts, reverse=True)
        and segment_counts[-1] == 2
    )


def test_groups_match_brute_force_and_deduplication_keeps_one_document_per_group(spark):
    rows = list(EDGE_CASE_DOCUMENTS)
    for i in range(10, 130):
        words = generate_text(i // 6, 500).split()
        words[: i % 6 * 2] = ["EDITED"] * (i % 3)
        rows.append((i, " ".join(words), "en", "s"))
    fingerprints = [fingerprint(row[1]) for row in rows]
    components = find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, 4)
    )

    def get_min_doc_id(value):
        doc_ids = [
            row[0]
            for row, row_fingerprint in zip(rows, fingerprints)
            if row_fingerprint in components[value]
        ]
        return min((doc_id for doc_id in doc_ids if doc_id is not None), default=None)

    docs_df = with_conflicting_columns(make_documents_df(spark, *rows))
    expected = [
        (row[0], f"{value:016x}", get_min_doc_id(value))
        for row, value in zip(rows, fingerprints)
    ]
    assert_same_rows(find_near_duplicate_groups(docs_df).collect(), expected)
    assert any(len(members) > 2 for members in components.values())

    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows(
        deduplicated_df,
        "doc_id",
        map(get_min_doc_id, {min(members) for members in components.values()}),
    )
