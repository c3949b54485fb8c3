"""Tests for SimHash clustering and its individual steps against brute-force references."""

import random
import re

import numpy as np
import pytest
import xxhash

from airtally.llm import simhash
from airtally.llm.bit_slices import find_close_pairs
from airtally.llm.components import connected_components
from tests.llm.corpora import (
    documents,
    sort_rows,
    edge_case_rows,
    collect_sorted,
    with_clashing_columns,
    random_words,
)


def reference_fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = np.array(
        [xxhash.xxh64(" ".join(s).encode(), 42).intdigest() for s in shingles], "u8"
    )
    return sum(
        2**bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components |= dict.fromkeys(components[b], components[a])
    return components


def pairs_within_hamming_distance(fingerprints, radius):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def make_near_duplicate_rows():
    rng, rows = random.Random(1), []
    for seed in range(12):
        words = random_words(seed, 600)
        for _ in range(8):
            words[rng.randrange(len(words))] = "edit"
            rows.append((rng.randrange(9000), " ".join(words)))
    return [*rows, (1, "Two Words"), (2, "two\n\twords"), (3, "one")]


def reference_clusters(rows):
    fingerprints = [reference_fingerprint(row[1]) for row in rows]
    components = reference_connected_components(
        fingerprints, pairs_within_hamming_distance(set(fingerprints), 2)
    )
    for row, fingerprint in zip(rows, fingerprints):
        ids = [
            r[0]
            for r, other in zip(rows, fingerprints)
            if other in components[fingerprint] and r[0] is not None
        ]
        yield row[0], fingerprint - 2**64 * (fingerprint >> 63), min(ids, default=None)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 12])
def test_bit_sliced_comparison_matches_brute_force_within_each_bucket(radius):
    rng = random.Random(radius)
    bucket_sizes = [1, 2, 61, 1, 64, 200, 3, 129]
    bit_flips = (
        rng.sample(range(64), rng.randrange(radius + 2))
        for _ in range(sum(bucket_sizes))
    )
    fingerprints = [
        0xF0F0_1234_5678_9ABC ^ sum(2**bit for bit in bits) for bits in bit_flips
    ]
    bucket_ids = np.repeat(range(len(bucket_sizes)), bucket_sizes)
    expected = [
        (a, b)
        for a in range(len(fingerprints))
        for b in range(a + 1, len(fingerprints))
        if bucket_ids[a] == bucket_ids[b]
        and (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]
    actual = find_close_pairs(
        np.array(fingerprints, np.uint64), np.array(bucket_sizes), radius
    )
    assert expected and sorted(zip(*actual)) == expected


def test_clusters_match_brute_force_on_near_duplicates_and_edge_cases(spark):
    rows = make_near_duplicate_rows() + edge_case_rows()
    expected = sort_rows(reference_clusters(rows))
    docs = with_clashing_columns(documents(spark, rows))
    assert len({row[2] for row in expected}) < len({row[1] for row in expected})
    assert collect_sorted(simhash.near_duplicate_classes(docs)) == expected


def test_splitting_oversized_buckets_preserves_connectivity(spark):
    rng = random.Random(2)
    fingerprints = {-(2**63) + rng.getrandbits(17) for _ in range(700)}
    df = spark.createDataFrame([(value,) for value in fingerprints], "fingerprint long")
    edges = simhash.link_close_fingerprints(df, radius=2, bucket_rows=6).collect()
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(
        fingerprints, pairs_within_hamming_distance(fingerprints, 2)
    )


def test_connected_components_on_long_paths_and_large_star_graph(spark):
    shuffled = random.Random(3).sample(range(1000, 1300), 300)
    edges = [*zip(range(1, 300), range(299)), *zip(shuffled, shuffled[1:])]
    edges += [(5000, leaf) for leaf in range(4000, 4500)]
    components = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(spark.createDataFrame(edges, "high long, low long"))
    assert collect_sorted(actual) == sort_rows(
        (node, min(members)) for node, members in components.items()
    )


def test_dedup_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rows = make_near_duplicate_rows() + edge_case_rows()
    docs = with_clashing_columns(documents(spark, rows))
    deduplicated_df = simhash.drop_near_duplicates(docs)
    actual = collect_sorted(deduplicated_df)
    representatives = {
        (doc_id, fingerprint)
        for doc_id, fingerprint, cluster_id in reference_clusters(rows)
        if doc_id == cluster_id
    }
    assert deduplicated_df.columns == docs.columns and set(actual) <= set(
        collect_sorted(docs)
    )
    assert sort_rows(row[:1] for row in actual) == sort_rows(
        row[:1] for row in representatives
    )


def test_empty_input_returns_no_clusters(spark):
    assert simhash.near_duplicate_classes(documents(spark, [])).isEmpty()
    assert simhash.drop_near_duplicates(documents(spark, [])).isEmpty()
