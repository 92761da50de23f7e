"""Tests for SimHash fingerprints, Hamming search and connected components, compared with brute force."""

from __future__ import annotations

import random
from itertools import combinations, pairwise, product

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from rowferry.llm import queries
from rowferry.llm.components import connected_components
from rowferry.llm.hamming import find_spanning_edges
from rowferry.llm.pigeonhole import SearchPlan, allocate_thresholds
from rowferry.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.documents import documents, generate_text
from tests.support import make_multiset, frame, collect_multiset, override_conf


def compute_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def find_pairs_within_distance(
    fingerprints, max_distance: int
) -> list[tuple[int, int]]:
    pairs = combinations(set(fingerprints), 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]


def find_connected_components(edges) -> set[frozenset]:
    component_by_node = {}
    for src, dst in edges:
        if dst not in component_by_node.get(src, ()):
            merged = component_by_node.get(
                src, frozenset([src])
            ) | component_by_node.get(dst, frozenset([dst]))
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def make_clustered_fingerprints() -> list[int]:
    """Generate chains of similar fingerprints and one dense cluster.

    Cluster members differ from the centre within a fixed set of 20 bits, plus at most one other bit.
    """
    rng, fingerprints = random.Random(7), set()
    for _ in range(40):
        fingerprint = rng.getrandbits(64)
        for _ in range(6):
            fingerprint ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, 4))
            )
            fingerprints.add(fingerprint)
    centre = rng.getrandbits(64)
    variable_bits = rng.sample(range(64), 20)
    for _ in range(400):
        flipped_bits = set(rng.sample(variable_bits, rng.randint(0, 4)))
        flipped_bits.update(rng.sample(range(64), rng.randint(0, 1)))
        fingerprints.add(centre ^ sum(1 << bit for bit in flipped_bits))
    return [fingerprint - 2**64 * (fingerprint >> 63) for fingerprint in fingerprints]


def test_near_duplicate_groups_match_brute_force(spark, corpus, corpus_rows):
    doc_hashes = [(doc_id, compute_simhash(text)) for doc_id, text in corpus_rows]
    groups = find_connected_components(
        find_pairs_within_distance([fingerprint for _, fingerprint in doc_hashes], 2)
    )
    expected = []
    for doc_id, fingerprint in doc_hashes:
        group = next((group for group in groups if fingerprint in group), {fingerprint})
        member_ids = [
            other_id
            for other_id, other_hash in doc_hashes
            if other_hash in group and other_id is not None
        ]
        expected.append((doc_id, f"{fingerprint:016x}", min(member_ids, default=None)))
    assert collect_multiset(queries.near_duplicates(spark, corpus)) == make_multiset(
        *expected
    )


@pytest.mark.parametrize(
    ("distance", "n_partitions", "bucket_limit"),
    [(2, None, 1024), (2, 3, 5), (2, 2, 5), (3, 2, 20), (1, 1, 1024)],
)
def test_spanning_edges_match_brute_force_components(
    spark, distance, n_partitions, bucket_limit
):
    fingerprints = make_clustered_fingerprints()
    fingerprints_df = frame(spark, "fingerprint long", zip(fingerprints))
    plan = SearchPlan.fit(fingerprints_df, distance, n_partitions)
    edges = set(
        collect_multiset(find_spanning_edges(fingerprints_df, plan, bucket_limit))
    )
    near_pairs = find_pairs_within_distance(fingerprints, distance)
    assert set(map(frozenset, edges)) <= set(map(frozenset, near_pairs))
    assert find_connected_components(edges) == find_connected_components(near_pairs)


def test_correlated_bits_share_a_partition(spark):
    rng = random.Random(1)
    correlated_mask = sum(1 << bit for bit in range(0, 60, 4))
    fingerprints = [
        rng.getrandbits(63) & ~correlated_mask | correlated_mask * rng.getrandbits(1)
        for _ in range(500)
    ]
    plan = SearchPlan.fit(frame(spark, "fingerprint long", zip(fingerprints)), 2)
    assert sorted(bit for bits in plan.partitions for bit in bits) == list(range(64))
    assert len(plan.partitions) == 3 and any(
        mask & correlated_mask == correlated_mask for mask in plan.masks()
    )


def test_skips_skewed_partition_and_raises_another_threshold():
    plan = SearchPlan(
        2, 10_000, tuple(tuple(range(first_bit, 64, 3)) for first_bit in range(3))
    )
    uniform_thresholds, skewed_thresholds = plan.thresholds(
        np.array([[1, 1, 1], [1, 900, 1]])
    ).tolist()
    assert uniform_thresholds == [0, 0, 0] and skewed_thresholds == [0, -1, 1]


def test_threshold_allocation_minimises_cost():
    costs = np.random.default_rng(2).random((50, 3, 5))
    thresholds, min_costs = allocate_thresholds(costs)
    candidates = [units for units in product(range(5), repeat=3) if sum(units) == 4]
    for row, allocation, cost in zip(costs, thresholds + 1, min_costs, strict=True):
        assert tuple(allocation) == min(
            candidates, key=lambda units, row=row: row[range(3), units].sum()
        )
        assert cost == pytest.approx(row[range(3), allocation].sum())


def test_finds_chain_and_star_components_across_partitions(spark):
    edges = [
        *pairwise(range(120)),
        *((leaf, -1) for leaf in range(200, 500)),
        (600, 601),
        (7, 7),
    ]
    with override_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        node_roots = collect_multiset(
            connected_components(frame(spark, "a long, b long", edges))
        )
    assert node_roots.total() == len({node for edge in edges for node in edge})
    assert len({root for _, root in node_roots}) == 3
    assert find_connected_components(node_roots) == find_connected_components(edges)


def test_deduplication_keeps_one_row_per_group(spark, either_join):
    text = generate_text(1, 4000)
    unrelated_text = generate_text(2, 50)
    variants = (f"{text} {generate_text(seed, 10)}" for seed in range(100))
    near_duplicate = next(
        v
        for v in variants
        if (compute_simhash(text) ^ compute_simhash(v)).bit_count() == 2
    )
    rows = [
        (5, text),
        (3, near_duplicate),
        (None, text),
        (4, text.upper()),
        (6, unrelated_text),
        (6, unrelated_text),
    ]
    rows += [(8, None), (7, ""), (None, "alone"), (None, "alone"), (6, "same id")]
    docs_df = documents(spark, rows, "fingerprint", "_identity", "root")
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_multiset(deduplicated_df.select("doc_id", "text")) == make_multiset(
        (3, near_duplicate),
        (6, unrelated_text),
        (7, ""),
        (None, "alone"),
        (6, "same id"),
    )


def test_handles_empty_input(spark):
    assert not collect_multiset(find_near_duplicate_groups(documents(spark, [])))
