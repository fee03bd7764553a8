"""Tests for SimHash fingerprints, threshold allocation and near-duplicate groups against brute force."""

import random
import re
from itertools import combinations, product

import numpy as np
import pytest
import xxhash

from spendtrail.llm import hamming
from spendtrail.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    simhash,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    table,
    with_conflicting_columns,
)
from tests.support import values


def reference_simhash(text, width=3):
    """Compute the unsigned SimHash fingerprint one bit at a time."""
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    starts = range(max(len(words) - width + 1, bool(words)))
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[n : n + width]).encode(), 42)
        for n in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def _hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def _reference_components(nodes, edges):
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in component_by_node[a]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def test_fingerprints_match_reference():
    for text in [
        *EDGE_CASE_TEXTS,
        "a tie of two",
        generate_prose(random.Random(1), 500),
    ]:
        for width in (1, 3):
            assert simhash((text or "").encode(), width) % 2**64 == reference_simhash(
                text, width
            )


def test_threshold_allocation_minimizes_cost_under_pigeonhole_constraint():
    rng = np.random.default_rng(1)
    costs = [np.cumsum(rng.exponential(size=(50, 5)) ** 3, axis=1) for _ in range(3)]
    valid_allocations = [
        t for t in product(range(-1, 4), repeat=3) if sum(t) == 3 - 3 + 1
    ]
    for query, (thresholds, cost) in enumerate(
        zip(*hamming.allocate_thresholds(costs))
    ):
        totals = {
            t: sum(matrix[query, threshold + 1] for matrix, threshold in zip(costs, t))
            for t in valid_allocations
        }
        assert totals[tuple(thresholds)] == pytest.approx(cost) == min(totals.values())


def test_allocation_skips_skewed_partition_and_raises_another_threshold():
    partitions = [hamming.BitPartition(tuple(range(21)), 0.1)] * 3
    costs = [
        part.costs(np.array([0.0, bucket_size]), 2)
        for part, bucket_size in zip(partitions, (9_000, 0, 3))
    ]
    assert hamming.allocate_thresholds(costs)[0].tolist() == [[0, 0, 0], [-1, 1, 0]]


def test_bit_partitions_group_correlated_bits_and_widen_for_large_inputs():
    bits = np.random.default_rng(2).integers(2, size=(5_000, 64)).astype(float)
    bits[:, [20, 41, 63]] = bits[:, [3]]
    partitions = hamming.choose_bit_partitions(bits.T @ bits, 5_000, 2)
    assert sorted(bit for part in partitions for bit in part.bits) == list(range(64))
    assert len(partitions) == 3 and any(
        {3, 20, 41, 63} <= set(part.bits) for part in partitions
    )
    assert (
        len(hamming.choose_bit_partitions(bits.T @ bits * 10**6, 5_000 * 10**6, 2)) == 2
    )


@pytest.mark.parametrize(
    ("distance", "max_cost"), [(2, None), (2, 120), (3, None), (1, 0), (0, 9)]
)
def test_edges_yield_same_components_as_all_pairs_comparison(spark, distance, max_cost):
    rng = random.Random(distance)
    fingerprints = [0, -1, -(2**63), *(rng.getrandbits(64) - 2**63 for _ in range(40))]
    for _ in range(900):
        base = fingerprints[3] if rng.random() < 0.5 else rng.choice(fingerprints)
        fingerprints.append(
            base ^ sum(1 << bit for bit in rng.sample(range(63), rng.randint(1, 4)))
        )
    fingerprints = sorted(set(fingerprints))
    fingerprints_df = table(spark, "fingerprint long", zip(fingerprints))
    edges = values(hamming.find_hamming_edges(fingerprints_df, distance, max_cost))
    near_pairs = [
        pair
        for pair in combinations(fingerprints, 2)
        if _hamming_distance(*pair) <= distance
    ]
    assert all(_hamming_distance(*edge) <= distance for edge in edges)
    assert _reference_components(fingerprints, edges) == _reference_components(
        fingerprints, near_pairs
    )


def test_component_id_is_minimum_connected_doc_id(spark):
    rng = random.Random(3)
    words = generate_prose(rng, 600).split()
    texts = [*EDGE_CASE_TEXTS, *["a frequent copy"] * 100]
    for _ in range(60):
        words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    rng.shuffle(texts)
    docs = with_conflicting_columns(documents(spark, texts), "fingerprint component_id")
    rows = sorted(values(find_near_duplicate_groups(docs)))
    fingerprints = [reference_simhash(text) for text in texts]
    ids = range(len(texts))
    components = _reference_components(
        ids,
        [
            (a, b)
            for a, b in combinations(ids, 2)
            if _hamming_distance(fingerprints[a], fingerprints[b]) <= 2
        ],
    )
    assert [
        (doc_id, fingerprint % 2**64, component_id)
        for doc_id, fingerprint, component_id in rows
    ] == [(doc_id, fingerprints[doc_id], min(components[doc_id])) for doc_id in ids]
    assert len(set(components.values())) < len(set(fingerprints))


def test_deduplication_keeps_one_row_per_group(spark):
    rows = [
        *[(1, "a repeated row")] * 3,
        (2, "A  REPEATED row"),
        (3, "one id for"),
        (3, "two different texts"),
        (None, "no id at all"),
        (None, "one id for"),
        (5, None),
        (4, ""),
    ]
    docs = with_conflicting_columns(
        table(spark, "doc_id long, text string", rows), "fingerprint row is_kept"
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected = [(*rows[n], *["theirs"] * 4) for n in (0, 4, 5, 6, 9)]
    assert sorted(values(deduplicated), key=str) == sorted(expected, key=str)


def test_empty_input_returns_empty_result(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
