"""Hamming similarity search over 64-bit fingerprints using the generalised pigeonhole principle.

Split the bits into m partitions and give partition i a threshold t_i >= -1. If the thresholds sum
to d - m + 1, two fingerprints within distance d differ by at most t_i bits in some partition. Each
fingerprint gets its own thresholds: higher where its bucket is small, and -1 (skip) where it is
very large. See Qin et al., "GPH: Similarity Search in Hamming Space" (2018).
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendtrail.llm.runtime import ship_package
from spendtrail.primitives.frames import create_local_df
from spendtrail.primitives.keyed import skew_join
from spendtrail.storage import materialize

_BITS = 64
_MAX_DISTANCE = 6
# Approximate cost of shuffling one probe, relative to verifying one candidate.
_PROBE_COST = 8
# Fraction of a bucket's excess size that is expected in a bucket at Hamming distance 1.
_OVERFLOW_FRACTION = 1 / 32


def _to_signed_mask(bits: Sequence[int]) -> int:
    return sum(-(1 << bit) if bit == _BITS - 1 else 1 << bit for bit in bits)


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(math.comb(width, distance) for distance in range(radius + 1))


def _iter_flip_masks(bits: Sequence[int], radius: int) -> Iterator[tuple[int, int]]:
    """Yield ``(distance, mask)`` for every mask that flips at most ``radius`` of the given bits."""
    for distance in range(radius + 1):
        yield from (
            (distance, _to_signed_mask(subset))
            for subset in combinations(bits, distance)
        )


@dataclass(frozen=True)
class BitPartition:
    """A subset of bit positions and a typical fingerprint's expected collision count on them."""

    bits: tuple[int, ...]
    usual_company: float

    def costs(self, collisions: np.ndarray, max_distance: int) -> np.ndarray:
        """Estimate probe plus candidate cost per threshold from -1 up, given bucket collisions."""
        excess = np.maximum(collisions - self.usual_company, 0)
        marginal_costs = [np.zeros(len(collisions)), _PROBE_COST + collisions]
        for distance in range(1, max_distance + 1):
            bucket_cost = (
                _PROBE_COST + self.usual_company + excess * _OVERFLOW_FRACTION**distance
            )
            marginal_costs.append(math.comb(len(self.bits), distance) * bucket_cost)
        return np.cumsum(marginal_costs, axis=0).T


def allocate_thresholds(costs: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's cheapest thresholds under the pigeonhole constraint, and their cost.

    ``costs[part][query, t + 1]`` is the cost of threshold t. Starting from -1, the thresholds must
    total d + 1 increments, so this is a knapsack problem over the bit partitions with that budget.
    """
    n_queries, n_options = costs[0].shape
    min_costs, backpointers = costs[0], []
    for cost in costs[1:]:
        dp_table = np.full((n_queries, n_options, n_options), np.inf)
        for steps in range(n_options):
            dp_table[:, steps:, steps] = (
                min_costs[:, : n_options - steps] + cost[:, [steps]]
            )
        backpointers.append(dp_table.argmin(axis=2))
        min_costs = dp_table.min(axis=2)
    remaining = np.full(n_queries, n_options - 1)
    allocations = []
    for backpointer in reversed(backpointers):
        allocations.append(backpointer[np.arange(n_queries), remaining])
        remaining = remaining - allocations[-1]
    return np.stack([remaining, *reversed(allocations)], axis=1) - 1, min_costs[:, -1]


def _count_bit_cooccurrences(fingerprints: DataFrame) -> np.ndarray:
    """For each pair of bits, count the fingerprints that have both set."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((_BITS, _BITS))
        for batch in batches:
            bits = (batch[0].to_numpy()[:, None] >> np.arange(_BITS) & 1).astype(
                np.float64
            )
            counts += bits.T @ bits
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "n": counts.ravel()[cells]})

    partial_counts = fingerprints.mapInArrow(count_partition, "cell long, n double")
    cooccurrences = np.zeros(_BITS * _BITS)
    for cell, n in partial_counts.groupBy("cell").sum("n").collect():
        cooccurrences[cell] = n
    return cooccurrences.reshape(_BITS, _BITS)


def partition_bits(
    cooccurrences: np.ndarray, n_fingerprints: int, n_parts: int
) -> list[BitPartition]:
    """Greedily group the most correlated bits into partitions of near-equal width.

    A frequent bit pattern then skews only one partition, which its fingerprints can skip.
    """
    joint_prob = (cooccurrences + 0.25 + 0.25 * np.eye(_BITS)) / (n_fingerprints + 1)
    bit_prob = joint_prob.diagonal()
    variance = bit_prob * (1 - bit_prob)
    r_squared = (joint_prob - np.outer(bit_prob, bit_prob)) ** 2 / np.outer(
        variance, variance
    ) - np.eye(_BITS)
    unassigned, parts = list(range(_BITS)), []
    for remaining_parts in range(n_parts, 0, -1):
        bits, collision_prob = [], 1.0
        for _ in range(len(unassigned) // remaining_parts):
            bit = unassigned.pop(
                int(
                    r_squared[np.ix_(unassigned, bits or unassigned)]
                    .sum(axis=1)
                    .argmax()
                )
            )
            max_r_squared = r_squared[bit, bits].max(initial=0)
            collision_prob *= (1 - 2 * variance[bit]) ** (1 - max_r_squared)
            bits.append(bit)
        parts.append(
            BitPartition(tuple(sorted(bits)), float(n_fingerprints * collision_prob))
        )
    return parts


def choose_bit_partitions(
    cooccurrences: np.ndarray, n_fingerprints: int, max_distance: int
) -> list[BitPartition]:
    """Choose the cheapest partitioning for a typical fingerprint. Larger inputs get wider parts."""

    def estimate_cost(parts: list[BitPartition]) -> float:
        costs = [
            part.costs(np.array([part.usual_company]), max_distance) for part in parts
        ]
        return allocate_thresholds(costs)[1][0]

    partitionings = (
        partition_bits(cooccurrences, n_fingerprints, n)
        for n in range(1, max_distance + 2)
    )
    return min(partitionings, key=estimate_cost)


def _bucket_keys(parts: list[BitPartition]) -> Column:
    return F.array(
        *(F.col("fingerprint").bitwiseAND(_to_signed_mask(part.bits)) for part in parts)
    )


def _build_search_plans(
    index: DataFrame, parts: list[BitPartition], max_distance: int
) -> DataFrame:
    """Compute each fingerprint's ``thresholds`` and ``cost`` from its exact bucket sizes."""

    def plan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for fingerprint, *sizes in (batch.columns for batch in batches):
            costs = [
                p.costs(n.to_numpy() - 1.0, max_distance) for p, n in zip(parts, sizes)
            ]
            thresholds, cost = allocate_thresholds(costs)
            offsets = np.arange(0, thresholds.size + 1, len(parts), dtype=np.int32)
            lists = pa.ListArray.from_arrays(offsets, thresholds.ravel())
            yield pa.record_batch(
                {"fingerprint": fingerprint, "thresholds": lists, "cost": cost}
            )

    index_with_sizes = skew_join(
        index, index.groupBy("part", "key").count(), ["part", "key"]
    )
    size_aggs = (
        F.max(F.when(F.col("part") == i, F.col("count"))) for i in range(len(parts))
    )
    bucket_sizes = index_with_sizes.groupBy("fingerprint").agg(*size_aggs)
    return bucket_sizes.mapInArrow(
        plan_batches, "fingerprint long, thresholds array<long>, cost double"
    )


def _probe_and_verify(
    plans: DataFrame,
    index: DataFrame,
    parts: list[BitPartition],
    max_distance: int,
    max_cost: float,
) -> DataFrame:
    mask_rows = [
        (part_index, radius, mask)
        for part_index, part in enumerate(parts)
        for radius in range(max_distance + 1)
        if _PROBE_COST * _hamming_ball_size(len(part.bits), radius) <= max_cost
        for _, mask in _iter_flip_masks(part.bits, radius)
    ]
    masks = create_local_df(
        plans.sparkSession, "part int, threshold long, mask long", mask_rows
    )
    probes = (
        plans.select(
            "fingerprint", F.posexplode("thresholds").alias("part", "threshold")
        )
        .join(F.broadcast(masks), ["part", "threshold"])
        .withColumn("key", _bucket_keys(parts)[F.col("part")].bitwiseXOR(F.col("mask")))
        .select("part", "key", F.col("fingerprint").alias("a"))
    )
    candidates = skew_join(
        probes, index.withColumnRenamed("fingerprint", "b"), ["part", "key"]
    )
    return candidates.filter(f"bit_count(a ^ b) BETWEEN 1 AND {max_distance}").select(
        "a", "b"
    )


def _link_via_midpoints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Connect fingerprints through shared Hamming midpoints, at a fixed cost per fingerprint.

    A point's hub is the smallest fingerprint within ``max_distance // 2`` of it. Every fingerprint
    that reaches the point is within ``max_distance`` of the hub, so one edge from each to the hub
    gives the same connected components as pairwise edges would.
    """
    flip_masks = _iter_flip_masks(range(_BITS), math.ceil(max_distance / 2))
    masks_sql = ", ".join(f"({distance}, {mask}L)" for distance, mask in flip_masks)
    midpoints = fingerprints.selectExpr(
        "fingerprint AS a", f"inline(array({masks_sql})) AS (distance, mask)"
    ).selectExpr("a", "distance", "a ^ mask AS point")
    hub_candidates = midpoints.filter(F.col("distance") <= max_distance // 2)
    hubs = hub_candidates.groupBy("point").agg(F.min("a").alias("b"))
    return skew_join(midpoints, hubs, ["point"]).filter("a <> b").select("a", "b")


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, max_cost: float | None = None
) -> DataFrame:
    """Return edges ``(a, b)`` within ``max_distance`` that transitively connect all such pairs.

    The input must be materialised and deduplicated on ``fingerprint``. Each fingerprint probes the
    index with its own thresholds and finds all its neighbours, unless its buckets are all so large
    that the cost would exceed ``max_cost``. Such fingerprints are still found by the others'
    probes, and are connected to each other exactly through midpoints, without pairwise comparison.
    By default this fallback is used whenever it is cheaper, which bounds the work per fingerprint.
    """
    if not 0 <= max_distance <= _MAX_DISTANCE:
        raise ValueError(f"The distance must lie between 0 and {_MAX_DISTANCE}")
    if max_cost is None:
        max_cost = (
            2 * _PROBE_COST * _hamming_ball_size(_BITS, math.ceil(max_distance / 2))
        )
    ship_package(fingerprints.sparkSession)
    fingerprints = fingerprints.select("fingerprint")
    parts = choose_bit_partitions(
        _count_bit_cooccurrences(fingerprints), fingerprints.count(), max_distance
    )
    index = fingerprints.select(
        F.posexplode(_bucket_keys(parts)).alias("part", "key"), "fingerprint"
    )
    plans = materialize(_build_search_plans(index, parts, max_distance))
    exceeds_max_cost = F.col("cost") > max_cost
    edges = _probe_and_verify(
        plans.filter(~exceeds_max_cost), index, parts, max_distance, max_cost
    )
    return edges.union(
        _link_via_midpoints(plans.filter(exceeds_max_cost), max_distance)
    )
