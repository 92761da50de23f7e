"""Hamming search planning based on the general pigeonhole principle (Qin et al., 2018).

Split the 64 bits into m partitions and assign each a threshold of at least -1, such that the
thresholds sum to d - m + 1. Two fingerprints within distance d are then within the threshold in at
least one partition. Every such allocation finds the same neighbours, so each fingerprint can use
its cheapest one: -1 skips a partition where its bucket is large, at the cost of a wider search
radius in another.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.llm.blocks import slice_by_size
from rowferry.llm.workers import distribute_package

FINGERPRINT_BITS = 64
# Each probe shuffles one row, which costs about as much as this many candidate comparisons.
_PROBE_COST = 8
_PROBE_BATCH_SIZE = 1 << 20


@dataclass(frozen=True)
class SearchPlan:
    """A plan for finding all neighbours within Hamming distance ``distance``.

    ``fingerprints`` is the fingerprint count, and ``partitions`` lists each partition's bit indices.
    """

    distance: int
    fingerprints: int
    partitions: tuple[tuple[int, ...], ...]

    @classmethod
    def fit(
        cls, distinct_df: DataFrame, distance: int, n_partitions: int | None = None
    ) -> SearchPlan:
        """Partition the bits by their correlation across all rows of the ``fingerprint`` column.

        ``n_partitions`` defaults to the value with the lowest estimated search cost. Larger tables
        get fewer, wider partitions, so that candidates per probe don't grow with table size.
        """
        distribute_package(distinct_df.sparkSession)
        count = distinct_df.count()
        partition_counts = range(1, distance + 2)
        n_partitions = n_partitions or min(
            partition_counts, key=lambda m: _estimate_uniform_cost(m, distance, count)
        )
        return cls(
            distance,
            count,
            partition_bits(_compute_bit_correlations(distinct_df, count), n_partitions),
        )

    def masks(self) -> list[int]:
        """Return each partition's bitmask as a signed 64-bit integer."""
        return [_to_bitmask(bits) for bits in self.partitions]

    def thresholds(self, bucket_sizes: np.ndarray) -> np.ndarray:
        """Return the cheapest thresholds for each row of ``bucket_sizes`` (one column per partition).

        A bucket holds the fingerprints that match on a partition's bits. Neighbouring bucket sizes
        are estimated as the midpoint between the fingerprint's own bucket and the average bucket.
        """
        costs = []
        for bits, own_sizes in zip(self.partitions, bucket_sizes.T, strict=True):
            neighbour_sizes = (own_sizes - 1 + self.fingerprints / 2 ** len(bits)) / 2
            costs.append(
                _threshold_costs(len(bits), self.distance, own_sizes, neighbour_sizes)
            )
        return allocate_thresholds(np.stack(costs, axis=1))[0]

    def probes(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Expand ``fingerprint`` and ``sizes`` rows into each ``part`` and ``bucket`` to probe."""
        for batch in batches:
            fingerprints = batch["fingerprint"].to_numpy()
            bucket_sizes = batch["sizes"].flatten().to_numpy().reshape(len(batch), -1)
            for part, thresholds in enumerate(self.thresholds(bucket_sizes).T):
                for threshold in np.unique(thresholds[thresholds >= 0]):
                    yield from self._probe(
                        part, threshold, fingerprints[thresholds == threshold]
                    )

    def _probe(
        self, part: int, threshold: int, queries: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        flip_masks = np.array(
            enumerate_flip_masks(self.partitions[part], threshold), np.int64
        )
        for rows in slice_by_size(
            np.full(len(queries), len(flip_masks)), _PROBE_BATCH_SIZE
        ):
            buckets = ((queries[rows, None] & self.masks()[part]) ^ flip_masks).ravel()
            columns = [
                queries[rows].repeat(len(flip_masks)),
                np.full(len(buckets), part, np.int32),
            ]
            yield pa.record_batch(
                [*columns, buckets], ["fingerprint", "part", "bucket"]
            )


def enumerate_flip_masks(bits: tuple[int, ...], max_flips: int) -> list[int]:
    """Return every mask with at most ``max_flips`` of ``bits`` set, as signed 64-bit integers."""
    return [
        _to_bitmask(subset)
        for n_flips in range(max_flips + 1)
        for subset in combinations(bits, n_flips)
    ]


def partition_bits(
    correlations: np.ndarray, n_partitions: int
) -> tuple[tuple[int, ...], ...]:
    """Build evenly sized partitions, greedily adding the bit most correlated with their members."""
    abs_correlations = np.abs(correlations) * (1 - np.eye(FINGERPRINT_BITS))
    unassigned = list(range(FINGERPRINT_BITS))
    partitions = []
    for width in _partition_widths(n_partitions):
        members = [
            unassigned.pop(
                abs_correlations[np.ix_(unassigned, unassigned)].max(axis=1).argmax()
            )
        ]
        while len(members) < width:
            members.append(
                unassigned.pop(
                    abs_correlations[np.ix_(unassigned, members)].sum(axis=1).argmax()
                )
            )
        partitions.append(tuple(sorted(members)))
    return tuple(partitions)


def allocate_thresholds(costs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's cheapest thresholds and their cost, by dynamic programming over partitions.

    ``costs[row, partition, units]`` is the cost of threshold ``units - 1``. A row's units must sum
    to the last index of that axis, which is the distance plus one.
    """
    n_rows, n_partitions, n_options = costs.shape
    min_costs, backpointers = costs[:, 0], []
    for part in range(1, n_partitions):
        totals = np.full((n_rows, n_options, n_options), np.inf)
        for units in range(n_options):
            totals[:, units:, units] = (
                min_costs[:, : n_options - units] + costs[:, part, units, None]
            )
        min_costs = totals.min(axis=2)
        backpointers.append(totals.argmin(axis=2))
    remaining = np.full(n_rows, n_options - 1)
    allocated = []
    for best_units in reversed(backpointers):
        allocated.insert(0, best_units[np.arange(n_rows), remaining])
        remaining = remaining - allocated[0]
    return np.stack([remaining, *allocated], axis=1) - 1, min_costs[:, -1]


def _threshold_costs(
    width: int, distance: int, own_sizes: np.ndarray, neighbour_sizes: np.ndarray
) -> np.ndarray:
    n_probes = np.cumsum(
        [float(math.comb(width, n_flips)) for n_flips in range(distance + 1)]
    )
    search_costs = (
        _PROBE_COST * n_probes
        + own_sizes[:, None]
        + neighbour_sizes[:, None] * (n_probes - 1)
    )
    return np.hstack([np.zeros((len(own_sizes), 1)), search_costs])


def _estimate_uniform_cost(n_partitions: int, distance: int, count: int) -> float:
    avg_sizes = {
        width: np.array([count / 2**width]) for width in _partition_widths(n_partitions)
    }
    costs = [
        _threshold_costs(width, distance, avg_sizes[width], avg_sizes[width])
        for width in _partition_widths(n_partitions)
    ]
    return allocate_thresholds(np.stack(costs, axis=1))[1][0]


def _partition_widths(n_partitions: int) -> list[int]:
    return [(FINGERPRINT_BITS + part) // n_partitions for part in range(n_partitions)]


def _to_bitmask(bits: tuple[int, ...]) -> int:
    return sum(-(1 << bit) if bit == FINGERPRINT_BITS - 1 else 1 << bit for bit in bits)


def _compute_bit_correlations(distinct_df: DataFrame, count: int) -> np.ndarray:
    def count_bit_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair_counts = np.zeros((FINGERPRINT_BITS, FINGERPRINT_BITS))
        for batch in batches:
            bits = (
                batch["fingerprint"].to_numpy()[:, None] >> np.arange(FINGERPRINT_BITS)
                & 1
            ).astype(float)
            pair_counts += bits.T @ bits
        yield pa.record_batch(
            {"cell": np.arange(pair_counts.size), "n": pair_counts.ravel()}
        )

    partial_counts = distinct_df.select("fingerprint").mapInArrow(
        count_bit_pairs, "cell long, n double"
    )
    cells = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    pair_counts = np.bincount(
        cells["cell"].to_numpy(),
        cells["n"].to_numpy(),
        FINGERPRINT_BITS * FINGERPRINT_BITS,
    )
    joint_probs = pair_counts.reshape(FINGERPRINT_BITS, FINGERPRINT_BITS) / max(
        count, 1
    )
    covariances = joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())
    std_devs = np.sqrt(covariances.diagonal().clip(1e-12))
    return covariances / np.outer(std_devs, std_devs)
