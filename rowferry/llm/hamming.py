"""Exact Hamming-distance search over 64-bit fingerprints, with bounded work per fingerprint.

Fingerprints are bucketed by their value in each partition of a `SearchPlan`. Each fingerprint
probes the buckets within its thresholds and is verified against the candidates found there.

A large cluster of near-duplicates produces oversized buckets, where pairwise comparison would take
quadratic time. Such a bucket is replaced by a marker row. Its members, and any fingerprint that
probes the marker, are connected through shared midpoints instead, at a fixed cost per fingerprint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.llm.pigeonhole import FINGERPRINT_BITS, SearchPlan, enumerate_flip_masks
from rowferry.operators.joins import skew_aware_join
from rowferry.scratch import materialize

_BUCKET_COLUMNS = ["part", "bucket"]


def find_spanning_edges(
    fingerprints: DataFrame, plan: SearchPlan, bucket_limit: int = 1024
) -> DataFrame:
    """Return edges between ``fingerprint`` values within the plan's Hamming distance.

    The input values must be distinct. Any two within the distance are connected, though not always
    by a direct edge. No probe compares more than ``bucket_limit`` candidates; the limit affects
    cost but not connectivity.
    """
    buckets = F.array(*[F.col("fingerprint").bitwiseAND(mask) for mask in plan.masks()])
    entries = fingerprints.select(
        "fingerprint", F.posexplode(buckets).alias(*_BUCKET_COLUMNS)
    )
    bucket_counts = materialize(
        entries.groupBy(*_BUCKET_COLUMNS).count().where("count > 1")
    )
    with_counts = skew_aware_join(
        entries, bucket_counts, _BUCKET_COLUMNS, not_null=_BUCKET_COLUMNS
    ).fillna(1, "count")
    is_oversized = F.col("count") > bucket_limit

    bucket_sizes = [
        F.max(F.when(F.col("part") == n, F.col("count")))
        for n in range(len(plan.partitions))
    ]
    probes = (
        with_counts.groupBy("fingerprint")
        .agg(F.array(*bucket_sizes).alias("sizes"))
        .where(F.array_max("sizes") <= bucket_limit)
        .mapInArrow(plan.probes, "fingerprint long, part int, bucket long")
    )
    index = with_counts.where(~is_oversized).select(
        *_BUCKET_COLUMNS, F.col("fingerprint").alias("other")
    )
    markers = bucket_counts.where(is_oversized).select(
        *_BUCKET_COLUMNS, F.lit(None).cast("long").alias("other")
    )
    hamming_distance = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other")))
    matches = (
        probes.join(index.union(markers), _BUCKET_COLUMNS)
        .where(F.col("other").isNull() | hamming_distance.between(1, plan.distance))
        .select("fingerprint", "other")
    )
    if not markers.count():
        return matches

    matches = materialize(matches)
    marker_hits = matches.where("other IS NULL").select("fingerprint")
    overflow = materialize(
        with_counts.where(is_oversized)
        .select("fingerprint")
        .union(marker_hits)
        .distinct()
    )
    return matches.dropna().union(_find_edges_by_midpoint(overflow, plan.distance))


def _find_edges_by_midpoint(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Connect fingerprints within ``distance`` of each other by joining on shared midpoints.

    Two fingerprints are within ``distance`` if and only if some midpoint is within half of it from
    each, rounding down for one and up for the other. The smallest fingerprint within the smaller
    radius of a midpoint is therefore a neighbour of every fingerprint within the larger radius, and
    one edge from it to each gives the same connectivity as all pairs would.
    """

    def explode_midpoints(radius: int) -> DataFrame:
        flip_masks = F.explode(
            _long_array(enumerate_flip_masks(tuple(range(FINGERPRINT_BITS)), radius))
        ).alias("change")
        midpoint = F.col("fingerprint").bitwiseXOR(F.col("change")).alias("midpoint")
        return fingerprints.select("fingerprint", flip_masks).select(
            "fingerprint", midpoint
        )

    hubs = (
        explode_midpoints(distance // 2)
        .groupBy("midpoint")
        .agg(F.min("fingerprint").alias("hub"))
    )
    joined = hubs.join(explode_midpoints(distance - distance // 2), "midpoint")
    return joined.where("hub != fingerprint").select("hub", "fingerprint").distinct()


def _long_array(values: list[int]) -> Column:
    return F.expr(f"array({', '.join(f'{value}L' for value in values)})")
