"""Distributed connected components for graphs that do not fit on one machine.

Each round splits the edges into bounded batches and contracts each batch locally, mapping every
node to the root of its component within that batch. When a node gets several roots, edges between
those roots form the next round's graph. Roots are chosen at random in each round, so the graph
shrinks geometrically, even for a chain. The per-round mappings are then composed in reverse order.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.llm.blocks import mix_bits
from rowferry.llm.workers import distribute_package
from rowferry.operators.joins import skew_aware_join
from rowferry.scratch import materialize


def connected_components(edges: DataFrame, edges_per_batch: int = 500_000) -> DataFrame:
    """Return each ``node`` with its component's ``root``, given edges as two long columns.

    The root is an arbitrary node of the component.
    """
    distribute_package(edges.sparkSession)
    graph = edges.toDF("hub", "other")
    root_mappings = []
    while True:
        # Co-locate each hub's edges in one task, unless rebalancing splits a skewed partition.
        partitioned = graph.hint("rebalance", "hub").sortWithinPartitions("hub")
        contract = partial(_contract_edges, len(root_mappings), edges_per_batch)
        batch_roots = partitioned.mapInArrow(contract, "node long, root long")
        # A node has at most one root per batch.
        roots = materialize(
            batch_roots.groupBy("node").agg(F.collect_set("root").alias("roots"))
        )
        root_mappings.append(roots.select("node", F.array_min("roots").alias("root")))
        conflicts = roots.where(F.size("roots") > 1)
        if not conflicts.count():
            break
        graph = conflicts.select(
            F.array_min("roots").alias("hub"), F.explode("roots").alias("other")
        )
        graph = graph.where("hub != other")

    resolved = root_mappings.pop()
    for mapping in reversed(root_mappings):
        joined = skew_aware_join(
            mapping, resolved.toDF("root", "final"), ["root"], not_null=["root"]
        )
        resolved = joined.select("node", F.coalesce("final", "root").alias("root"))
    return resolved


def _contract_edges(
    seed: int, limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer, num_edges = [], 0
    for batch in batches:
        buffer.append(np.array([batch["hub"].to_numpy(), batch["other"].to_numpy()]))
        num_edges += len(batch)
        if num_edges >= limit:
            yield _find_roots(np.hstack(buffer), seed)
            buffer, num_edges = [], 0
    if buffer:
        yield _find_roots(np.hstack(buffer), seed)


def _find_roots(endpoints: np.ndarray, seed: int) -> pa.RecordBatch:
    """Find each node's root by union-find, attaching trees to their lowest neighbour by hash."""
    hashes = mix_bits(endpoints.ravel().view(np.uint64) + seed)
    _, first_indices, ranks = np.unique(hashes, return_index=True, return_inverse=True)
    nodes = endpoints.ravel()[first_indices]
    parents = np.arange(len(first_indices))
    edges = ranks.reshape(2, -1)
    while edges.size:
        np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        edges = parents[edges]
        edges = edges[:, edges[0] != edges[1]]
    return pa.record_batch({"node": nodes, "root": nodes[parents]})
