"""Graph traversal over a table's self-referencing links, supporting any depth and cycles.

Both operators use pointer jumping (path doubling), so a chain of n links takes about log n
iterations. Each iteration is materialized to the shared scratch directory, which truncates the
lineage and means that a lost executor costs at most one iteration.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.operators.joins import skew_aware_join
from rowferry.plan_facts import fits_broadcast
from rowferry.scratch import materialize, materialize_and_measure
from rowferry.session import run_concurrently

MISSING = "missing"
CYCLE = "cycle"

# Broadcast joins need no shuffle, so several hops can run in one iteration.
_BROADCAST_HOPS = 7
# Cap shortcut paths at 2^40 links so that their length cannot overflow 64 bits on a cycle.
_MAX_DOUBLINGS = 40
# Iterations of plain BFS before path doubling starts, so that shallow searches skip it.
_PLAIN_PASSES = 3


def resolve_link_chains(
    df: DataFrame, id_column: str, link_column: str, terminal_label: Column
) -> DataFrame:
    """Follow ``link_column`` from every row to the terminal row of its chain.

    ``terminal_label`` labels the terminal rows and is null for all others; it must be non-null
    wherever the link is null. The result has each row's id, the terminal row's id as ``end_id``,
    the ``distance`` to it in links, and its label as ``ending``. A chain that reaches an unknown
    id has the ending `MISSING`, one that never terminates has `CYCLE`, and both have a null
    ``end_id`` and ``distance``.
    """
    is_terminal = terminal_label.isNotNull()
    chains = df.select(
        F.col(id_column).alias("_id"),
        F.when(is_terminal, F.col(id_column))
        .otherwise(F.col(link_column))
        .alias("end_id"),
        F.when(is_terminal, 0).otherwise(1).cast("bigint").alias("distance"),
        terminal_label.alias("ending"),
    )
    max_resolved_distance = F.max(F.when(F.isnotnull("ending"), F.col("distance")))
    search_depth = 1
    while True:
        hops = _BROADCAST_HOPS if fits_broadcast(chains) else 1
        chains, max_distance = materialize_and_measure(
            _extend_chains(chains, hops), max_resolved_distance
        )
        search_depth *= hops + 1
        # Every chain shorter than search_depth is resolved. Any longer chain that terminates would
        # pass through a row whose own distance is exactly search_depth - 1.
        if max_distance is None or max_distance < search_depth - 1:
            break
    has_terminal = F.col("ending") != MISSING
    return chains.select(
        F.col("_id").alias(id_column),
        F.when(has_terminal, F.col("end_id")).alias("end_id"),
        F.when(has_terminal, F.col("distance")).alias("distance"),
        F.coalesce("ending", F.lit(CYCLE)).alias("ending"),
    )


def find_reachable_ids(
    df: DataFrame, id_column: str, link_columns: Sequence[str], is_start: Column
) -> DataFrame:
    """Return the ids of the start rows and all rows reachable from them, with the minimum ``hops``.

    This is a breadth-first search. If it runs deep, it also builds shortcut paths of 2, 4, 8, ...
    hops for each link column, falling back to another link column where a row lacks that one. The
    shortcuts reduce the number of iterations, even on chains that alternate between link columns,
    and never change a distance.
    """
    ids = df.select(F.col(id_column).alias("_id"), is_start.alias("_is_start"))
    links = [
        F.when(F.col(name) != F.col(id_column), F.col(name)) for name in link_columns
    ]
    routes = _build_direct_paths(df, id_column, links)
    shortcuts = _build_direct_paths(
        df, id_column, [F.coalesce(link, *links) for link in links]
    )
    visited = frontier = ids.where("_is_start").selectExpr("_id", "0L AS hops")

    spark = df.sparkSession
    for doublings in count(-_PLAIN_PASSES):
        expanded = _expand_frontier(visited, frontier, routes)
        run_expansion = partial(
            materialize_and_measure, expanded, F.count_if("improved")
        )
        if 0 <= doublings < _MAX_DOUBLINGS:
            run_doubling = partial(_double_paths, shortcuts)
            (visited, improved_count), shortcuts = run_concurrently(
                spark, run_expansion, run_doubling
            )
            routes = routes.unionByName(shortcuts)
        else:
            visited, improved_count = run_expansion()
        if not improved_count:
            return visited.join(ids, "_id", "semi").select(
                F.col("_id").alias(id_column), "hops"
            )
        frontier = visited.where("improved")
        if not fits_broadcast(frontier):
            # Materializing the frontier gives Spark its real size, which may allow a broadcast.
            frontier = materialize(frontier)


def _extend_chains(chains: DataFrame, hops: int) -> DataFrame:
    """Extend each unresolved chain ``hops`` times by joining on the chain of its current end row."""
    chain_lookup = chains.toDF("end_id", "_end_id", "_distance", "_ending")
    for _ in range(hops):
        # A terminal row points to itself at distance 0, so resolved chains are unchanged.
        chains = skew_aware_join(
            chains, chain_lookup, ["end_id"], not_null=["end_id"]
        ).selectExpr(
            "_id",
            "coalesce(_end_id, end_id) AS end_id",
            "distance + coalesce(_distance, 0) AS distance",
            f"if(_distance IS NULL, '{MISSING}', _ending) AS ending",
        )
    return chains


def _build_direct_paths(
    df: DataFrame, id_column: str, links: Sequence[Column]
) -> DataFrame:
    """Build a path of length 1 for each non-null link of each row."""
    edges = [
        F.struct(F.lit(link_index).alias("kind"), target.alias("to"))
        for link_index, target in enumerate(links)
    ]
    return df.select(
        F.col(id_column).alias("_id"),
        F.inline(F.array(*edges)),
        F.lit(1).cast("bigint").alias("length"),
    ).where(F.isnotnull("to"))


def _expand_frontier(
    visited: DataFrame, frontier: DataFrame, routes: DataFrame
) -> DataFrame:
    """Follow every path out of the frontier, keeping the minimum distance for each id."""
    outgoing_paths = frontier.join(routes, "_id")
    candidates = visited.selectExpr("_id", "hops", "hops AS before").union(
        outgoing_paths.selectExpr("to", "hops + length", "NULL")
    )
    min_hops = F.min("hops")
    previous_hops = F.min("before")
    return candidates.groupBy("_id").agg(
        min_hops.alias("hops"), (~min_hops.eqNullSafe(previous_hops)).alias("improved")
    )


def _double_paths(routes: DataFrame) -> DataFrame:
    """Double each path by joining it to the path of the same ``kind`` that starts at its end."""
    next_paths = routes.selectExpr("_id AS to", "kind", "to AS beyond")
    doubled = skew_aware_join(routes, next_paths, ["to", "kind"], "inner").where(
        "beyond != _id"
    )
    return materialize(
        doubled.selectExpr("_id", "kind", "beyond AS to", "2 * length AS length")
    )
