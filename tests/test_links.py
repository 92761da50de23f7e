"""Tests for link chains, transitive closures and table groups, using Python reference traversals."""

from __future__ import annotations

import random
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from rowferry import ParquetDatabase, TableSpec, read_log
from rowferry.jobs.family import TableGroup, cascade_copy, delete_members
from rowferry.jobs.hierarchy import (
    copy_in_topological_order,
    remap_merged_accounts,
    select_with_descendants,
)
from rowferry.operators.links import resolve_link_chains, find_reachable_ids
from rowferry.scratch import materialize_and_measure
from tests.support import make_multiset, frame, collect_multiset

NODES = TableSpec(
    "nodes",
    "id BIGINT NOT NULL, up BIGINT, label VARCHAR(4)",
    key=("id",),
    foreign_keys={"up": "nodes"},
)
LEAVES = TableSpec("leaves", "n BIGINT NOT NULL, id BIGINT", ("n",))
FAMILY = TableGroup("nodes", "id", ("leaves",))


def traverse_chain(links: dict, start: int) -> tuple:
    node, visited = start, set()
    while node in links and links[node] is not None:
        if node in visited:
            return start, None, None, "cycle"
        visited.add(node)
        node = links[node]
    return (
        (start, node, len(visited), "top")
        if node in links
        else (start, None, None, "missing")
    )


def assert_chains_match_reference(spark, links: dict) -> None:
    links_df = frame(spark, "id BIGINT, up BIGINT", links.items())
    chains_df = resolve_link_chains(links_df, "id", "up", F.when(F.isnull("up"), "top"))
    assert collect_multiset(chains_df) == make_multiset(
        *[traverse_chain(links, node) for node in links]
    )


@pytest.mark.usefixtures("either_join")
def test_resolves_chains_with_cycles_missing_parents_and_skew(spark):
    rng = random.Random(5)
    links = {0: None} | {node: node - 1 for node in range(1, 150)}
    links |= {node: node + 1 for node in range(200, 270)} | {
        270: 230,
        300: 300,
        301: 300,
    }
    for node in range(400, 600):
        links[node] = rng.choice([75, 75, None, -1, rng.randrange(600)])
    assert_chains_match_reference(spark, links)


@pytest.mark.parametrize("end", [None, -1])
@pytest.mark.parametrize("length", [0, 1, 7, 8, 9])
def test_resolves_chain_lengths_near_single_pass_limit(spark, length, end):
    assert_chains_match_reference(
        spark, {node: node - 1 if node else end for node in range(length)}
    )


@pytest.mark.usefixtures("either_join")
def test_transitive_closure_returns_minimum_hop_counts(spark):
    rng = random.Random(6)
    links = {node: (node + 1, None) for node in range(100)} | {
        100: (60, 200),
        10: (11, 40),
    }
    for node in range(200, 300):
        links[node] = rng.choices(
            [None, node, -1, *rng.sample(range(200, 300), 5)], k=2
        )
    links |= {200: (201, 202), 500: (0, None)}
    hops, frontier = {}, {0}
    for distance in range(len(links)):
        hops |= dict.fromkeys(frontier, distance)
        frontier = {
            target for node in frontier for target in links[node] if target in links
        } - hops.keys()

    links_df = frame(
        spark,
        "id BIGINT, a BIGINT, b BIGINT",
        [(n, *targets) for n, targets in links.items()],
    )
    assert collect_multiset(
        find_reachable_ids(links_df, "id", ["a", "b"], F.col("id") == 0)
    ) == make_multiset(*hops.items())


def test_chain_with_alternating_link_columns_converges_in_few_passes(
    spark, monkeypatch
):
    materialize_spy = Mock(wraps=materialize_and_measure)
    monkeypatch.setattr(
        "rowferry.operators.links.materialize_and_measure", materialize_spy
    )
    chain = [
        (node, node + 1, None) if node % 2 else (node, node, node + 1)
        for node in range(64)
    ]
    links_df = frame(spark, "id BIGINT, a BIGINT, b BIGINT", chain)
    reachable_df = find_reachable_ids(links_df, "id", ["a", "b"], F.col("id") == 0)
    assert collect_multiset(reachable_df) == make_multiset(
        *[(node, node) for node in range(64)]
    )
    assert materialize_spy.call_count <= 10


def test_cascade_delete_removes_descendants_and_child_rows(
    spark, database, make_table, tmp_path
):
    rows_to_delete = [(1, 3, "shut"), (2, 1, None), (3, 2, None), (4, 3, "shut")]
    rows_to_keep = [(5, 5, None), (6, 99, None), (7, None, None)]
    nodes = make_table(NODES, rows_to_delete + rows_to_keep)
    leaves = make_table(LEAVES, [(1, 2), (2, 2), (3, 7), (4, None), (5, 99)])

    members_df = select_with_descendants(
        nodes.read(), "id", "up", F.col("label") == "shut"
    )
    counts_df = delete_members(FAMILY, members_df, database, str(tmp_path / "reports"))
    assert collect_multiset(counts_df) == make_multiset(
        (1, 0, 0), (2, 1, 2), (3, 2, 0), (4, 0, 0)
    )
    assert collect_multiset(nodes.read()) == make_multiset(*rows_to_keep)
    assert collect_multiset(leaves.read()) == make_multiset((3, 7), (4, None), (5, 99))
    assert (
        database.snapshots("leaves").newest().at
        < database.snapshots("nodes").newest().at
    )
    report_df = read_log(spark, str(tmp_path / "reports" / "leaves"))
    assert collect_multiset(report_df) == make_multiset(
        "delete(leaves{[1]})", "delete(leaves{[2]})"
    )


def test_cascade_copy_includes_only_selected_members_and_their_child_rows(
    spark, database, make_table, tmp_path
):
    make_table(NODES, [(1, 2, "a"), (2, None, "b"), (3, None, "c")])
    make_table(LEAVES, [(1, 1), (2, 2), (3, None)])
    destination = ParquetDatabase(spark, str(tmp_path / "copy"))
    counts_df = cascade_copy(
        FAMILY, frame(spark, "id BIGINT", [(1,), (3,)]), database, destination
    )
    assert collect_multiset(counts_df) == make_multiset((1, 1), (3, 0))
    assert collect_multiset(destination.read("nodes")) == make_multiset(
        (1, 2, "a"), (3, None, "c")
    )
    assert collect_multiset(destination.read("leaves")) == make_multiset((1, 1))


def test_topological_copy_writes_row_only_if_all_ancestors_are_written(
    spark, make_table
):
    valid_rows = [(1, None, "root"), (2, 1, None)]
    rejected_rows = [
        (3, 3, None),
        (4, 3, None),
        (5, 99, None),
        (6, None, "too long"),
        (7, 6, None),
    ]
    nodes = make_table(NODES)
    outcomes_df = copy_in_topological_order(
        frame(spark, NODES.schema, valid_rows + rejected_rows), nodes, "up"
    )
    assert collect_multiset(outcomes_df) == make_multiset(
        (1, "APPLIED", 0),
        (2, "APPLIED", 1),
        (3, "CYCLE", None),
        (4, "CYCLE", None),
        (5, "PARENT_MISSING", None),
        (6, "INVALID_VALUE", None),
        (7, "PARENT_MISSING", None),
    )
    assert collect_multiset(nodes.read()) == make_multiset(*valid_rows)
    assert read_log(spark, nodes.failure_log).count() == len(rejected_rows)


def test_topological_copy_adds_no_level_for_existing_parent(spark, make_table):
    nodes = make_table(NODES, [(1, None, "old")])
    source_df = frame(
        spark, NODES.schema, [(1, None, "new"), (2, 1, None), (3, 2, None)]
    )
    outcomes_df = copy_in_topological_order(source_df, nodes, "up")
    assert collect_multiset(outcomes_df) == make_multiset(
        (1, "ALREADY_EXISTS", None), (2, "APPLIED", 0), (3, "APPLIED", 1)
    )
    assert collect_multiset(nodes.read()) == make_multiset(
        (1, None, "old"), (2, 1, None), (3, 2, None)
    )


def test_remap_follows_merge_chains_and_is_idempotent(spark, make_table):
    accounts_df = frame(
        spark, "id BIGINT, up BIGINT", [(1, 2), (2, 3), (3, None), (4, 4), (5, 99)]
    )
    leaves = make_table(LEAVES, [(1, 1), (2, 3), (3, 4), (4, 5), (5, 99), (6, None)])
    outcomes_df = remap_merged_accounts(leaves, accounts_df, "id", "up")
    assert collect_multiset(
        outcomes_df.select("n", "outcome").where("outcome != 'kept'")
    ) == make_multiset((1, "repointed"), (3, "unresolved"), (4, "unresolved"))
    assert collect_multiset(leaves.read()) == make_multiset(
        (1, 3), (2, 3), (3, 4), (4, 5), (5, 99), (6, None)
    )
    assert (
        remap_merged_accounts(leaves, accounts_df, "id", "up")
        .where("outcome = 'repointed'")
        .isEmpty()
    )
