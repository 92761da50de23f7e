"""Tests that jobs handle column names that are SQL keywords or resemble internal columns."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rowferry import ChangeFeed, ChangeSet, History, TableSpec, write_changes
from rowferry.functions.times import HOUR, TimeGrid
from rowferry.jobs.incremental import run_incremental_sync
from rowferry.jobs.recovery import restore_deleted_rows, roll_back_writes
from rowferry.jobs.sync import merge_three_way, sync_table
from tests.feeds import START
from tests.support import make_multiset, frame, collect_multiset

VALUES = (
    "action",
    "tick",
    "outcome",
    "deleted_at",
    "conflicts",
    "count",
    "line",
    "select",
    "row",
)
AWKWARD_NAMES_TABLE = TableSpec(
    "table",
    "version INT, `order` STRING, at TIMESTAMP, "
    + ", ".join(f"`{name}` INT" for name in VALUES),
    key=("version", "order"),
    history=History("feed", commit_column="at", deleted_when="op = 'delete'"),
)


def row(key: int, hour: int) -> tuple:
    return key, None, START + hour * HOUR, *range(hour, hour + len(VALUES))


@pytest.fixture
def feed(spark) -> ChangeFeed:
    writes = [(1, 0, "good"), (2, 0, "good"), (1, 1, "bad"), (2, 1, "delete")]
    versions = [(*row(key, hour), operation) for key, hour, operation in writes]
    return ChangeFeed.of(
        frame(spark, f"{AWKWARD_NAMES_TABLE.ddl}, op STRING", versions),
        AWKWARD_NAMES_TABLE,
    )


def test_restore_and_rollback(feed, make_table):
    table = make_table(AWKWARD_NAMES_TABLE, [row(1, 1)])
    restore_deleted_rows(feed, table, START, START + 2 * HOUR)
    roll_back_writes(feed, table, F.col("op") == "bad")
    assert collect_multiset(table.read()) == make_multiset(row(1, 0), row(2, 0))


def test_incremental_sync_three_way_merge_and_full_sync(feed, database, make_table):
    table = make_table(AWKWARD_NAMES_TABLE)
    run_incremental_sync(feed, database, "table", TimeGrid(START, HOUR, 2))
    assert collect_multiset(table.read()) == make_multiset(row(1, 1))
    merge_three_way(table.read(), feed.state_at(START), table)
    assert collect_multiset(table.read()) == make_multiset(row(1, 0))
    sync_table(feed.state_at(START), table)
    assert collect_multiset(table.read()) == make_multiset(row(1, 0), row(2, 0))


def test_renamed_computed_column_is_treated_as_named(spark, make_table):
    table = make_table(TableSpec("numbers", "n BIGINT", ("n",)))
    write_changes(
        table, ChangeSet(spark.range(1).select(F.col("id") + 1).toDF("n"), "INSERT")
    )
    assert collect_multiset(table.read()) == make_multiset(1)
