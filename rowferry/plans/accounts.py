"""Jobs that migrate owners together with their child rows and linked owners."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.functions.hashing import is_sampled
from rowferry.jobs.family import TableGroup, cascade_copy, delete_members
from rowferry.jobs.hierarchy import (
    copy_in_topological_order,
    remap_merged_accounts,
    select_with_descendants,
)
from rowferry.jobs.split import ShardedDatabase, extract_ranges
from rowferry.operators.links import find_reachable_ids
from rowferry.operators.ranges import KeyRanges
from rowferry.plans.tables import OWNERS, SOURCE_ENTRIES, SOURCE_ROWS
from rowferry.plans.workspace import Workspace, strip_column_underscores

ACCOUNTS = TableGroup("owners", "owner_id", children=("source_rows", "source_entries"))
_COPIED_COUNT_COLUMNS = {
    "source_rows": "rows_copied",
    "source_entries": "entries_copied",
}


def cascade_delete(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Delete closed owners, their descendants and all their child rows; return counts per owner."""
    workspace = Workspace(spark, data_dir, folder)
    for spec in (OWNERS, SOURCE_ROWS, SOURCE_ENTRIES):
        workspace.clone(spec)
    owners_df = workspace.destination.read("owners")
    to_delete_df = select_with_descendants(
        owners_df, "owner_id", "parent_id", F.isnotnull("closed_on")
    )
    delete_counts_df = delete_members(
        ACCOUNTS, to_delete_df, workspace.destination, f"{workspace.folder}/reports"
    )
    return delete_counts_df.withColumnsRenamed(
        {"source_rows": "rows_deleted", "source_entries": "entries_deleted"}
    )


def parent_first_copy(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Copy owners whose ancestors can all be written, in topological order; return outcomes and waves."""
    workspace = Workspace(spark, data_dir, folder)
    target_table = workspace.empty(OWNERS.renamed("owners"))
    return copy_in_topological_order(
        workspace.source.read("owners"), target_table, "parent_id"
    )


def repoint_merged_owners(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Reassign the rows of each merged owner to the surviving owner and return every outcome."""
    workspace = Workspace(spark, data_dir, folder)
    target_table = workspace.clone(SOURCE_ROWS, report=True)
    outcomes_df = remap_merged_accounts(
        target_table, workspace.source.read("owners"), "owner_id", "merged_into"
    )
    return outcomes_df.withColumnsRenamed(
        {"old_id": "old_owner_id", "new_id": "owner_id"}
    )


def copy_closed_subset(
    spark: SparkSession, data_dir: str, zone: str = "kelmoor", folder: str | None = None
) -> DataFrame:
    """Copy a zone's owners, all owners they reference and their rows, keeping referential integrity."""
    workspace = Workspace(spark, data_dir, folder)
    owners_df = workspace.source.read("owners")
    link_columns = ("parent_id", "merged_into")
    owner_ids_df = find_reachable_ids(
        owners_df, "owner_id", link_columns, F.col("home_zone") == zone
    )
    table_group = replace(ACCOUNTS, children=("source_rows",))
    return cascade_copy(
        table_group, owner_ids_df, workspace.source, workspace.destination
    ).withColumnsRenamed(_COPIED_COUNT_COLUMNS)


def sampled_test_copy(
    spark: SparkSession,
    data_dir: str,
    chance: float = 0.1,
    seed: int = 1,
    folder: str | None = None,
) -> DataFrame:
    """Populate a test database with a deterministic sample of owners and all their child rows."""
    workspace = Workspace(spark, data_dir, folder)
    owner_ids_df = workspace.source.read("owners").select("owner_id")
    sampled_df = owner_ids_df.where(is_sampled(OWNERS.key, chance, seed))
    return cascade_copy(
        ACCOUNTS, sampled_df, workspace.source, workspace.destination
    ).withColumnsRenamed(_COPIED_COUNT_COLUMNS)


def split_database_by_zone(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Shard the accounts into one database per zone and return each shard's row counts."""
    workspace = Workspace(spark, data_dir, folder)
    shards = ShardedDatabase(
        workspace.source, ACCOUNTS, "home_zone", f"{workspace.folder}/zones"
    )
    shards.write()
    return shards.counts().withColumnRenamed("parent_count", "owner_count")


def partitioned_read(
    spark: SparkSession, data_dir: str, count: int = 16, folder: str | None = None
) -> DataFrame:
    """Extract the entries in key ranges of roughly equal size, regardless of skew by owner."""
    workspace = Workspace(spark, data_dir, folder)
    entries_df = workspace.source.read("source_entries")
    ranges = KeyRanges.balance(entries_df, SOURCE_ENTRIES.key, count)
    return strip_column_underscores(
        extract_ranges(entries_df, ranges, f"{workspace.folder}/ranges")
    )
