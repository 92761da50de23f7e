"""Purge plans that delete rows in bulk."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.jobs.sync import archive_rows
from rowferry.jobs.write import Target
from rowferry.plans.tables import (
    DEST_ENTRIES,
    DEST_ROWS,
    OWNERS,
    SOURCE_ENTRIES,
    TYPED_KEYS,
)
from rowferry.plans.workspace import Workspace

EXPIRY_DATE = date(2021, 1, 1)


def bulk_delete(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Delete destination rows whose key exists in the source and return the remaining rows."""
    workspace = Workspace(spark, data_dir, folder)
    target = workspace.clone(DEST_ROWS, report=True)
    return workspace.store("SELECT row_key FROM source_rows", "DELETE", target)


def delete_by_composite_key(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Delete the requested entries. Key columns bind by position and use null-safe equality."""
    workspace = Workspace(spark, data_dir, folder)
    sql = "SELECT holder_id, ledger, seq_no FROM purge_requests"
    return workspace.store(sql, "DELETE", workspace.clone(DEST_ENTRIES, report=True))


def delete_keys_without_strings(workspace: Workspace, target: Target) -> DataFrame:
    """Delete from `TYPED_KEYS` the keys of typed rows whose ``string_array`` is null or empty."""
    sql = f"""
        SELECT {", ".join(TYPED_KEYS.key)} FROM typed_rows
        WHERE string_array IS NULL OR size(string_array) = 0
    """
    return workspace.store(sql, "DELETE", target)


def query_semi_anti_purge(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Delete entries whose owner is missing or closed. AQE handles skew on the join key."""
    sql = """
        SELECT owner_id, book, entry_no
        FROM dest_entries AS entry
        WHERE NOT EXISTS (
            SELECT 1 FROM owners WHERE owners.owner_id = entry.owner_id AND closed_on IS NULL
        )
    """
    workspace = Workspace(spark, data_dir, folder)
    workspace.clone(OWNERS)
    target = workspace.clone(DEST_ENTRIES, report=True)
    return workspace.store(sql, "DELETE", target, source=target.database)


def purge_expired_entries(
    spark: SparkSession,
    data_dir: str,
    expiry: date = EXPIRY_DATE,
    folder: str | None = None,
) -> DataFrame:
    """Delete entries posted before ``expiry``, keeping the latest entry per owner and book.

    The latest entry is found by aggregation and excluded with an anti join on the full key, which
    avoids shuffling all rows of a large book into a single task.
    """
    sql = f"""
        WITH newest AS (
            SELECT owner_id, book, max(struct(posted_on, entry_no)).entry_no AS entry_no
            FROM source_entries
            GROUP BY owner_id, book
        )
        SELECT owner_id, book, entry_no
        FROM source_entries AS entry
        ANTI JOIN newest
            ON entry.owner_id = newest.owner_id
            AND entry.book <=> newest.book
            AND entry.entry_no <=> newest.entry_no
        WHERE posted_on < DATE '{expiry.isoformat()}'
    """
    workspace = Workspace(spark, data_dir, folder)
    target = workspace.clone(SOURCE_ENTRIES, report=True)
    return workspace.store(sql, "DELETE", target, source=target.database)


def archive_then_purge(
    spark: SparkSession,
    data_dir: str,
    expiry: date = EXPIRY_DATE,
    folder: str | None = None,
) -> DataFrame:
    """Move entries posted before ``expiry`` to the archive and return the union of both tables."""
    workspace = Workspace(spark, data_dir, folder)
    source = workspace.clone(SOURCE_ENTRIES)
    archive = workspace.clone(DEST_ENTRIES)
    archive_rows(
        source, archive, F.col("posted_on") < expiry, f"before-{expiry.isoformat()}"
    )
    retained_df = source.read().select(F.lit("source").alias("stored_in"), "*")
    return retained_df.union(archive.read().select(F.lit("archive"), "*"))
