"""Loads with row-level error handling: bad rows are rejected with a reason, the rest written."""

from __future__ import annotations

import string
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.jobs.backlog import apply_backlog
from rowferry.jobs.write import WriteRun
from rowferry.model import Outcome, TableSpec, WriteMode
from rowferry.operators.binding import BAD_COLUMN, bind_columns
from rowferry.operators.changes import ChangeSet
from rowferry.operators.joins import skew_aware_join
from rowferry.operators.rules import OUTCOME
from rowferry.plans.tables import (
    DEST_ENTRIES,
    DEST_ROWS,
    CONSTRAINED_DEST_ROWS,
    OWNERS,
    SOURCE_ENTRIES,
    SOURCE_ROWS,
)
from rowferry.plans.workspace import Workspace
from rowferry.sources.files import OutputFolder, generate_label
from rowferry.sources.logs import read_log

_STAGED_VALUES_SQL = "SELECT stage_id, row_key, row_value FROM staged_rows"
_STAGING_ORDER = ("stage_id",)


def load_staged_rows(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Upserts the latest valid staged row per key, writes the job counts and returns the table."""
    sql = "SELECT stage_id, row_key, row_value, amount_text AS amount FROM staged_rows"
    workspace = Workspace(spark, data_dir, folder)
    target = workspace.clone(CONSTRAINED_DEST_ROWS, report=True)
    run = workspace.run(sql, "INSERT_OR_UPDATE", target, order_by=_STAGING_ORDER)
    run.write_counts(f"{workspace.folder}/counts")
    return target.read()


def replay_mixed_modes(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Applies the staged rows in order, each with its own write mode, and returns the table."""
    workspace = Workspace(spark, data_dir, folder)
    target = workspace.clone(DEST_ROWS)
    staged_df = workspace.source.read("staged_rows")
    backlog_df = staged_df.select("row_key", "row_value", "stage_id", "write_mode")
    apply_backlog(backlog_df, target, order_column="stage_id", mode_column="write_mode")
    return target.read()


def table_sink(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Updates the destination from the staged rows and returns the change count per outcome."""
    workspace = Workspace(spark, data_dir, folder)
    run = workspace.run(
        _STAGED_VALUES_SQL,
        "UPDATE",
        workspace.clone(CONSTRAINED_DEST_ROWS),
        order_by=_STAGING_ORDER,
    )
    return run.outcomes.groupBy(F.col(OUTCOME).alias("outcome")).agg(
        F.count("*").alias("changes")
    )


def insert_duplicate_keys(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Inserts the staged rows in order and returns the outcome of each row."""
    workspace = Workspace(spark, data_dir, folder)
    target = workspace.clone(CONSTRAINED_DEST_ROWS, report=True)
    run = workspace.run(_STAGED_VALUES_SQL, "INSERT", target, order_by=_STAGING_ORDER)
    return run.outcomes.select("stage_id", "row_key", F.col(OUTCOME).alias("outcome"))


def resolve_duplicate_keys(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Upserts unordered changes, deduplicating deterministically to the greatest value per key.

    Returns each changed key's stored value, whether it ``existed`` before, and how many of its
    changes were ``superseded``.
    """
    workspace = Workspace(spark, data_dir, folder)
    target = workspace.clone(DEST_ROWS)
    existing_keys_df = target.read().select("row_key", F.lit(True).alias("existed"))
    stored_df = workspace.store(
        "SELECT row_key, row_value FROM staged_rows", "INSERT_OR_UPDATE", target
    )
    key_counts_df = workspace.source.read("staged_rows").groupBy("row_key").count()
    return (
        key_counts_df.join(stored_df, "row_key")
        .join(existing_keys_df, "row_key", "left")
        .select(
            "row_key",
            "row_value",
            F.isnotnull("existed").alias("existed"),
            (F.col("count") - 1).alias("superseded"),
        )
    )


def failure_log(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Updates the destination from the staged rows and returns the resulting failure log."""
    workspace = Workspace(spark, data_dir, folder)
    target = workspace.clone(CONSTRAINED_DEST_ROWS, report=True)
    workspace.run(_STAGED_VALUES_SQL, "UPDATE", target, order_by=_STAGING_ORDER)
    return read_log(spark, target.failure_log)


def reject_invalid_values(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Validates the staged rows against the destination's constraints and quarantines failures.

    Returns the first ``bad_column`` of each invalid row and the converted values of each valid row.
    """
    workspace = Workspace(spark, data_dir, folder)
    staged_df = workspace.source.read("staged_rows").selectExpr(
        "stage_id",
        "row_key",
        "row_value",
        "amount_text AS amount",
        "time_text AS commit_ts",
    )
    changes = ChangeSet(staged_df, WriteMode.INSERT_OR_UPDATE, _STAGING_ORDER)
    converted_df = bind_columns(changes, CONSTRAINED_DEST_ROWS).converted()
    is_valid = F.isnull(BAD_COLUMN)
    bad_column = F.col(BAD_COLUMN).alias("bad_column")

    reason = F.lit(Outcome.INVALID_VALUE).alias("reason")
    invalid_df = converted_df.where(~is_valid).select(
        *changes.as_supplied(), bad_column, reason
    )
    OutputFolder(spark, f"{workspace.folder}/quarantine").write_once(
        generate_label(), invalid_df.write.parquet
    )
    return converted_df.select(
        F.col(*changes.order_slots).alias("stage_id"),
        bad_column,
        *[
            F.when(is_valid, F.col(name)).alias(name)
            for name in ("amount", "commit_ts")
        ],
    )


def copy_json(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Copies text into a JSON column, storing valid documents verbatim and rejecting the rest."""
    ddl = "stage_id BIGINT NOT NULL, json_text STRING"
    workspace = Workspace(spark, data_dir, folder)
    target = workspace.empty(
        TableSpec("json_documents", ddl, ("stage_id",), json=("json_text",))
    )
    run = workspace.run("SELECT stage_id, json_text FROM staged_rows", "INSERT", target)
    return _get_load_outcomes(run)


def convert_column_types(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Migrates a table to narrower types. Rows that do not fit are rejected, never truncated."""
    narrow_spec = TableSpec(
        "narrow_rows",
        """typed_id BIGINT NOT NULL, int64_col INT, numeric_col DECIMAL(12,2),
        string_col VARCHAR(100), int64_array ARRAY<INT>""",
        key=("typed_id",),
    )
    sql = "SELECT typed_id, int64_col, numeric_col, string_col, int64_array FROM typed_rows"
    workspace = Workspace(spark, data_dir, folder)
    return _get_load_outcomes(
        workspace.run(sql, "INSERT", workspace.empty(narrow_spec))
    )


def reject_existing_key(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Inserts all entries and returns those whose composite key was already in the destination."""
    workspace = Workspace(spark, data_dir, folder)
    return _get_rejection_reasons(
        workspace.run(
            "SELECT * FROM source_entries", "INSERT", workspace.clone(DEST_ENTRIES)
        )
    )


def reject_missing_key(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Updates all entries and returns those whose composite key is missing from the destination."""
    workspace = Workspace(spark, data_dir, folder)
    return _get_rejection_reasons(
        workspace.run(
            "SELECT * FROM source_entries", "UPDATE", workspace.clone(DEST_ENTRIES)
        )
    )


def reject_unknown_columns(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Copies the destination back to the source, whose schema is missing one of its columns.

    Columns are never silently dropped or added, so every row is rejected. Returns those rows.
    """
    workspace = Workspace(spark, data_dir, folder)
    run = workspace.run(
        "SELECT * FROM dest_rows", "INSERT_OR_UPDATE", workspace.clone(SOURCE_ROWS)
    )
    return _get_rejection_reasons(run)


def reject_missing_parent(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Copies owners, then their entries under a foreign key, and returns the orphaned entries.

    ``reason`` distinguishes an owner rejected for a null ``home_zone`` from one that never existed.
    """
    owners_ddl = OWNERS.ddl.replace("home_zone STRING", "home_zone STRING NOT NULL")
    workspace = Workspace(spark, data_dir, folder)
    owners_target = workspace.empty(TableSpec("owners", owners_ddl, OWNERS.key))
    entries_target = workspace.empty(
        replace(SOURCE_ENTRIES, foreign_keys={"owner_id": "owners"})
    )
    rejected_owners_df = workspace.run(
        "SELECT * FROM owners", "INSERT", owners_target
    ).rejected
    orphans_df = workspace.run(
        "SELECT * FROM source_entries", "INSERT", entries_target
    ).rejected

    reasons_df = rejected_owners_df.select(
        "owner_id", F.lit("PARENT_REJECTED").alias("reason")
    )
    joined_df = skew_aware_join(
        orphans_df.select(*SOURCE_ENTRIES.key), reasons_df, ["owner_id"]
    )
    return joined_df.fillna({"reason": Outcome.PARENT_MISSING})


def reject_parent_delete(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Deletes closed owners under a foreign key and returns those still referenced by entries."""
    workspace = Workspace(spark, data_dir, folder)
    workspace.clone(replace(SOURCE_ENTRIES, foreign_keys={"owner_id": "owners"}))
    sql = "SELECT owner_id FROM owners WHERE closed_on IS NOT NULL"
    return _get_rejection_reasons(workspace.run(sql, "DELETE", workspace.clone(OWNERS)))


def reject_unique_index(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Copies owners under a unique ``contact`` constraint and returns the rejected/kept pairs."""
    workspace = Workspace(spark, data_dir, folder)
    target = workspace.empty(
        TableSpec("owners", OWNERS.ddl, OWNERS.key, unique=("contact",))
    )
    rejected_df = workspace.run("SELECT * FROM owners", "INSERT", target).rejected
    with_contact_df = target.read().where(F.isnotnull("contact"))
    contact_owners_df = with_contact_df.select(
        "contact", F.col("owner_id").alias("kept_owner_id")
    )
    return skew_aware_join(
        rejected_df.select("owner_id", "contact"), contact_owners_df, ["contact"]
    )


def change_primary_key(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Rekeys the entries by trimmed, lowercase book name and returns the outcome of each entry.

    When entries collide on the new key, the one whose original name sorts first is kept.
    """
    upper = string.ascii_uppercase
    lower = string.ascii_lowercase
    sql = f"""
        SELECT *, nullif(translate(trim(book), '{upper}', '{lower}'), '') AS book_code
        FROM source_entries
    """
    ddl = SOURCE_ENTRIES.ddl.replace("book STRING", "book_code STRING")
    workspace = Workspace(spark, data_dir, folder)
    target = workspace.empty(
        TableSpec("coded_entries", ddl, ("owner_id", "book_code", "entry_no"))
    )
    outcomes_df = workspace.run(sql, "INSERT", target, order_by=("book",)).outcomes
    return outcomes_df.select(
        *SOURCE_ENTRIES.key, "book_code", F.col(OUTCOME).alias("outcome")
    )


def _get_rejection_reasons(run: WriteRun) -> DataFrame:
    return run.rejected.withColumnRenamed(OUTCOME, "reason").drop(BAD_COLUMN)


def _get_load_outcomes(run: WriteRun) -> DataFrame:
    """Returns each key's outcome and any stored values, for a load into an empty table."""
    spec = run.target.spec
    applied_outcome = F.lit(Outcome.APPLIED).alias("outcome")
    stored_df = run.target.read().select(
        *spec.key, applied_outcome, *spec.value_columns
    )
    rejected_df = run.rejected.select(*spec.key, F.col(OUTCOME).alias("outcome"))
    return stored_df.unionByName(rejected_df, allowMissingColumns=True)
