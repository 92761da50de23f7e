"""Backfill plans that compute values and write them to existing rows or derived tables."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.functions.decimals import exact_sum
from rowferry.functions.json_text import (
    get_integer_member,
    prepare_json_document,
    get_string_member,
)
from rowferry.jobs.write import Target, write_changes
from rowferry.model import TableSpec, WriteMode
from rowferry.operators.changes import ChangeSet
from rowferry.plans.tables import (
    DEST_ROWS,
    OWNERS,
    SOURCE_ENTRIES,
    SOURCE_ROWS,
    TYPED_ROWS,
)
from rowferry.plans.workspace import Workspace

OWNER_SUMMARY = TableSpec(
    "owner_summary",
    """owner_id BIGINT, row_count BIGINT, state_count BIGINT, total_amount DECIMAL(38,9),
    last_commit TIMESTAMP""",
    key=("owner_id",),
)


def transform_in_place(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Multiply the amounts of open rows by 100 in place.

    The job ID makes the write idempotent, so a restart does not multiply twice. The query divides
    by 0.01 because Spark would round the product to six decimals, while the quotient is exact.
    """
    sql = "SELECT row_key, amount / 0.01 AS amount FROM source_rows WHERE row_state = 'open'"
    workspace = Workspace(spark, data_dir, folder)
    target = workspace.clone(SOURCE_ROWS, report=True)
    return workspace.store(
        sql, "INSERT_OR_UPDATE", target, source=target.database, job_id="to-cents"
    )


def bulk_update(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Update two destination columns. Unmatched keys are rejected without failing the job."""
    workspace = Workspace(spark, data_dir, folder)
    sql = "SELECT row_key, amount, row_state FROM source_rows"
    return workspace.store(sql, "UPDATE", workspace.clone(DEST_ROWS, report=True))


def write_nulls(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Set three columns to null for closed accounts, leaving the other columns unchanged."""
    sql = """
        SELECT row_key, NULL AS row_value, NULL AS amount, NULL AS dest_note
        FROM dest_rows
        WHERE owner_id IN (SELECT owner_id FROM owners WHERE closed_on IS NOT NULL)
    """
    workspace = Workspace(spark, data_dir, folder)
    workspace.clone(OWNERS)
    target = workspace.clone(DEST_ROWS, report=True)
    return workspace.store(sql, "UPDATE", target, source=target.database)


def query_join_backfill(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Backfill ``home_zone`` from a join with owners. AQE handles skew on the join key."""
    sql = "SELECT row_key, home_zone FROM source_rows JOIN owners USING (owner_id)"
    workspace = Workspace(spark, data_dir, folder)
    return workspace.store(
        sql, "UPDATE", workspace.clone(SOURCE_ROWS.with_columns("home_zone STRING"))
    )


def query_scalar_backfill(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Backfill five columns with scalar expressions and return them with the primary key.

    The UTC date is derived from epoch seconds because a cast would use the session time zone.
    """
    sql = rf"""
        WITH prepared AS (
            SELECT *,
                   nullif(btrim(row_state, ' \t'), '') AS state,
                   date_from_unix_date(CAST(floor(unix_seconds(commit_ts) / 86400) AS INT)) AS day
            FROM source_rows
        )
        SELECT row_key,
               coalesce(
                   translate(state, '{string.ascii_lowercase}', '{string.ascii_uppercase}'),
                   'UNKNOWN'
               ) AS state_code,
               left(row_value, 20) AS value_head,
               trunc(day, 'month') AS commit_month,
               date_add(day, 90) AS expires_on,
               round(amount, 2) AS amount_rounded
        FROM prepared
    """
    extended_spec = SOURCE_ROWS.with_columns(
        """state_code STRING, value_head STRING, commit_month DATE, expires_on DATE,
        amount_rounded DECIMAL(38,2)"""
    )
    workspace = Workspace(spark, data_dir, folder)
    return _select_key_and_new_columns(
        workspace.store(sql, "UPDATE", workspace.clone(extended_spec)), SOURCE_ROWS
    )


def promote_json_fields(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Extract three JSON fields into typed columns and return them with the primary key."""
    workspace = Workspace(spark, data_dir, folder)
    new_columns_ddl = "json_kind STRING, json_size BIGINT, json_zone STRING"
    target = workspace.clone(TYPED_ROWS.with_columns(new_columns_ddl))
    documents_df = target.read().select(
        "typed_id", prepare_json_document(F.col("json_col")).alias("document")
    )
    fields_df = documents_df.select(
        "typed_id",
        get_string_member(F.col("document"), "kind").alias("json_kind"),
        get_integer_member(F.col("document"), "size").alias("json_size"),
        get_string_member(F.col("document"), "place", "zone").alias("json_zone"),
    )
    write_changes(
        target, ChangeSet(fields_df, WriteMode.UPDATE, unique_by=TYPED_ROWS.key)
    )
    return _select_key_and_new_columns(target.read(), TYPED_ROWS)


def query_array_json_flatten(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Explode an array of JSON documents into a child table with one row per element."""
    spec = TableSpec(
        "json_elements",
        "typed_id BIGINT NOT NULL, element_no BIGINT NOT NULL, element_text STRING, kind STRING",
        key=("typed_id", "element_no"),
    )
    workspace = Workspace(spark, data_dir, folder)
    target = workspace.empty(spec)
    elements_df = (
        workspace.source.read("typed_rows")
        .select(
            "typed_id", F.posexplode("json_array").alias("element_no", "element_text")
        )
        .withColumn("element_no", F.col("element_no").cast("bigint"))
        .withColumn(
            "kind",
            get_string_member(prepare_json_document(F.col("element_text")), "kind"),
        )
    )
    write_changes(target, ChangeSet(elements_df, WriteMode.INSERT, unique_by=spec.key))
    return target.read()


def refresh_owner_summary(df: DataFrame, target: Target) -> None:
    """Upsert the `OWNER_SUMMARY` row of each owner in ``df``, leaving other owners unchanged."""
    summary_df = df.groupBy("owner_id").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("row_state").alias("state_count"),
        exact_sum(F.col("amount")).alias("total_amount"),
        F.max("commit_ts").alias("last_commit"),
    )
    write_changes(
        target,
        ChangeSet(summary_df, WriteMode.INSERT_OR_UPDATE, unique_by=("owner_id",)),
    )


def query_top_k_copy(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Copy the top 100 rows by amount into a new table."""
    sql = """
        SELECT * FROM source_rows
        WHERE amount IS NOT NULL
        ORDER BY amount DESC, row_key
        LIMIT 100
    """
    workspace = Workspace(spark, data_dir, folder)
    return workspace.store(
        sql, "INSERT", workspace.empty(SOURCE_ROWS.renamed("largest_rows"))
    )


def query_set_ops_copy(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the intersection and both set differences of two tables, labeled by ``side``.

    Grouping the union computes all three with one scan and one shuffle.
    """
    sql = """
        SELECT CASE WHEN every(in_source) THEN 'source_only'
                    WHEN any(in_source) THEN 'both'
                    ELSE 'dest_only' END AS side,
               owner_id, book, entry_no, quantity, memo, posted_on
        FROM (
            SELECT *, true AS in_source FROM source_entries
            UNION ALL
            SELECT *, false AS in_source FROM dest_entries
        )
        GROUP BY ALL
    """
    ddl = f"side STRING NOT NULL, {SOURCE_ENTRIES.ddl}"
    spec = TableSpec("reconciled_entries", ddl, ("side", *SOURCE_ENTRIES.key))
    workspace = Workspace(spark, data_dir, folder)
    return workspace.store(sql, "INSERT", workspace.empty(spec))


def _select_key_and_new_columns(df: DataFrame, original_spec: TableSpec) -> DataFrame:
    return df.drop(
        *[name for name in original_spec.columns if name not in original_spec.key]
    )
