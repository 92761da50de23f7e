"""Apply streams of upserts and delete requests to a keyed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rowferry.errors import JobError
from rowferry.jobs.write import Target
from rowferry.model import TableSpec, WriteMode
from rowferry.operators.binding import BAD_COLUMN, ColumnBinding, bind_columns
from rowferry.operators.changes import ChangeSet
from rowferry.operators.joins import join_by_key, join_changes_to_stored
from rowferry.operators.merge import NetChanges
from rowferry.session import run_concurrently
from rowferry.sources.database import Database
from rowferry.streaming.batches import StreamConfig


def load_validated(
    stream_df: DataFrame,
    order_column: str,
    count_column: str,
    database: Database,
    table: str,
    failure_log: str,
    schedule: StreamConfig,
) -> StreamingQuery:
    """Upsert a stream of rows and log those that violate the table's value constraints.

    For each key, the valid row with the highest ``order_column`` is kept, regardless of arrival
    order. The table's ``count_column`` holds the number of valid rows received for the key.
    """
    target = Target(database, table, failure_log=failure_log)
    spec = target.spec
    binding = _bind_or_raise(ChangeSet(stream_df, WriteMode.INSERT_OR_UPDATE), spec)
    if spec.has_rules_across_rows or set(binding.omitted_required_columns) - {
        count_column
    }:
        raise JobError(
            f"The stream's rows alone cannot meet the rules of table {table}"
        )
    value_cols = [
        name for name in binding.slots if name not in (*spec.key, order_column)
    ]
    ordering_struct = F.struct(order_column, *value_cols)

    def write_batch(batch_df: DataFrame, job_id: str) -> None:
        latest_df = (
            batch_df.where(F.isnull(BAD_COLUMN))
            .groupBy(*spec.key)
            .agg(F.max(ordering_struct).alias("_new"), F.count("*").alias("_arrived"))
        )
        stored_df = target.read().select(
            *spec.key, ordering_struct.alias("_old"), count_column
        )
        merged_df = join_changes_to_stored(latest_df, stored_df, spec, "left").select(
            *spec.key,
            F.inline(F.array(F.greatest("_new", "_old"))),
            (F.zeroifnull(count_column) + F.col("_arrived")).alias(count_column),
        )
        staged_df = database.save_for_job(table, job_id, "merged", merged_df)
        upserts = NetChanges(staged_df, WriteMode.INSERT_OR_UPDATE)
        failures_df = batch_df.where(F.isnotnull(BAD_COLUMN)).select(
            binding.changes.line(table)
        )
        run_concurrently(
            database.spark,
            lambda: target.send([upserts], job_id),
            lambda: target.log_failures(failures_df, job_id),
        )

    return schedule.start(binding.converted(), write_batch)


def purge(
    requests_df: DataFrame,
    time_column: str,
    database: Database,
    table: str,
    schedule: StreamConfig,
    failure_log: str | None = None,
) -> StreamingQuery:
    """Delete the requested keys as they arrive and record a receipt for each key.

    Apart from ``time_column``, requests must contain exactly the key columns, bound by position.
    For each key, ``<table>_receipts`` stores the number of ``requests``, when it was
    ``first_requested``, and whether a row was ``removed``. Requests whose values cannot be cast to
    the key types are ignored. Deletes rejected by the database go to ``failure_log``.
    """
    spec = database.spec(table)
    key_cols = spec.key
    binding = _bind_or_raise(
        ChangeSet(requests_df, WriteMode.DELETE, (time_column,)), spec
    )
    receipts_spec = TableSpec(
        f"{table}_receipts",
        f"{spec.key_schema.toDDL()}, requests BIGINT, first_requested TIMESTAMP, removed BOOLEAN",
        key_cols,
    )
    database.ensure_table(receipts_spec)
    (requested_at_col,) = binding.changes.order_slots

    def write_batch(batch_df: DataFrame, job_id: str) -> None:
        request_stats_df = batch_df.groupBy(*key_cols).agg(
            F.count("*").alias("_new"), F.min(requested_at_col).alias("_at")
        )
        stored_keys_df = database.read(table).select(
            *key_cols, F.lit(True).alias("_present")
        )
        joined_df = join_changes_to_stored(
            request_stats_df, stored_keys_df, receipts_spec, "left"
        )
        status_df = join_changes_to_stored(
            joined_df, database.read(receipts_spec.name), receipts_spec, "left"
        )
        status_df = database.save_for_job(table, job_id, "known", status_df)
        deletes = NetChanges(
            status_df.where("_present").select(*key_cols), WriteMode.DELETE
        )
        rejected_df = Target(database, table, failure_log=failure_log).send(
            [deletes], job_id
        )
        is_removed = F.coalesce("_present", "removed", F.lit(False))
        if rejected_df is not None:
            status_df = join_by_key(
                status_df,
                rejected_df.withColumn("_stays", F.lit(True)),
                receipts_spec,
                "left",
            )
            is_removed &= F.isnull("_stays") | F.col("removed").eqNullSafe(True)
        receipts_df = status_df.select(
            *key_cols,
            (F.zeroifnull("requests") + F.col("_new")).alias("requests"),
            F.least("first_requested", "_at").alias("first_requested"),
            is_removed.alias("removed"),
        )
        Target(database, receipts_spec.name).send(
            [NetChanges(receipts_df, WriteMode.REPLACE)], job_id
        )

    valid_df = binding.converted().where(F.isnull(BAD_COLUMN))
    return schedule.start(valid_df.select(*key_cols, requested_at_col), write_batch)


def _bind_or_raise(changes: ChangeSet, spec: TableSpec) -> ColumnBinding:
    """Bind the stream's columns, failing fast on a schema mismatch that would reject every row."""
    binding = bind_columns(changes, spec)
    if binding.misfit:
        raise JobError(
            f"The stream's columns do not fit table {spec.name}: {binding.misfit}"
        )
    return binding
