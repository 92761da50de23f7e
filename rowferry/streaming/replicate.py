"""Incrementally maintain a table replica or aggregate from a change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rowferry.functions.decimals import combine_amount_parts, split_amount
from rowferry.jobs.write import Target
from rowferry.model import TableSpec, WriteMode
from rowferry.operators.feed import COMMIT_COLUMN, DELETED_COLUMN, ChangeFeed
from rowferry.operators.joins import join_by_key, join_changes_to_stored
from rowferry.operators.merge import NetChanges
from rowferry.operators.skew import select_top_per_key
from rowferry.scratch import materialize
from rowferry.session import run_concurrently
from rowferry.sources.database import Database
from rowferry.streaming.batches import StreamConfig


def replicate(
    feed: ChangeFeed,
    database: Database,
    table: str,
    schedule: StreamConfig,
    failure_log: str | None = None,
) -> StreamingQuery:
    """Apply the latest version of each key to a table, unless the stored row is at least as recent.

    Spark's state store keeps the latest version, including tombstones, so an older version cannot
    restore a deleted key no matter how late it arrives. Each batch writes only the keys it changes.
    The source has already stored these rows, so only the target database itself can still reject
    one. Rejected rows go to ``failure_log``.
    """
    target = Target(database, table, failure_log=failure_log)
    spec = target.spec

    def write_batch(batch_df: DataFrame, job_id: str) -> None:
        stored_df = target.read()
        commits_df = stored_df.select(
            *spec.key, F.struct(feed.commit_of(stored_df).alias("at")).alias("_seen")
        )
        is_newer = F.isnull("_seen.at") | (F.col(COMMIT_COLUMN) > F.col("_seen.at"))
        should_apply = F.when(F.isnull("_seen"), ~F.col(DELETED_COLUMN)).otherwise(
            is_newer
        )
        # Materialize the batch to force its evaluation, which is what advances the streaming state.
        joined_df = join_changes_to_stored(
            materialize(batch_df), commits_df, spec, "left"
        )
        changes_df = database.save_for_job(
            table, job_id, "fresh", joined_df.where(should_apply)
        )
        deletes = NetChanges(
            changes_df.where(DELETED_COLUMN).select(*spec.key), WriteMode.DELETE
        )
        upserts = NetChanges(
            changes_df.where(~F.col(DELETED_COLUMN)).select(*feed.columns),
            WriteMode.REPLACE,
        )
        target.send([deletes, upserts], job_id)

    return schedule.start(feed.newest(), write_batch, "update")


def maintain_totals(
    feed: ChangeFeed,
    group: str,
    amount: str,
    database: Database,
    table: str,
    schedule: StreamConfig,
    buckets: int | None = None,
) -> StreamingQuery:
    """Maintain a table of ``live_rows`` and exact ``total_amount`` per value of ``group``.

    ``<table>_counted`` tracks each key's contribution. A newer version retracts the previous
    contribution and adds its own, so a batch updates only the affected keys and groups. Empty
    groups are deleted. Set ``buckets`` to bucket ``<table>_counted`` if batches are too large to
    broadcast.
    """
    key_cols = feed.key
    counted_spec = TableSpec(
        f"{table}_counted",
        f"{feed.spec.ddl_of(*key_cols, group, amount)}, counted_at TIMESTAMP, is_live BOOLEAN",
        key_cols,
        buckets=buckets,
    )
    totals_spec = TableSpec(
        table,
        f"{feed.spec.ddl_of(group)}, live_rows BIGINT, total_amount DECIMAL(38,9),"
        " total_high DECIMAL(38,0), total_low DECIMAL(38,0)",
        (group,),
    )
    database.ensure_table(counted_spec)
    database.ensure_table(totals_spec)

    def write_batch(batch_df: DataFrame, job_id: str) -> None:
        state_cols = ["counted_at", "is_live", group, amount]
        previous_df = database.read(counted_spec.name).select(
            *key_cols, F.struct(*state_cols).alias("_old")
        )
        latest_df = join_changes_to_stored(
            select_top_per_key(batch_df, key_cols, state_cols),
            previous_df,
            counted_spec,
            "left",
        )
        newer_df = latest_df.where("_old IS NULL OR counted_at > _old.counted_at")
        changes_df = database.save_for_job(table, job_id, "fresh", newer_df)
        additions_df = _compute_signed_deltas(changes_df, group, amount, sign=1)
        deltas_df = additions_df.union(
            _compute_signed_deltas(changes_df.select("_old.*"), group, amount, sign=-1)
        )
        affected_df = join_by_key(
            database.read(table),
            deltas_df.select(group).distinct(),
            totals_spec,
            "semi",
        )
        totals_df = database.save_for_job(
            table, job_id, "sums", _apply_deltas(affected_df, deltas_df, group)
        )
        group_deletes = NetChanges(
            totals_df.where("live_rows = 0").select(group), WriteMode.DELETE
        )
        group_upserts = NetChanges(totals_df.where("live_rows > 0"), WriteMode.REPLACE)
        counted_upserts = NetChanges(
            changes_df.select(*counted_spec.columns), WriteMode.REPLACE
        )
        run_concurrently(
            database.spark,
            lambda: Target(database, table).send(
                [group_deletes, group_upserts], job_id
            ),
            lambda: Target(database, counted_spec.name).send([counted_upserts], job_id),
        )

    versions_df = feed.rows.select(
        *key_cols,
        group,
        amount,
        F.col(COMMIT_COLUMN).alias("counted_at"),
        (~F.col(DELETED_COLUMN)).alias("is_live"),
    )
    return schedule.start(versions_df, write_batch)


def _compute_signed_deltas(
    df: DataFrame, group: str, amount: str, sign: int
) -> DataFrame:
    high, low = split_amount(F.zeroifnull(amount))
    return df.where("is_live").select(
        group,
        F.lit(sign).cast("bigint").alias("live_rows"),
        (high * sign).alias("total_high"),
        (low * sign).alias("total_low"),
    )


def _apply_deltas(totals_df: DataFrame, deltas_df: DataFrame, group: str) -> DataFrame:
    sum_exprs = [
        F.sum(name).alias(name) for name in ("live_rows", "total_high", "total_low")
    ]
    return (
        totals_df.drop("total_amount")
        .unionByName(deltas_df)
        .groupBy(group)
        .agg(*sum_exprs)
        .withColumn(
            "total_amount",
            combine_amount_parts(F.col("total_high"), F.col("total_low")),
        )
    )
