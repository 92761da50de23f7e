"""Historical queries over a change feed: validity intervals, as-of joins and data recovery."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowferry.functions.times import TimeGrid
from rowferry.operators.feed import COMMIT_COLUMN, DELETED_COLUMN, ChangeFeed
from rowferry.operators.joins import join_by_key, skew_aware_join, prefilter_by_keys
from rowferry.operators.sequences import add_running_max
from rowferry.operators.skew import select_top_per_key


def build_validity_intervals(feed: ChangeFeed) -> DataFrame:
    """Return non-deleted versions with ``valid_from`` (inclusive) and ``valid_to`` (exclusive).

    ``valid_to`` is null for a current version.
    """
    negated_micros = -F.unix_micros(COMMIT_COLUMN)
    versions = add_running_max(
        feed.select(*feed.values), feed.spec, negated_micros, negated_micros, "_next"
    )
    return versions.where(~F.col(DELETED_COLUMN)).select(
        *feed.key,
        F.col(COMMIT_COLUMN).alias("valid_from"),
        F.timestamp_micros(-F.col("_next")).alias("valid_to"),
        *feed.values,
    )


def join_versions_as_of(
    feed: ChangeFeed, requests: DataFrame, time_column: str
) -> DataFrame:
    """Join each request to the ``_version`` of its key that was current as of ``time_column``.

    ``_version`` is a struct of `COMMIT_COLUMN`, `DELETED_COLUMN` and the feed's values. It is null
    if the key had no version yet, or the timestamp is null. Requests and versions are unioned into
    one sequence, so the cost grows with their sum even when one key has many of both.
    """
    valid_requests = requests.where(F.isnotnull(time_column))
    versions = prefilter_by_keys(feed.select(*feed.values), valid_requests, feed.key)
    lookups = valid_requests.select(*feed.key, F.col(time_column).alias(COMMIT_COLUMN))

    # Sort a lookup after a version with the same timestamp, so that the match is inclusive.
    is_lookup = F.isnull(DELETED_COLUMN)
    merged = add_running_max(
        versions.unionByName(lookups, allowMissingColumns=True),
        feed.spec,
        position=2 * F.unix_micros(COMMIT_COLUMN) + is_lookup.cast("int"),
        value=F.when(~is_lookup, F.struct(COMMIT_COLUMN, DELETED_COLUMN, *feed.values)),
        name="_version",
    )
    lookup_ts = F.col(COMMIT_COLUMN).alias(time_column)
    lookup_results = merged.where(is_lookup).select(*feed.key, lookup_ts, "_version")
    return skew_aware_join(requests, lookup_results, [*feed.key, time_column])


def find_deleted_rows(
    feed: ChangeFeed, start: str | datetime, end: str | datetime
) -> DataFrame:
    """Return the before-image and ``_deleted_at`` time of each key's last delete in a period."""
    deletes = feed.during(start, end).rows.where(DELETED_COLUMN)
    last_deletes = deletes.groupBy(*feed.key).agg(
        F.max(COMMIT_COLUMN).alias("_deleted_at")
    )
    live_versions = feed.rows.where(~F.col(DELETED_COLUMN)).select(
        COMMIT_COLUMN, *feed.columns
    )
    deleted_key_versions = skew_aware_join(
        live_versions, last_deletes, feed.key, "inner", feed.spec.not_null
    )
    prior_versions = deleted_key_versions.where(
        F.col(COMMIT_COLUMN) < F.col("_deleted_at")
    )
    before_images = select_top_per_key(
        prior_versions, feed.key, [COMMIT_COLUMN, *feed.columns, "_deleted_at"]
    )
    return before_images.select(*feed.columns, "_deleted_at")


def plan_rollback(feed: ChangeFeed, is_faulty: Column, stored: DataFrame) -> DataFrame:
    """Return the row ``_before`` each key's first faulty version, and a rollback ``_outcome``.

    The outcome is ``no_image`` if there is no before-image, ``conflict`` if another writer has
    since modified the key, in the feed or in the stored table, and otherwise ``reverted``.
    """
    versions = feed.rows.select(
        COMMIT_COLUMN,
        DELETED_COLUMN,
        *feed.columns,
        is_faulty.eqNullSafe(True).alias("_faulty"),
    )
    first_faults = (
        versions.where("_faulty")
        .groupBy(*feed.key)
        .agg(F.min(COMMIT_COLUMN).alias("_first"))
    )
    commit_ts = F.col(COMMIT_COLUMN)
    first_fault_ts = F.col("_first")
    row = F.when(~F.col(DELETED_COLUMN), F.struct(*feed.columns)).alias("row")
    key_summaries = (
        skew_aware_join(versions, first_faults, feed.key, "inner", feed.spec.not_null)
        .groupBy(*feed.key)
        .agg(
            F.max(F.when(commit_ts < first_fault_ts, F.struct(commit_ts, row)))[
                "row"
            ].alias("_before"),
            F.bool_or((commit_ts > first_fault_ts) & ~F.col("_faulty")).alias(
                "_overwritten"
            ),
            F.max(commit_ts).alias("_last"),
        )
    )
    stored_commits = stored.select(
        *feed.key, feed.commit_of(stored).alias("_stored_commit")
    )
    has_conflict = F.col("_overwritten") | ~F.col("_last").eqNullSafe(
        F.col("_stored_commit")
    )
    outcome = F.when(F.isnull("_before"), "no_image").when(has_conflict, "conflict")
    return join_by_key(key_summaries, stored_commits, feed.spec, "left").select(
        *feed.key, "_before", outcome.otherwise("reverted").alias("_outcome")
    )


def net_changes_by_tick(
    feed: ChangeFeed, ticks: TimeGrid, stored: DataFrame
) -> DataFrame:
    """Compute the net changes that advance a replica tick by tick, starting from ``stored``.

    The result has at most one version per key and ``_tick``. A delete is only emitted if the
    replica has the key by then. The full snapshot at the first tick is compared with the stored
    commit timestamps, so it also picks up late-arriving versions that earlier runs missed.
    """
    latest_per_tick = feed.until(ticks.at(ticks.count - 1)).newest(
        _tick=ticks.first_to_see(F.col(COMMIT_COLUMN))
    )
    initial_columns = {"_tick": F.lit(-1), DELETED_COLUMN: F.lit(False)}
    if feed.spec.history.commit_column in stored.columns:
        initial_columns[COMMIT_COLUMN] = feed.commit_of(stored)
    # Each window partition has at most one row per tick, however many versions the key has.
    tick_window = Window.partitionBy(*feed.key).orderBy("_tick")
    is_noop_delete = F.col(DELETED_COLUMN) & F.lag(DELETED_COLUMN, default=True).over(
        tick_window
    )
    is_already_stored = ~F.col(DELETED_COLUMN) & F.lag(COMMIT_COLUMN).over(
        tick_window
    ).eqNullSafe(F.col(COMMIT_COLUMN))
    return (
        latest_per_tick.unionByName(
            stored.withColumns(initial_columns).select(*feed.key, *initial_columns),
            allowMissingColumns=True,
        )
        .withColumn("_no_effect", is_noop_delete | is_already_stored)
        .where("_tick >= 0 AND NOT _no_effect")
        .select("_tick", DELETED_COLUMN, *feed.columns)
    )


def measure_staleness(replica: DataFrame, feed: ChangeFeed) -> DataFrame:
    """Report whether each replica row matches a version in the feed, and how far it lags behind."""
    values = F.struct(*feed.values)
    commit_ts = F.col(COMMIT_COLUMN)
    replica_rows = replica.select(
        *feed.key, feed.commit_of(replica).alias("_copied"), values.alias("_copy")
    )
    matches_replica = (
        (commit_ts == F.col("_copied"))
        & ~F.col(DELETED_COLUMN)
        & (values == F.col("_copy"))
    )
    newer_commit_ts = F.when(
        F.isnull("_copied") | (commit_ts > F.col("_copied")), commit_ts
    )
    staleness = (
        skew_aware_join(
            feed.select(*feed.values),
            replica_rows,
            feed.key,
            "inner",
            feed.spec.not_null,
        )
        .groupBy(*feed.key)
        .agg(
            F.bool_or(matches_replica).alias("matches_version"),
            F.count_distinct(newer_commit_ts).alias("versions_behind"),
            F.min(newer_commit_ts).alias("stale_since"),
        )
    )
    result = join_by_key(replica.select(*feed.key), staleness, feed.spec, "left")
    return result.fillna({"matches_version": False, "versions_behind": 0})
