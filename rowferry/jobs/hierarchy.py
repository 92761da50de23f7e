"""Jobs for self-referencing tables, such as accounts with parents or successors."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.errors import JobError
from rowferry.jobs.write import Target, write_changes
from rowferry.model import Outcome, WriteMode
from rowferry.operators.changes import ChangeSet
from rowferry.operators.joins import join_by_key, skew_aware_join
from rowferry.operators.links import CYCLE, MISSING, resolve_link_chains
from rowferry.operators.merge import NetChanges
from rowferry.operators.rules import OUTCOME, ForeignKeyReferences
from rowferry.operators.screening import Screening
from rowferry.scratch import materialize
from rowferry.sources.files import generate_label

_ROOT = "top"
_MATCH = "match"


def select_with_descendants(
    df: DataFrame, id_column: str, parent_column: str, condition: Column
) -> DataFrame:
    """Return the id and ``depth`` of the rows matching a condition and all their descendants."""
    terminal_state = F.when(condition, _MATCH).when(F.isnull(parent_column), _ROOT)
    chains = resolve_link_chains(df, id_column, parent_column, terminal_state)
    subtree_df = chains.where(F.col("ending") == _MATCH)
    return subtree_df.select(id_column, F.col("distance").alias("depth"))


def copy_in_topological_order(
    df: DataFrame, target: Target, parent_column: str
) -> DataFrame:
    """Insert the rows whose ancestors all exist or can be inserted. Input keys must be unique.

    Returns each row's key and ``outcome``. An ``APPLIED`` row also has a ``wave``, its topological
    level: 0 if it has no parent or the parent already exists, otherwise its parent's level plus
    one. ``PARENT_MISSING`` means an ancestor is unknown or was rejected, and ``CYCLE`` means the
    parent chain never reaches a root. All levels are inserted in a single write, unless the
    database enforces constraints itself, in which case they are inserted one at a time.
    """
    version = target.database.version(target.table)
    spec, job_id = target.spec, generate_label()
    existing_df = target.database.read_before(target.table, job_id)
    (key,) = spec.key
    other_fks = {
        name: ref for name, ref in spec.foreign_keys.items() if name != parent_column
    }
    screening = Screening(
        existing_df,
        ChangeSet(df, WriteMode.INSERT, unique_by=spec.key),
        replace(spec, foreign_keys=other_fks),
        ForeignKeyReferences(target.database.parent_keys(spec.name, job_id)),
    )
    valid_df = screening.net_changes.rows
    existing_parents = existing_df.select(
        F.col(key).alias(parent_column), F.lit(True).alias("_stored")
    )
    edges = skew_aware_join(
        valid_df.select(key, parent_column), existing_parents, [parent_column]
    )
    is_root = F.isnull(parent_column) | F.isnotnull("_stored")
    chains = resolve_link_chains(edges, key, parent_column, F.when(is_root, _ROOT))

    outcome_map = {
        _ROOT: Outcome.APPLIED,
        MISSING: Outcome.PARENT_MISSING,
        CYCLE: "CYCLE",
    }
    outcomes_df = chains.replace(outcome_map, subset=["ending"]).select(
        key, "ending", "distance"
    )
    is_applied = F.col("ending") == Outcome.APPLIED
    levels_df = valid_df.join(
        outcomes_df.where(is_applied).select(key, F.col("distance").alias("_wave")), key
    )
    if target.database.enforces_rules:
        failed_df = _insert_by_level(
            materialize(levels_df), target, parent_column, job_id
        )
        outcomes_df = outcomes_df.join(failed_df, key, "left").select(
            key,
            F.coalesce(OUTCOME, "ending").alias("ending"),
            F.when(F.isnull(OUTCOME), F.col("distance")).alias("distance"),
        )
    else:
        inserts = NetChanges(levels_df.drop("_wave"), WriteMode.INSERT)
        target.database.apply(target.table, [inserts], job_id, version=version)

    unapplied_df = join_by_key(
        valid_df, outcomes_df.where(is_applied).select(key), spec, "anti"
    )
    failure_lines = ChangeSet(unapplied_df, WriteMode.INSERT).report(spec.name)
    target.log_failures(screening.failure_lines.union(failure_lines), job_id)
    rejected_df = screening.rejected.select(key, OUTCOME, F.lit(None))
    return outcomes_df.union(rejected_df).toDF(key, "outcome", "wave")


def _insert_by_level(
    levels_df: DataFrame, target: Target, parent_column: str, job_id: str
) -> DataFrame:
    """Insert level by level; return the key and outcome of rejected rows and their descendants."""
    (key,) = target.spec.key
    failed_dfs = [levels_df.select(key, F.lit("").alias(OUTCOME)).limit(0)]
    for level in range(levels_df.agg(F.count_distinct("_wave")).first()[0]):
        batch_df = levels_df.where(F.col("_wave") == level).drop("_wave")
        failed_parents = failed_dfs[-1].select(F.col(key).alias(parent_column))
        inserts = NetChanges(
            skew_aware_join(batch_df, failed_parents, [parent_column], "anti"),
            WriteMode.INSERT,
        )
        rejected_df = target.database.apply(
            target.table, [inserts], f"{job_id}.{level}"
        )
        orphans_df = skew_aware_join(
            batch_df, failed_parents, [parent_column], "semi"
        ).select(key)
        rejected_df = rejected_df.withColumn(
            OUTCOME, F.lit(Outcome.REFUSED_BY_DATABASE)
        )
        orphans_df = orphans_df.withColumn(OUTCOME, F.lit(Outcome.PARENT_MISSING))
        failed_dfs.append(materialize(rejected_df.union(orphans_df)))
    return reduce(DataFrame.union, failed_dfs)


def remap_merged_accounts(
    target: Target, accounts: DataFrame, id_column: str, merged_column: str
) -> DataFrame:
    """Remap references to merged accounts to the surviving account of each merge chain.

    ``id_column`` is the account id in both tables. Returns every row's key, ``old_id``, ``new_id``
    and ``outcome``: ``repointed``, ``kept``, or ``unresolved`` if the chain is broken or contains
    a cycle.
    """
    key = target.spec.key
    if id_column in key:
        raise JobError(f"An update cannot change {id_column}, which is part of the key")
    terminal_state = F.when(F.isnull(merged_column), _ROOT)
    chains = resolve_link_chains(accounts, id_column, merged_column, terminal_state)
    merges = chains.where("NOT distance <=> 0").select(id_column, "end_id", "ending")
    outcome = F.when(F.isnull("ending"), "kept").when(F.isnull("end_id"), "unresolved")
    result_df = materialize(
        skew_aware_join(
            target.read().select(*key, id_column), merges, [id_column]
        ).select(
            *key,
            F.col(id_column).alias("old_id"),
            F.coalesce("end_id", id_column).alias("new_id"),
            outcome.otherwise("repointed").alias("outcome"),
        )
    )
    updates_df = result_df.where("outcome = 'repointed'").select(
        *key, F.col("new_id").alias(id_column)
    )
    write_changes(target, ChangeSet(updates_df, WriteMode.UPDATE, unique_by=key))
    return result_df
