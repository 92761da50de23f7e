"""Validate changes against a table's constraints and record why any are rejected.

Files do not enforce keys or constraints, so the violations that a database would report row by
row are computed here for the whole change set at once.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.model import Outcome, TableSpec, WriteMode
from rowferry.operators.binding import BAD_COLUMN, bind_columns
from rowferry.operators.changes import ChangeSet, cast_null_types
from rowferry.operators.joins import skew_aware_join, join_changes_to_stored
from rowferry.operators.merge import NetChanges, merge
from rowferry.operators.rules import (
    OUTCOME,
    ForeignKeyReferences,
    check_delete_restricted,
    check_parent_exists,
    check_unique,
    assign_outcome,
    assign_duplicate_outcome,
)
from rowferry.operators.skew import (
    NO_DUPLICATE_KEYS,
    KeyDistribution,
    measure_key_distribution,
    select_top_per_key,
)
from rowferry.scratch import materialize

_PENDING_PREDICATE = f"{OUTCOME} IS NULL"
_REJECTED_PREDICATE = f"{OUTCOME} != '{Outcome.SUPERSEDED}'"


@dataclass(frozen=True)
class Counts:
    """The number of attempted changes, with a breakdown by outcome."""

    attempted: int
    applied: int
    superseded: int
    rejected: int


class Screening:
    """Validation of one change set against a snapshot of the target table.

    Each check assigns an outcome to some changes and leaves the rest pending for the next check.
    A rejected change never reserves a key or a unique value.

    Valid changes to the same key are ordered by ``order_by`` and then by their values, nulls
    first. Insert mode keeps the first and rejects the rest. The other modes keep the last and
    mark the rest as superseded.

    Args:
        target_df: the existing rows. Only `table` needs more than the key and the unique columns.
        changes: the changes to apply.
        spec: the table definition.
        references: the parent keys and child references for foreign key checks, if any.

    Attributes:
        refused_keys: the keys that the database itself rejected, set after the write.
    """

    def __init__(
        self,
        target_df: DataFrame,
        changes: ChangeSet,
        spec: TableSpec,
        references: ForeignKeyReferences | None = None,
    ) -> None:
        self.refused_keys: DataFrame | None = None
        self._stored = target_df
        self._changes = changes
        self._mode = changes.mode
        self._spec = spec
        self._binding = bind_columns(changes, spec)
        self._columns = list(self._binding.slots)
        self._unique_columns = [name for name in spec.unique if self._stores(name)]
        self._checked = self._check_values()
        self._load = self._measure_keys()
        self._checked = self._check_foreign_keys(references or ForeignKeyReferences())
        self._is_saved = False

    def save_costly_decisions(self) -> None:
        """Materialize the outcomes for reuse by all outputs if they need ranking or JSON validation."""
        needs_ranking = self._unique_columns or (
            self._mode is WriteMode.INSERT and self._load.repeats
        )
        if needs_ranking or any(map(self._stores, self._spec.json)):
            self._decided = materialize(cast_null_types(self._decided))
            self._is_saved = True

    @property
    def can_change_table(self) -> bool:
        """False if the change set is empty or its columns do not match the table schema."""
        return not self._binding.misfit and bool(self._changes.rows.select().take(1))

    @property
    def table(self) -> DataFrame:
        """The target table with the changes applied."""
        return merge(self._stored, self._spec, self.net_changes)

    @property
    def net_changes(self) -> NetChanges:
        """The net changes to merge into the target table.

        Where possible, this deduplicates by aggregation and does not track the discarded rows.
        """
        key = self._spec.key
        if self._binding.misfit:
            return NetChanges(self._stored.select(*key).limit(0), WriteMode.DELETE)
        if self._unique_columns or self._is_saved:
            return NetChanges(
                self._decided.where(_PENDING_PREDICATE).select(*self._columns),
                self._mode,
            )

        df = self._checked.where(_PENDING_PREDICATE)
        if self._mode is WriteMode.DELETE and not self._binding.keys_are_distinct:
            df = df.select(*key).distinct()
        elif self._load.repeats:
            df = select_top_per_key(
                df, key, self._ranking, least=self._mode is WriteMode.INSERT
            )
        if self._mode is WriteMode.INSERT:
            df = join_changes_to_stored(
                df, self._stored.select(*key), self._spec, "anti"
            )
        elif self._outcome_if_absent is Outcome.INVALID_VALUE:
            # An upsert that omits required columns can only update existing rows.
            return NetChanges(df.select(*self._columns), WriteMode.UPDATE)
        return NetChanges(df.select(*self._columns), self._mode)

    @property
    def outcomes(self) -> DataFrame:
        """Every change with its original input values, its `OUTCOME` and its `BAD_COLUMN`."""
        return self._as_supplied(
            assign_outcome(self._settled, F.lit(True), Outcome.APPLIED)
        )

    @property
    def rejected(self) -> DataFrame:
        """The rejected rows of `outcomes`."""
        return self._as_supplied(self._rejected)

    @property
    def failure_lines(self) -> DataFrame:
        """The report ``line`` of every rejected change."""
        return self._rejected.select(self._changes.line(self._spec.name))

    def _stores(self, column: str) -> bool:
        return self._mode is not WriteMode.DELETE and column in self._columns

    @property
    def _ranking(self) -> list[str]:
        return [*self._changes.order_slots, *self._columns]

    @property
    def _outcome_if_absent(self) -> Outcome | None:
        if self._mode is WriteMode.UPDATE:
            return Outcome.NOT_FOUND
        if (
            self._mode is WriteMode.INSERT_OR_UPDATE
            and self._binding.omitted_required_columns
        ):
            return Outcome.INVALID_VALUE
        return None

    @property
    def _rejected(self) -> DataFrame:
        needs_ranking = self._mode is WriteMode.INSERT or self._unique_columns
        if needs_ranking or self._is_saved or self.refused_keys is not None:
            return self._settled.where(_REJECTED_PREDICATE)
        return self._looked_up.where(_REJECTED_PREDICATE)

    @property
    def _settled(self) -> DataFrame:
        """The changes after all checks, including those enforced by the database."""
        if self.refused_keys is None or self._binding.misfit:
            return self._decided
        rejected_keys_df = self.refused_keys.withColumn("_refused", F.lit(True))
        joined_df = self._look_up(self._decided, rejected_keys_df)
        return assign_outcome(
            joined_df, F.isnotnull("_refused"), Outcome.REFUSED_BY_DATABASE
        )

    @cached_property
    def _looked_up(self) -> DataFrame:
        """The changes after the key existence check that the write mode requires, if any."""
        if self._binding.misfit:
            return self._checked
        if self._mode is WriteMode.INSERT:
            is_failure = F.isnotnull("_present")
            outcome = Outcome.ALREADY_EXISTS
        elif self._outcome_if_absent:
            is_failure = F.isnull("_present")
            outcome = self._outcome_if_absent
        else:
            return self._checked
        target_keys_df = self._stored.select(
            *self._spec.key, F.lit(True).alias("_present")
        )
        return assign_outcome(
            self._look_up(self._checked, target_keys_df), is_failure, outcome
        )

    @cached_property
    def _decided(self) -> DataFrame:
        """The changes after the table's constraint checks. Those still pending are written."""
        df = self._looked_up
        if self._load.repeats:
            is_insert = self._mode is WriteMode.INSERT
            order_by = [
                F.asc(name) if is_insert else F.desc(name) for name in self._ranking
            ]
            outcome = Outcome.DUPLICATE_KEY if is_insert else Outcome.SUPERSEDED
            df = assign_duplicate_outcome(df, self._load, order_by, outcome)
        for column in self._unique_columns:
            distribution = measure_key_distribution(
                self._checked.where(F.isnotnull(column)), [column]
            )
            df = check_unique(df, column, self._stored, self._spec.key, distribution)
        return df

    def _look_up(self, df: DataFrame, keys_df: DataFrame) -> DataFrame:
        return skew_aware_join(
            df, keys_df, self._spec.key, not_null=self._spec.not_null, load=self._load
        )

    def _check_values(self) -> DataFrame:
        invalid_outcome = F.when(F.isnotnull(BAD_COLUMN), Outcome.INVALID_VALUE)
        schema_mismatch = self._binding.misfit
        return self._binding.converted().withColumn(
            OUTCOME, F.lit(schema_mismatch) if schema_mismatch else invalid_outcome
        )

    def _measure_keys(self) -> KeyDistribution:
        skip_ranking = self._binding.misfit or self._mode is WriteMode.DELETE
        if skip_ranking or self._binding.keys_are_distinct:
            return NO_DUPLICATE_KEYS
        return measure_key_distribution(self._checked, self._spec.key)

    def _check_foreign_keys(self, references: ForeignKeyReferences) -> DataFrame:
        df = self._checked
        for column in filter(self._stores, self._spec.foreign_keys):
            df = check_parent_exists(df, column, references.parent_keys[column])
        if (
            self._mode is WriteMode.DELETE
            and references.child_links
            and not self._binding.misfit
        ):
            df = check_delete_restricted(df, *self._spec.key, references.child_links)
        return df

    def _as_supplied(self, df: DataFrame) -> DataFrame:
        return df.select(*self._changes.as_supplied(), OUTCOME, BAD_COLUMN)


def needs_stored_rows(changes: ChangeSet, spec: TableSpec) -> bool:
    """Return whether the outcome of any change can depend on the table's existing rows."""
    if changes.mode is WriteMode.INSERT_OR_UPDATE:
        return bool(spec.unique or bind_columns(changes, spec).omitted_required_columns)
    if changes.mode is WriteMode.REPLACE:
        return bool(spec.unique)
    return changes.mode is not WriteMode.DELETE


def count_outcomes(outcomes_df: DataFrame) -> Counts:
    """Count changes by `OUTCOME`."""
    counts = dict(outcomes_df.groupBy(OUTCOME).count().collect())
    attempted = sum(counts.values())
    applied = counts.pop(Outcome.APPLIED, 0)
    superseded = counts.pop(Outcome.SUPERSEDED, 0)
    return Counts(attempted, applied, superseded, rejected=sum(counts.values()))
