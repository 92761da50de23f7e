"""Tests for the five write modes and table constraints, using a row-by-row reference model."""

from __future__ import annotations

import random

import pytest

from rowferry import ChangeSet, Screening, TableSpec, WriteMode, read_log, write_changes
from tests.support import make_multiset, frame, collect_multiset

PLAIN = TableSpec("plain", "k BIGINT, a STRING, b STRING", ("k",))
STORED_ROWS = [(1, "a1", "b1"), (2, "a2", "b2"), (None, "a0", "b0")]


@pytest.mark.parametrize(
    ("mode", "table", "rejected"),
    [
        ("INSERT", [*STORED_ROWS, (3, "x3", None)], [1, None]),
        ("UPDATE", [(1, None, "b1"), STORED_ROWS[1], (None, "x0", "b0")], [3]),
        (
            "INSERT_OR_UPDATE",
            [(1, None, "b1"), STORED_ROWS[1], (3, "x3", None), (None, "x0", "b0")],
            [],
        ),
        (
            "REPLACE",
            [(1, None, None), STORED_ROWS[1], (3, "x3", None), (None, "x0", None)],
            [],
        ),
        ("DELETE", [STORED_ROWS[1]], []),
    ],
)
def test_modes_handle_new_keys_existing_keys_and_omitted_columns(
    spark, mode, table, rejected
):
    changes_df = frame(
        spark, "k BIGINT, a STRING", [(1, None), (3, "x3"), (None, "x0")]
    )
    changes_df = changes_df.select("k") if mode == "DELETE" else changes_df
    screening = Screening(
        frame(spark, PLAIN.schema, STORED_ROWS), ChangeSet(changes_df, mode), PLAIN
    )
    assert screening.table.columns == PLAIN.columns
    assert collect_multiset(screening.table) == make_multiset(*table)
    assert collect_multiset(screening.rejected.select("k")) == make_multiset(*rejected)


def apply_sequentially(
    stored_rows: list[tuple], changes: list[tuple], mode: WriteMode
) -> tuple:
    table = {row[:2]: row[2:] for row in stored_rows}
    initial_keys = set(table)
    outcomes, applied_seq_by_key = {}, {}
    for seq, owner, book, memo in sorted(changes):
        key = owner, book
        if owner is None or len(memo or "") > 2:
            outcomes[seq] = "INVALID_VALUE"
        elif mode is WriteMode.INSERT and key in table:
            outcomes[seq] = "ALREADY_EXISTS" if key in initial_keys else "DUPLICATE_KEY"
        elif mode is WriteMode.UPDATE and key not in table:
            outcomes[seq] = "NOT_FOUND"
        else:
            preserve_note = mode is not WriteMode.REPLACE and key in table
            table[key] = memo, table[key][1] if preserve_note else None
            if key in applied_seq_by_key:
                outcomes[applied_seq_by_key[key]] = "SUPERSEDED"
            outcomes[seq], applied_seq_by_key[key] = "APPLIED", seq
    return [key + values for key, values in table.items()], list(outcomes.items())


@pytest.mark.usefixtures("either_join")
@pytest.mark.parametrize(
    "mode", [mode for mode in WriteMode if mode is not WriteMode.DELETE]
)
def test_skewed_changes_match_reference_model(spark, mode):
    ddl = "owner BIGINT NOT NULL, book STRING, memo VARCHAR(2), note STRING"
    spec = TableSpec("entries", ddl, ("owner", "book"))
    rng = random.Random(mode)
    books = [None, "", "main", "Main", "main ", "NULL"]
    memos = [None, "", "é", "😀😀", "long"]
    keys = [(owner, book) for owner in range(12) for book in books]
    stored_rows = [(*key, "s", "note") for key in rng.sample(keys, 36)]
    new_key = next(key for key in keys if key not in {row[:2] for row in stored_rows})
    skewed_keys = [*keys, *[stored_rows[0][:2], new_key] * 60, *[(None, "main")] * 20]
    changes = [(seq, *rng.choice(skewed_keys), rng.choice(memos)) for seq in range(500)]
    rng.shuffle(changes)

    changes_df = frame(spark, "n INT, OWNER BIGINT, Book STRING, memo STRING", changes)
    screening = Screening(
        frame(spark, spec.schema, stored_rows),
        ChangeSet(changes_df, mode, ("n",)),
        spec,
    )
    expected_rows, expected_outcomes = apply_sequentially(stored_rows, changes, mode)
    expected_rejected = [
        outcome
        for outcome in expected_outcomes
        if outcome[1] not in ("APPLIED", "SUPERSEDED")
    ]
    assert collect_multiset(screening.table) == make_multiset(*expected_rows)
    assert collect_multiset(
        screening.outcomes.select("n", "_outcome")
    ) == make_multiset(*expected_outcomes)
    assert collect_multiset(
        screening.rejected.select("n", "_outcome")
    ) == make_multiset(*expected_rejected)


@pytest.mark.parametrize(
    ("mode", "winner", "lost"),
    [("INSERT", None, "DUPLICATE_KEY"), ("REPLACE", "😀", "SUPERSEDED")],
)
def test_deduplicates_unordered_changes_using_value_as_tiebreaker(
    spark, mode, winner, lost
):
    values = ["z", "￿", "😀", None] * 50
    changes = ChangeSet(
        frame(spark, "k BIGINT, a STRING", [(7, value) for value in values]), mode
    )
    screening = Screening(frame(spark, PLAIN.schema, []), changes, PLAIN)
    values.remove(winner)
    assert collect_multiset(screening.table) == make_multiset((7, winner, None))
    expected_outcomes = make_multiset(
        (winner, "APPLIED"), *[(value, lost) for value in values]
    )
    assert (
        collect_multiset(screening.outcomes.select("a", "_outcome"))
        == expected_outcomes
    )


@pytest.mark.usefixtures("either_join")
def test_normalizes_nan_and_signed_zero_keys(spark):
    spec = TableSpec("floats", "k DOUBLE, a STRING", ("k",))
    stored_df = frame(
        spark, spec.schema, [(float("nan"), "old"), (0.0, "old"), (1.0, "old")]
    )
    changes_df = frame(
        spark, spec.schema, [(float("nan"), "new"), (-0.0, "new"), (0.0, "new")] * 3
    )
    screening = Screening(stored_df, ChangeSet(changes_df, "UPDATE"), spec)
    assert collect_multiset(screening.table) == make_multiset(
        (float("nan"), "new"), (0.0, "new"), (1.0, "old")
    )
    expected_outcomes = make_multiset(*["APPLIED"] * 2, *["SUPERSEDED"] * 7)
    assert collect_multiset(screening.outcomes.select("_outcome")) == expected_outcomes


@pytest.mark.parametrize(
    ("mode", "columns", "outcome"),
    [
        ("DELETE", ["1"], "KEY_MISMATCH"),
        ("DELETE", ["1", "2", "3"], "KEY_MISMATCH"),
        ("UPDATE", ["1 AS a", "'x' AS v"], "KEY_MISMATCH"),
        ("UPDATE", ["1 AS a", "'x' AS w"], "UNKNOWN_COLUMN"),
        ("DELETE", ["1", "'not a number'"], "INVALID_VALUE"),
    ],
)
def test_malformed_key_leaves_table_unchanged(spark, mode, columns, outcome):
    spec = TableSpec("pairs", "a BIGINT, b BIGINT, v STRING", ("a", "b"))
    stored_rows = [(1, 2, "kept"), (1, None, "kept")]
    changes = ChangeSet(spark.range(1).selectExpr(*columns), mode)
    screening = Screening(frame(spark, spec.schema, stored_rows), changes, spec)
    assert collect_multiset(screening.table) == make_multiset(*stored_rows)
    assert collect_multiset(screening.rejected.select("_outcome")) == make_multiset(
        outcome
    )


@pytest.mark.parametrize(
    ("mode", "value", "rejected"),
    [
        ("INSERT_OR_UPDATE", "new", [2]),
        ("REPLACE", "old", [1, 2]),
        ("INSERT", "old", [1, 2]),
    ],
)
def test_new_row_requires_all_not_null_columns(spark, mode, value, rejected):
    spec = TableSpec("strict", "k BIGINT, a STRING, b STRING NOT NULL", ("k",))
    changes = ChangeSet(
        frame(spark, "k BIGINT, a STRING", [(1, "new"), (2, "new")]), mode
    )
    screening = Screening(frame(spark, spec.schema, [(1, "old", "b")]), changes, spec)
    assert collect_multiset(screening.table) == make_multiset((1, value, "b"))
    expected = make_multiset(*[(key, "INVALID_VALUE") for key in rejected])
    assert collect_multiset(screening.rejected.select("k", "_outcome")) == expected


def test_deduplicates_keys_that_collide_after_cast(spark):
    spec = TableSpec("prices", "k DECIMAL(5,1)", ("k",))
    changes_df = spark.sql("VALUES (1.01), (1.04) AS t(k)")
    changes = ChangeSet(changes_df, "INSERT", unique_by=("k",))
    screening = Screening(frame(spark, spec.schema, []), changes, spec)
    assert screening.table.count() == 1
    assert collect_multiset(screening.rejected.select("_outcome")) == make_multiset(
        "DUPLICATE_KEY"
    )


@pytest.mark.usefixtures("either_join")
def test_unique_constraint_prefers_existing_row_then_lowest_key(spark, make_table):
    spec = TableSpec(
        "people", "id BIGINT NOT NULL, nick STRING", ("id",), unique=("nick",)
    )
    people = make_table(spec, [(5, "taken"), (6, "own")])
    upsert_rows = [
        (1, "taken"),
        (6, "own"),
        (None, "free"),
        (3, "free"),
        (2, "free"),
        (4, "Free"),
    ]
    changes_df = frame(spark, spec.schema, [*upsert_rows, (7, None), (8, None)])
    run = write_changes(people, ChangeSet(changes_df, "INSERT_OR_UPDATE"))
    expected = make_multiset(
        (5, "taken"), (6, "own"), (2, "free"), (4, "Free"), (7, None), (8, None)
    )
    assert collect_multiset(people.read()) == expected
    assert collect_multiset(run.rejected.select("id", "_outcome")) == make_multiset(
        (1, "DUPLICATE_VALUE"), (3, "DUPLICATE_VALUE"), (None, "INVALID_VALUE")
    )


@pytest.mark.usefixtures("either_join")
def test_foreign_key_violation_does_not_block_valid_rows_with_same_key(
    spark, make_table
):
    make_table(TableSpec("parents", "id INT NOT NULL", ("id",)), [(1,)])
    children = make_table(
        TableSpec(
            "kids",
            "id BIGINT, parent BIGINT",
            ("id",),
            foreign_keys={"parent": "parents"},
        )
    )
    valid_rows = [(0, None), *[(child_id, 1) for child_id in range(1, 40)]]
    changes_df = frame(spark, children.spec.schema, [*valid_rows, (1, 0), (50, 2**40)])
    write_changes(children, ChangeSet(changes_df, "INSERT"))
    assert collect_multiset(children.read()) == make_multiset(*valid_rows)
    assert collect_multiset(read_log(spark, children.failure_log)) == make_multiset(
        "insert(kids{id=1,parent=0})", f"insert(kids{{id=50,parent={2**40}}})"
    )


@pytest.mark.usefixtures("either_join")
def test_rejects_delete_of_referenced_parent_row(spark, make_table):
    parents = make_table(TableSpec("parents", "id INT", ("id",)), [(1,), (2,), (None,)])
    make_table(
        TableSpec(
            "kids",
            "id BIGINT, parent BIGINT",
            ("id",),
            foreign_keys={"parent": "parents"},
        ),
        [(1, 1), (2, 1), (3, None)],
    )
    keys_df = frame(spark, "id INT", [(1,), (1,), (2,), (3,), (None,)])
    run = write_changes(parents, ChangeSet(keys_df, "DELETE"))
    assert collect_multiset(parents.read()) == make_multiset(1)
    assert collect_multiset(run.rejected.select("id", "_outcome")) == make_multiset(
        *[(1, "CHILD_EXISTS")] * 2
    )


def test_casts_untyped_nulls_to_any_column_type(spark, make_table):
    spec = TableSpec(
        "typed", "k BIGINT, n BIGINT, tags ARRAY<BIGINT>, more ARRAY<DATE>", ("k",)
    )
    table = make_table(spec, [(0, 1, [1], [])])
    nulls_df = spark.range(1).selectExpr(
        "id AS k", "NULL AS n", "NULL AS tags", "array(NULL) AS more"
    )
    write_changes(table, ChangeSet(nulls_df, "UPDATE"))
    assert collect_multiset(table.read()) == make_multiset((0, None, None, [None]))
