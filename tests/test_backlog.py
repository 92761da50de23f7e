"""Tests that replaying a backlog of mixed write modes matches applying them sequentially."""

from __future__ import annotations

import random

import pytest

from rowferry import JobError, TableSpec, WriteMode, read_log
from rowferry.jobs.backlog import apply_backlog
from tests.support import make_multiset, frame, collect_multiset

NOTES = TableSpec("notes", "k BIGINT NOT NULL, v VARCHAR(3), note STRING", ("k",))
BACKLOG_DDL = "k BIGINT, v STRING, n BIGINT, mode STRING"


def apply_in_order(rows_by_key: dict, backlog: list[tuple]) -> list[str]:
    failures = []
    for key, value, _, mode in sorted(backlog, key=lambda change: change[2]):
        is_invalid = mode != "DELETE" and (key is None or len(value or "") > 3)
        fails_precondition = mode == ("INSERT" if key in rows_by_key else "UPDATE")
        if mode not in list(WriteMode) or is_invalid or fails_precondition:
            k, v = ("NULL" if field is None else field for field in (key, value))
            body = f"[{k}]" if mode == "DELETE" else f"k={k},v={v}"
            failures.append(f"{mode.lower() if mode else 'NULL'}(notes{{{body}}})")
        elif mode == "DELETE":
            rows_by_key.pop(key, None)
        else:
            preserve_note = key in rows_by_key and mode != "REPLACE"
            rows_by_key[key] = (
                key,
                value,
                rows_by_key[key][2] if preserve_note else None,
            )
    return failures


@pytest.mark.usefixtures("either_join")
@pytest.mark.parametrize("spread", [1_000, 2**63])
def test_backlog_with_hot_key_matches_sequential_replay(spark, make_table, spread):
    rng = random.Random(spread)
    rows_by_key = {key: (key, "old", "note") for key in range(0, 200, 2)}
    sequence_numbers = {
        -spread,
        spread - 1,
        *[rng.randrange(-spread, spread) for _ in range(900)],
    }
    modes = [*[mode.value for mode in WriteMode] * 3, "insert", "MERGE", None]
    keys = [None, *range(200), *[0] * 100]
    values = [None, "", "a", "bc", "too long"]
    backlog = [
        (rng.choice(keys), rng.choice(values), n, rng.choice(modes))
        for n in sequence_numbers
    ]

    notes = make_table(NOTES, list(rows_by_key.values()))
    apply_backlog(frame(spark, BACKLOG_DDL, backlog), notes, "n", "mode")
    expected_failures = apply_in_order(rows_by_key, backlog)
    assert collect_multiset(notes.read()) == make_multiset(*rows_by_key.values())
    assert collect_multiset(read_log(spark, notes.failure_log)) == make_multiset(
        *expected_failures
    )


def test_backlog_requires_key_column(spark, make_table):
    with pytest.raises(JobError):
        apply_backlog(
            frame(spark, BACKLOG_DDL, []).drop("k"), make_table(NOTES), "n", "mode"
        )
