"""Tests for point-in-time reads and restores, checked against a Python replay of the feed."""

from __future__ import annotations

import random
from dataclasses import replace
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from rowferry import (
    CopyJob,
    JobError,
    ParquetDatabase,
    TableSpec,
    UnreadableTimestamp,
    WriteMode,
    read_log,
)
from rowferry.functions.times import HOUR, MICROSECOND, TimeGrid
from rowferry.jobs.incremental import run_incremental_sync, get_last_cutoff
from rowferry.jobs.recovery import (
    restore_tables,
    process_restore_requests,
    restore_deleted_rows,
    roll_back_writes,
)
from rowferry.jobs.sync import sync_table
from rowferry.operators.history import measure_staleness, build_validity_intervals
from tests.feeds import (
    END,
    ITEMS,
    START,
    VERSION_DDL,
    make_change_feed,
    group_versions_by_key,
    get_latest_versions_as_of,
    generate_versions,
    state_at,
)
from tests.support import make_multiset, frame, collect_multiset

VERSIONS = generate_versions(seed=1)
MIDPOINT = START + 6 * HOUR
CURRENT_STATE = state_at(VERSIONS, END + 2 * HOUR)


@pytest.fixture
def feed(spark):
    return make_change_feed(spark, VERSIONS)


def test_versioned_table_is_readable_only_within_history_window(spark, tmp_path):
    frame(spark, VERSION_DDL, VERSIONS).write.parquet(
        str(tmp_path / "versions.parquet")
    )
    database = ParquetDatabase(spark, str(tmp_path), [ITEMS])
    for as_of in (START, MIDPOINT - MICROSECOND, MIDPOINT, END):
        assert collect_multiset(database.read("items", as_of)) == make_multiset(
            *state_at(VERSIONS, as_of)
        )
    for as_of in (START - MICROSECOND, END + MICROSECOND):
        with pytest.raises(UnreadableTimestamp):
            database.read("items", as_of)


@pytest.mark.usefixtures("either_join")
def test_validity_intervals(feed):
    expected = [
        (
            version.k,
            version.commit_ts,
            next_version and next_version.commit_ts,
            version.owner,
            version.amount,
        )
        for history in group_versions_by_key(VERSIONS).values()
        for version, next_version in pairwise([*history, None])
        if not version.is_deleted
    ]
    assert collect_multiset(build_validity_intervals(feed)) == make_multiset(*expected)


def test_rollback_restores_past_state_with_minimal_changes(spark, feed, make_table):
    items = make_table(ITEMS, CURRENT_STATE)
    past_state = state_at(VERSIONS, MIDPOINT)
    changed_keys = {row[0] for row in set(past_state) ^ set(CURRENT_STATE)}

    changes_df = sync_table(feed.state_at(MIDPOINT), items, WriteMode.REPLACE)
    assert collect_multiset(changes_df.select("k")) == make_multiset(*changed_keys)
    assert collect_multiset(items.read()) == make_multiset(*past_state)
    assert sync_table(feed.state_at(MIDPOINT), items, WriteMode.REPLACE).isEmpty()
    assert read_log(spark, items.report).count() == len(changed_keys)
    assert len(list(items.database.snapshots("items").finished())) == 2


@pytest.mark.usefixtures("either_join")
def test_restore_deleted_rows_inserts_last_live_version_unless_key_exists(
    feed, make_table
):
    existing_keys = {row[0] for row in CURRENT_STATE}
    expected = []
    for key, history in group_versions_by_key(VERSIONS).items():
        delete_times = [
            v.commit_ts
            for v in history
            if v.is_deleted and MIDPOINT <= v.commit_ts < END
        ]
        prior_versions = [
            v for v in history if delete_times and v.commit_ts < delete_times[-1]
        ]
        if live_versions := [v for v in prior_versions if not v.is_deleted]:
            outcome = "ALREADY_EXISTS" if key in existing_keys else "APPLIED"
            expected.append((*live_versions[-1].row, delete_times[-1], outcome))

    items = make_table(ITEMS, CURRENT_STATE)
    assert collect_multiset(
        restore_deleted_rows(feed, items, MIDPOINT, END)
    ) == make_multiset(*expected)
    restored_rows = [row[:4] for row in expected if row[-1] == "APPLIED"]
    assert restored_rows
    assert collect_multiset(items.read()) == make_multiset(
        *CURRENT_STATE, *restored_rows
    )


@pytest.mark.usefixtures("either_join")
def test_roll_back_writes_preserves_later_writes(feed, make_table):
    rows_by_key = {row[0]: row for row in state_at(VERSIONS, END)}
    outcomes = {}
    items = make_table(ITEMS, list(rows_by_key.values()))
    for key, history in group_versions_by_key(VERSIONS).items():
        tags = [version.tag for version in history]
        if "bad" not in tags:
            continue
        first_bad_index = tags.index("bad")
        if first_bad_index == 0 or history[first_bad_index - 1].is_deleted:
            outcomes[key] = "no_image"
        elif (
            set(tags[first_bad_index:]) != {"bad"}
            or rows_by_key.get(key) != history[-1].row
        ):
            outcomes[key] = "conflict"
        else:
            outcomes[key], rows_by_key[key] = (
                "reverted",
                history[first_bad_index - 1].row,
            )

    rollback_df = roll_back_writes(feed, items, F.col("tag") == "bad")
    assert set(outcomes.values()) == {"no_image", "conflict", "reverted"}
    assert collect_multiset(rollback_df.select("k", "_outcome")) == make_multiset(
        *outcomes.items()
    )
    assert collect_multiset(items.read()) == make_multiset(*rows_by_key.values())


@pytest.mark.usefixtures("either_join")
def test_each_restore_request_reads_as_of_its_own_timestamp(spark, feed, make_table):
    rng = random.Random(3)
    requests, expected = [(-1, 0, "noon"), (-2, 0, None)], []
    expected += [(request_id, 0, None, None, "malformed") for request_id in (-1, -2)]
    for request_id in range(300):
        key = rng.choice([0, 0, None, 7, 8, 999])
        as_of = rng.choice(VERSIONS).commit_ts
        requests.append((request_id, key, as_of.isoformat()))
        version = get_latest_versions_as_of(VERSIONS, as_of).get(key)
        if not START <= as_of <= END:
            expected.append((request_id, key, None, None, "outside_window"))
        elif version is None or version.is_deleted:
            expected.append(
                (request_id, key, None, None, "deleted" if version else "not_found")
            )
        else:
            expected.append(
                (request_id, key, version.amount, version.commit_ts, "restored")
            )

    ddl = f"id INT, {ITEMS.ddl_of('k', 'amount', 'commit_ts')}"
    target = make_table(TableSpec("restored", ddl, ("id",)))
    requests_df = frame(spark, "id INT, k BIGINT, wanted STRING", requests)
    assert collect_multiset(
        process_restore_requests(feed, requests_df, "wanted", target)
    ) == make_multiset(*expected)
    assert collect_multiset(target.read()) == make_multiset(
        *[row[:4] for row in expected if row[4] == "restored"]
    )


@pytest.mark.usefixtures("either_join")
def test_staleness(spark, feed):
    first, second, *others = state_at(VERSIONS, MIDPOINT)
    replica_rows = [
        (*first[:3], None),
        (second[0], 99, *second[2:]),
        (999, None, None, START),
        *others,
    ]
    expected = []
    for row in replica_rows:
        history = group_versions_by_key(VERSIONS).get(row[0], [])
        later_commits = [
            v.commit_ts for v in history if row[3] is None or v.commit_ts > row[3]
        ]
        matches_history = any(
            version.row == row and not version.is_deleted for version in history
        )
        expected.append(
            (
                row[0],
                matches_history,
                len(later_commits),
                min(later_commits, default=None),
            )
        )
    assert collect_multiset(
        measure_staleness(frame(spark, ITEMS.schema, replica_rows), feed)
    ) == make_multiset(*expected)


def test_incremental_sync_resumes_without_skipping_or_repeating_cutoffs(
    feed, database, make_table
):
    make_table(ITEMS.renamed("copy"))
    cutoffs = TimeGrid(START, 4 * HOUR, 4)
    expected, before = [], []
    for cutoff in map(cutoffs.at, range(cutoffs.count)):
        after = state_at(VERSIONS, cutoff)
        deleted_keys = {row[0] for row in before} - {row[0] for row in after}
        expected += [(cutoff, key, "DELETE", None, None, None) for key in deleted_keys]
        expected += [
            (cutoff, r[0], "INSERT_OR_UPDATE", *r[1:]) for r in set(after) - set(before)
        ]
        before = after

    initial_df = run_incremental_sync(feed, database, "copy", replace(cutoffs, count=2))
    assert get_last_cutoff(database, "copy") == cutoffs.at(1)
    resumed_df = run_incremental_sync(feed, database, "copy", cutoffs)
    assert collect_multiset(initial_df.union(resumed_df)) == make_multiset(*expected)
    assert run_incremental_sync(feed, database, "copy", cutoffs).isEmpty()
    for cutoff in map(cutoffs.at, range(cutoffs.count)):
        assert collect_multiset(database.read("copy", cutoff)) == make_multiset(
            *state_at(VERSIONS, cutoff)
        )


def test_incremental_sync_applies_late_arriving_versions(
    spark, feed, database, make_table
):
    target = make_table(ITEMS.renamed("copy"))
    cutoffs = TimeGrid(MIDPOINT, MICROSECOND * 10, 3)
    run_incremental_sync(
        make_change_feed(spark, VERSIONS[::2]),
        database,
        "copy",
        replace(cutoffs, count=1),
    )
    assert collect_multiset(target.read()) != make_multiset(
        *state_at(VERSIONS, MIDPOINT)
    )
    run_incremental_sync(feed, database, "copy", cutoffs)
    assert collect_multiset(target.read()) == make_multiset(
        *state_at(VERSIONS, cutoffs.at(2))
    )
    assert get_last_cutoff(database, "copy") == cutoffs.at(2)
    assert database.snapshots("copy").newest().at == cutoffs.at(1)


def test_restore_preserves_unversioned_columns(spark, database, make_table):
    frame(spark, VERSION_DDL, VERSIONS).write.parquet(database.plain_path("versions"))
    items = make_table(
        ITEMS.with_columns("note STRING"), [(*row, "kept") for row in CURRENT_STATE]
    )
    job = CopyJob(
        database, "SELECT * FROM items", database, "items", "REPLACE", MIDPOINT
    )
    with pytest.raises(JobError, match="does not keep note"):
        job.run()
    with pytest.raises(UnreadableTimestamp):
        restore_tables(
            database, [items, make_table(ITEMS.renamed("too_young"))], MIDPOINT
        )
    assert len(list(database.snapshots("items").finished())) == 1

    for _ in range(2):
        restore_tables(database, [items], MIDPOINT)
    notes_by_key = {row[0]: "kept" for row in CURRENT_STATE}
    expected = [
        (*row, notes_by_key.get(row[0])) for row in state_at(VERSIONS, MIDPOINT)
    ]
    assert collect_multiset(items.read()) == make_multiset(*expected)
    assert len(list(database.snapshots("items").finished())) == 2
