"""Tests for table comparison and synchronization."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rowferry import JobError, ParquetDatabase, TableSpec, read_log
from rowferry.jobs.sync import merge_three_way, sync_table, archive_rows, retry_failures
from rowferry.operators.compare import (
    compute_column_drift,
    compare_checksums,
    diff_rows,
    compute_group_checksums,
    estimate_diff_rates,
)
from rowferry.operators.run_logs import reconcile_logs
from tests.support import make_multiset, frame, collect_multiset

PAIRS = TableSpec("pairs", "k BIGINT, a STRING, b STRING", ("k",))


def test_diff_compares_values_exactly(spark):
    source_rows = [
        (None, "x", "y"),
        (1, None, "é"),
        (2, "a ", None),
        (3, None, None),
        (5, "x", "y"),
    ]
    dest_rows = [
        (None, "x", "Y"),
        (1, "", "é"),
        (2, "a", None),
        (4, None, None),
        (5, "x", "y"),
    ]
    dfs = frame(spark, PAIRS.schema, source_rows), frame(spark, PAIRS.schema, dest_rows)
    assert collect_multiset(diff_rows(*dfs, PAIRS)) == make_multiset(
        (None, "changed", "b"),
        (1, "changed", "a,b"),
        (2, "changed", "a"),
        (3, "missing", None),
        (4, "extra", None),
    )
    assert collect_multiset(compute_column_drift(*dfs, PAIRS)) == make_multiset(
        ("a", 4, 2, 1, 0, 1), ("b", 4, 2, 0, 0, 2)
    )
    assert collect_multiset(
        estimate_diff_rates(*dfs, PAIRS, chance=1.0, seed=1)
    ) == make_multiset(
        ("missing", 1, 1 / 6),
        ("extra", 1, 1 / 6),
        ("changed", 3, 0.5),
        ("same", 1, 1 / 6),
    )


def test_checksums_detect_swapped_values_and_ignore_row_order(spark):
    groups = {
        "reordered": ([(1, "a", "b"), (2, "c", "d")], [(2, "c", "d"), (1, "a", "b")]),
        "between rows": (
            [(1, "a", "b"), (2, "c", "d")],
            [(1, "c", "b"), (2, "a", "d")],
        ),
        "between columns": ([(1, "a", None)], [(1, None, "a")]),
        "at a boundary": ([(1, "ab", "")], [(1, "a", "b")]),
        "null for empty": ([(1, None, None)], [(1, "", None)]),
        "repeated": ([(1, "a", "b")], [(1, "a", "b")] * 3),
        None: ([(1, "a", "b")], []),
    }
    ddl = f"name STRING, {PAIRS.ddl}"
    dfs = [
        frame(
            spark,
            ddl,
            [(name, *row) for name, rows in groups.items() for row in rows[side]],
        )
        for side in (0, 1)
    ]
    comparison_df = compare_checksums(
        *[compute_group_checksums(df, ["name"]) for df in dfs], ["name"]
    )
    assert collect_multiset(
        comparison_df.select("name", "source_count", "dest_count", "in_sync")
    ) == make_multiset(
        *[
            (name, len(a), len(b), name == "reordered")
            for name, (a, b) in groups.items()
        ]
    )


def test_sync_preserves_destination_only_columns(spark, make_table):
    target = make_table(
        PAIRS, [(1, "same", "note"), (2, "old", "note"), (3, "extra", "note")]
    )
    source_df = frame(spark, "k BIGINT, a STRING", [(1, "same"), (2, None), (4, "new")])
    actions_df = sync_table(source_df, target).select("k", "_action")
    assert collect_multiset(actions_df) == make_multiset(
        (2, "updated"), (3, "deleted"), (4, "inserted")
    )
    assert collect_multiset(target.read()) == make_multiset(
        (1, "same", "note"), (2, None, "note"), (4, "new", None)
    )
    assert collect_multiset(read_log(spark, target.report)) == make_multiset(
        "insert_or_update(pairs{k=2,a=NULL})",
        "insert_or_update(pairs{k=4,a=new})",
        "delete(pairs{[3]})",
    )


def test_three_way_merge_resolves_changes_per_column(spark, make_table):
    base_rows = [(1, "a", "b"), (2, "a", "b"), (3, None, "b")]
    source_rows = [
        (1, None, "b"),
        (2, "ours", "both"),
        (3, "ours", "b"),
        (4, "ours", "b"),
    ]
    source_rows += [(5, "a", "b")]
    dest_rows = [
        (1, "a", "theirs"),
        (2, "theirs", "both"),
        (3, None, None),
        (4, None, "b"),
    ]
    target = make_table(PAIRS, [*dest_rows, (6, "a", "b")])
    merged_df = merge_three_way(
        frame(spark, PAIRS.ddl, base_rows), frame(spark, PAIRS.ddl, source_rows), target
    )
    expected = [
        (1, None, "theirs"),
        (2, "theirs", "both"),
        (3, "ours", None),
        (4, None, "b"),
    ]
    assert collect_multiset(merged_df.select("k", "_conflicts")) == make_multiset(
        (1, ""), (2, "a"), (3, ""), (4, "a")
    )
    assert collect_multiset(merged_df.drop("_conflicts")) == make_multiset(*expected)
    assert collect_multiset(target.read()) == make_multiset(*expected, (6, "a", "b"))


def test_archive_interrupted_between_writes_resumes_without_data_loss(
    spark, make_table, monkeypatch
):
    old_rows = [
        (1, "old", "new key"),
        (2, "old", "same"),
        (3, "old", "differs"),
        (None, "old", None),
    ]
    source = make_table(PAIRS, [*old_rows, (4, "young", None)])
    archive = make_table(PAIRS.renamed("archive"), [old_rows[1], (3, "old", "other")])
    original_apply = ParquetDatabase.apply

    def fail_on_source_write(database, table, *args, **kwargs):
        if table == source.table:
            raise InterruptedError
        original_apply(database, table, *args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ParquetDatabase, "apply", fail_on_source_write)
        archive_rows(source, archive, F.col("a") == "old", "move")
    assert source.read().count() == 5

    archive_rows(source, archive, F.col("a") == "old", "move")
    assert collect_multiset(source.read()) == make_multiset(
        old_rows[2], (4, "young", None)
    )
    assert collect_multiset(archive.read()) == make_multiset(
        old_rows[0], old_rows[1], old_rows[3], (3, "old", "other")
    )
    assert read_log(spark, archive.failure_log).count() == 2


def test_rejects_archive_table_with_missing_column(make_table):
    source = make_table(PAIRS, [(1, "a", "only here")])
    archive = make_table(TableSpec("archive", "k BIGINT, a STRING", ("k",)), [(1, "a")])
    with pytest.raises(JobError, match="no column b"):
        archive_rows(source, archive, F.lit(True), "move")


def test_retry_syncs_current_state_and_quarantines_unparseable_lines(
    spark, make_table, tmp_path
):
    target = make_table(
        PAIRS, [(1, "stale", "note"), (2, "gone", None), (9, "untouched", None)]
    )
    source_df = frame(
        spark, "k BIGINT, a STRING", [(1, "fresh"), (3, "new"), (9, "not named")]
    )
    # Synthetic failure log lines, two of which are deliberately truncated.
    lines = [
        "update(pairs{k=1,a=x})",
        "insert(pairs{k=1,a=tor",
        "delete(pairs{[2]})",
        "n})",
    ]
    lines += ["replace(pairs{k=3,a=x})", "delete(pairs{[4]})"]
    failures_df = frame(spark, "line STRING", zip(lines))
    quarantine_dir = str(tmp_path / "quarantine")
    assert collect_multiset(
        retry_failures(failures_df, source_df, target, quarantine_dir)
    ) == make_multiset(
        (1, 2, "updated"), (2, 1, "deleted"), (3, 1, "inserted"), (4, 1, "none")
    )
    assert collect_multiset(target.read()) == make_multiset(
        (1, "fresh", "note"), (3, "new", None), (9, "untouched", None)
    )
    assert collect_multiset(read_log(spark, quarantine_dir)) == make_multiset("n})")


def test_reconcile_matches_each_failure_to_one_report_line_in_same_run(spark):
    line_1 = "delete(t{[1]})"
    line_2 = "delete(t{[2]})"
    ddl = "run_id INT, line STRING"
    reports_df = frame(
        spark,
        ddl,
        [(1, line_1), (1, line_1), (1, line_1), (1, line_1[:-1]), (2, line_2)],
    )
    failures_df = frame(
        spark, ddl, [(1, line_1), (1, line_2), (1, line_1[:-1]), (3, line_1)]
    )
    assert collect_multiset(reconcile_logs(reports_df, failures_df)) == make_multiset(
        (1, 3, 2, 2, 1, 2), (2, 1, 0, 1, 0, 0), (3, 0, 1, 0, 1, 0)
    )
