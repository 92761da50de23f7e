"""Tests that concurrent jobs and reruns never silently duplicate or skip writes."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from rowferry import CopyJob, JobError, ParquetDatabase, TableSpec, read_log
from rowferry.errors import ConcurrentWriteError
from rowferry.jobs.sync import archive_rows
from rowferry.plans import purges, reconciliation, tables
from rowferry.plans.workspace import Workspace
from tests.support import make_multiset, frame, collect_multiset, parse_utc

PAIRS = TableSpec("pairs", "k BIGINT NOT NULL, v STRING", ("k",))


@pytest.fixture
def given(spark, tmp_path: Path):
    """Return a helper that writes source tables from row dicts and returns the data and work paths."""

    def write_tables(**rows_by_table: list[dict]) -> tuple[str, str]:
        for spec in (
            spec for spec in tables.KEYED_TABLES if spec.name in rows_by_table
        ):
            rows = [
                tuple(map(row.get, spec.columns)) for row in rows_by_table[spec.name]
            ]
            frame(spark, spec.schema, rows).write.parquet(
                f"{tmp_path}/data/{spec.name}.parquet"
            )
        return f"{tmp_path}/data", f"{tmp_path}/work"

    return write_tables


def test_concurrent_inserts_do_not_duplicate_keys(database, make_table):
    pairs = make_table(PAIRS)
    job = CopyJob(database, "SELECT 1 AS k, 'slow' AS v", database, "pairs", "INSERT")
    slow_run = job.start()
    replace(job, sql="SELECT 1 AS k, 'quick' AS v").run()
    with pytest.raises(ConcurrentWriteError):
        slow_run.finish()
    assert collect_multiset(pairs.read()) == make_multiset((1, "quick"))


def test_rejects_job_id_reuse_with_different_source_or_condition(
    spark, database, make_table, tmp_path
):
    pairs = make_table(PAIRS)
    archive = make_table(PAIRS.renamed("archive"))
    job = CopyJob(database, "SELECT 1 AS k", database, "pairs", "INSERT", job_id="load")
    job.run()
    with pytest.raises(JobError, match="different job"):
        replace(job, source=ParquetDatabase(spark, str(tmp_path / "other"))).run()
    archive_rows(pairs, archive, F.col("k") > 5, "move")
    with pytest.raises(JobError, match="different job"):
        archive_rows(pairs, archive, F.col("k") > 0, "move")


def test_repeated_dry_run_is_reported_once_and_separately_from_real_run(
    spark, database, make_table
):
    report = make_table(PAIRS).report
    job = CopyJob(
        database,
        "SELECT 1 AS k",
        database,
        "pairs",
        "INSERT",
        report=report,
        job_id="a",
    )
    for _ in range(2):
        replace(job, dry_run=True).run()
    assert read_log(spark, report).count() == 1
    job.run()
    assert read_log(spark, report).count() == 2


def test_merge_rerun_is_noop_and_preserves_newer_row(spark, given):
    def make_row(key: int, value: str, year: int | None) -> dict:
        return {
            "row_key": key,
            "row_value": value,
            "commit_ts": year and parse_utc(f"{year}-01-01"),
        }

    source_rows = [make_row(key, "source", 2021) for key in range(1, 6)]
    dest_rows = [
        make_row(1, "older", 2020),
        make_row(2, "tie", 2021),
        make_row(3, "undated", None),
    ]
    data_dir, work_dir = given(
        source_rows=source_rows, dest_rows=[*dest_rows, make_row(4, "newer", 2022)]
    )
    reconciliation.merge_newest_wins(spark, data_dir, folder=work_dir)
    workspace = Workspace(spark, data_dir, work_dir)
    update_sql = "SELECT 1 AS row_key, 'edited' AS row_value, TIMESTAMP '2023-01-01' AS commit_ts"
    workspace.run(update_sql, "UPDATE", workspace.target("dest_rows"))

    merged_df = reconciliation.merge_newest_wins(spark, data_dir, folder=work_dir)
    expected_values = ["edited", "tie", "source", "newer", "source"]
    assert collect_multiset(merged_df.select("row_key", "row_value")) == make_multiset(
        *enumerate(expected_values, 1)
    )
    assert read_log(spark, f"{work_dir}/reports/dest_rows").count() == 3


def test_orphan_purge_is_idempotent(spark, given):
    owners = [{"owner_id": 1}, {"owner_id": 2, "closed_on": date(2021, 1, 1)}]
    data_dir, work_dir = given(
        owners=owners, dest_entries=[{"owner_id": n} for n in (1, 2, 3)]
    )
    for _ in range(2):
        remaining_df = purges.query_semi_anti_purge(spark, data_dir, folder=work_dir)
    assert collect_multiset(remaining_df.select("owner_id")) == make_multiset(1)
    assert collect_multiset(
        read_log(spark, f"{work_dir}/reports/dest_entries")
    ) == make_multiset(
        "delete(dest_entries{[2,NULL,NULL]})", "delete(dest_entries{[3,NULL,NULL]})"
    )


def test_expired_entry_purge_rerun_keeps_latest_entry_per_book(spark, given):
    expired_date = date(2020, 1, 1)
    expiry_cutoff = purges.EXPIRY_DATE
    entries = [
        (None, 1, expired_date),
        (None, 2, expired_date),
        (None, 3, None),
        ("a", 4, expired_date),
        ("a", 5, expiry_cutoff),
    ]
    rows = [
        {"owner_id": 1, "book": b, "entry_no": n, "posted_on": day}
        for b, n, day in entries
    ]
    data_dir, work_dir = given(source_entries=rows)
    for _ in range(2):
        remaining_df = purges.purge_expired_entries(spark, data_dir, folder=work_dir)
    assert collect_multiset(remaining_df.select("entry_no")) == make_multiset(2, 3, 5)
    assert read_log(spark, f"{work_dir}/reports/source_entries").count() == 2
