"""Tests for snapshots, logs, table specs and the shared scratch directory."""

from __future__ import annotations

import os
from contextlib import suppress
from pathlib import Path
from types import SimpleNamespace

import pytest

from rowferry import (
    History,
    JobError,
    ParquetDatabase,
    TableSpec,
    UnknownTable,
    UnreadableTimestamp,
    WriteMode,
    read_log,
)
from rowferry.errors import ConcurrentWriteError, IncompleteWriteError
from rowferry.operators.merge import NetChanges, merge
from rowferry.scratch import materialize, get_scratch_root
from rowferry.sources.files import OutputFolder
from rowferry.sources.logs import append_log
from tests.support import make_multiset, frame, collect_multiset

DAYS = TableSpec("days", "day INT", ("day",))
NO_SUCCESS_MARKER_CONF = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


@pytest.fixture
def days(spark, database) -> ParquetDatabase:
    database.create_table(DAYS)
    for day in (1, 2):
        df = frame(spark, DAYS.ddl, [(day,)])
        database.write_snapshot("days", df, at=f"2022-01-0{day}T00:00:00Z")
    return database


def test_read_returns_latest_snapshot_as_of_timestamp(days):
    assert collect_multiset(days.read("days")) == make_multiset(2)
    assert collect_multiset(days.read("days", "2022-01-02T00:00:00Z")) == make_multiset(
        2
    )
    assert collect_multiset(
        days.read("days", "2022-01-01T23:59:59.999999Z")
    ) == make_multiset(1)
    with pytest.raises(UnreadableTimestamp):
        days.read("days", "2021-12-31T23:59:59Z")


def test_read_ignores_incomplete_snapshot(spark, days):
    no_marker_writer = frame(spark, DAYS.ddl, [(3,)]).write.options(
        **NO_SUCCESS_MARKER_CONF
    )
    with pytest.raises(IncompleteWriteError):
        days.snapshots("days").write_once("job", no_marker_writer.parquet)
    assert collect_multiset(days.read("days")) == make_multiset(2)
    days.write_snapshot("days", frame(spark, DAYS.ddl, [(4,)]), "job")
    assert collect_multiset(days.read("days")) == make_multiset(4)


def test_read_is_isolated_from_later_snapshots(spark, days):
    snapshot_df = days.read("days")
    days.write_snapshot("days", frame(spark, DAYS.ddl, [(3,)]))
    assert collect_multiset(snapshot_df) == make_multiset(2)


def test_rejects_out_of_order_snapshot(spark, days):
    with pytest.raises(JobError):
        days.write_snapshot(
            "days", frame(spark, DAYS.ddl, [(0,)]), at="2022-01-01T12:00:00Z"
        )


def test_detects_concurrent_writes(spark, days, monkeypatch):
    df = frame(spark, DAYS.ddl, [(3,)])

    def merge_with_concurrent_write(*args):
        days.write_snapshot("days", df, "other")
        return merge(*args)

    monkeypatch.setattr("rowferry.sources.parquet.merge", merge_with_concurrent_write)
    with pytest.raises(ConcurrentWriteError, match="other"):
        days.apply("days", [NetChanges(df, WriteMode.INSERT)], "ours")


def test_append_log_is_idempotent_and_ignores_incomplete_writes(spark, tmp_path):
    log_dir = str(tmp_path)
    lines_df = frame(spark, "line STRING", [("a",), ("a",)])
    with suppress(IncompleteWriteError):
        OutputFolder(spark, log_dir).write_once(
            "first", lines_df.write.options(**NO_SUCCESS_MARKER_CONF).text
        )
    for job_id in ("first", "first", "second"):
        append_log(lines_df, log_dir, job_id)
    assert read_log(spark, log_dir).count() == 4
    assert collect_multiset(read_log(spark, log_dir, "first")) == make_multiset(
        "a", "a"
    )


def test_table_spec_persists_across_database_instances(spark, database):
    ddl = "id BIGINT NOT NULL, doc VARCHAR(9), up BIGINT"
    spec = TableSpec(
        "full", ddl, ("id",), ("doc",), ("doc",), {"up": "full"}, History("versions")
    )
    database.create_table(spec)
    reopened = ParquetDatabase(spark, database.root)
    assert reopened.spec("full") == spec
    reopened.ensure_table(spec)
    with pytest.raises(JobError):
        reopened.create_table(spec)
    with pytest.raises(JobError):
        reopened.ensure_table(spec.with_columns("more INT"))


def test_creates_table_from_existing_files_with_added_columns(
    spark, database, tmp_path
):
    existing_path = tmp_path / "existing"
    frame(spark, DAYS.ddl, [(1,)]).write.parquet(str(existing_path))
    database.create_table(DAYS.with_columns("note STRING"), str(existing_path))
    assert collect_multiset(database.read("days")) == make_multiset((1, None))
    assert not list(Path(database.root).rglob("*.parquet"))


def test_bucketed_table_supports_relative_path_with_special_characters(spark, tmp_path):
    database = ParquetDatabase(spark, os.path.relpath(tmp_path / "it's 100% here"))
    database.create_table(TableSpec("days", "day INT NOT NULL", ("day",), buckets=2))
    database.write_snapshot("days", frame(spark, DAYS.ddl, [(1,)]))
    assert collect_multiset(database.read("days")) == make_multiset(1)
    assert list(tmp_path.rglob("*.parquet"))


def test_plain_parquet_is_readable_but_has_no_history_or_spec(spark, database):
    frame(spark, DAYS.ddl, [(1,)]).write.parquet(database.plain_path("plain"))
    assert collect_multiset(database.read("plain")) == make_multiset(1)
    with pytest.raises(UnreadableTimestamp):
        database.read("plain", "2022-01-01T00:00:00Z")
    with pytest.raises(UnknownTable):
        database.spec("plain")
    with pytest.raises(UnknownTable):
        database.read("absent")


@pytest.mark.parametrize(
    ("name", "ddl", "key"),
    [
        ("../up", "k INT", ("k",)),
        ("t", "k INT", ()),
        ("t", "k INT", ("other",)),
        ("t", "k INT, K INT", ("k",)),
        ("t", "k INT, _hidden INT", ("k",)),
    ],
)
def test_rejects_invalid_table_spec(database, name, ddl, key):
    with pytest.raises(JobError):
        database.create_table(TableSpec(name, ddl, key))


def test_materialize_writes_to_checkpoint_dir(spark):
    (file,) = materialize(spark.range(0, 1, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_checkpoint_dir_is_required_outside_local_mode():
    def make_fake_session(master: str) -> SimpleNamespace:
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf={}, sparkContext=context)

    assert get_scratch_root(make_fake_session("local[2]")).startswith("file:")
    with pytest.raises(JobError, match="spark.checkpoint.dir"):
        get_scratch_root(make_fake_session("yarn"))
