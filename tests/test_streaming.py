"""Tests that streaming jobs match batch results regardless of row order or restarts."""

from __future__ import annotations

import random
import threading
from collections import Counter, defaultdict
from collections.abc import Callable
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from rowferry import ChangeFeed, JobError, TableSpec, read_log
from rowferry.functions.times import DAY, HOUR, MICROSECOND
from rowferry.sources.files import OutputFolder
from rowferry.streaming.audit import monitor_lag, read_journal, report_versions
from rowferry.streaming.batches import FileStreamSource, StreamConfig
from rowferry.streaming.replicate import maintain_totals, replicate
from rowferry.streaming.requests import load_validated, purge
from tests.feeds import (
    END,
    ITEMS,
    START,
    VERSION_DDL,
    Version,
    get_latest_versions_as_of,
    generate_versions,
    state_at,
)
from tests.support import make_multiset, frame, collect_multiset

VERSIONS = generate_versions(seed=3)


@pytest.fixture
def deliver(spark, tmp_path, monkeypatch) -> Callable:
    """Return a helper that streams rows in three micro-batches.

    The second batch fails after its first write and is retried.
    """
    input_dir = str(tmp_path / "inbox")
    config = StreamConfig(str(tmp_path / "checkpoint"))
    original_write_once = OutputFolder.write_once
    first_write_lock = threading.Lock()

    def fail_after_first_write(*args):
        if first_write_lock.acquire(blocking=False):
            original_write_once(*args)
        raise InterruptedError

    def run(ddl: str, rows: list[tuple], start_query: Callable) -> None:
        for batch_index in range(3):
            frame(spark, ddl, rows[batch_index::3]).write.parquet(
                input_dir, mode="append"
            )
            stream_df = FileStreamSource(input_dir).read(spark, ddl)
            if batch_index == 1:
                with monkeypatch.context() as patch:
                    patch.setattr(OutputFolder, "write_once", fail_after_first_write)
                    with pytest.raises(
                        StreamingQueryException, match="InterruptedError"
                    ):
                        start_query(stream_df, config).awaitTermination()
            start_query(stream_df, config).awaitTermination()

    return run


@pytest.fixture
def deliver_feed(deliver) -> Callable:
    def run(versions: list[Version], job: Callable, *args) -> None:
        deliver(
            VERSION_DDL,
            versions,
            lambda stream_df, config: job(
                ChangeFeed.of(stream_df, ITEMS), *args, config
            ),
        )

    return run


def test_replicate_applies_only_newer_versions_and_respects_tombstones(
    deliver_feed, database, make_table
):
    commit_times = [None, START, END + DAY]
    rows_by_key = {
        key: (key, 9, None, commit_times[key % 3], "note") for key in range(40, 70)
    }
    make_table(ITEMS.with_columns("note STRING"), list(rows_by_key.values()))
    deliver_feed(VERSIONS, replicate, database, "items")

    for key, version in get_latest_versions_as_of(VERSIONS, END + DAY).items():
        if (
            key not in rows_by_key
            or rows_by_key[key][3] is None
            or rows_by_key[key][3] < version.commit_ts
        ):
            rows_by_key[key] = None if version.is_deleted else (*version.row, None)
    assert collect_multiset(database.read("items")) == make_multiset(
        *filter(None, rows_by_key.values())
    )


def test_totals_retract_previous_contribution_of_changed_key(deliver_feed, database):
    large_amount = Decimal(9 * 10**28)
    transient_overflow = [
        Version(100, 7, large_amount, START),
        Version(101, 7, large_amount, START),
    ]
    owner_changes = [
        Version(101, 8, large_amount, END),
        Version(102, 9, large_amount, START),
    ]
    versions = [
        *transient_overflow,
        *owner_changes,
        Version(102, 8, large_amount, END),
        *VERSIONS,
    ]
    deliver_feed(versions, maintain_totals, "owner", "amount", database, "totals")

    amounts_by_owner = defaultdict(list)
    for _, owner, amount, _ in state_at(VERSIONS, END + DAY):
        amounts_by_owner[owner].append(amount or 0)
    expected = [
        (owner, len(amounts), sum(amounts))
        for owner, amounts in amounts_by_owner.items()
    ]
    totals_df = database.read("totals").select("owner", "live_rows", "total_amount")
    assert collect_multiset(totals_df) == make_multiset(
        *expected, (7, 1, large_amount), (8, 2, None)
    )


def test_lag_counts_each_version_once(deliver, database):
    def start_query(stream_df, config):
        feed = ChangeFeed.of(stream_df.withColumn("arrived", F.lit(END)), ITEMS)
        return monitor_lag(
            feed, "arrived", timedelta(minutes=30), database, "lag", config
        )

    deliver(VERSION_DDL, VERSIONS, start_query)
    versions_by_hour = defaultdict(list)
    for version in set(VERSIONS):
        versions_by_hour[START + (version.commit_ts - START) // HOUR * HOUR].append(
            version
        )
    expected = []
    for hour, versions in versions_by_hour.items():
        lags = [(END - version.commit_ts) // MICROSECOND for version in versions]
        delete_count = sum(version.is_deleted for version in versions)
        expected.append(
            (
                hour,
                len(lags),
                delete_count,
                sum(lag > 1800e6 for lag in lags),
                max(lags),
            )
        )
    assert collect_multiset(database.read("lag")) == make_multiset(*expected)


def test_report_has_one_line_per_version(spark, deliver_feed, tmp_path):
    report_dir = str(tmp_path / "report")
    journal_dir = str(tmp_path / "journal")
    deliver_feed(VERSIONS, report_versions, "copy", ["owner"], report_dir, journal_dir)

    def format_line(version: Version) -> str:
        replace_line = f"replace(copy{{k={version.k},owner={version.owner}}})"
        line = f"delete(copy{{[{version.k}]}})" if version.is_deleted else replace_line
        return line.replace("None", "NULL")

    entries = [
        (version.k, version.commit_ts, format_line(version))
        for version in set(VERSIONS)
    ]
    assert collect_multiset(read_journal(spark, journal_dir, ITEMS)) == make_multiset(
        *entries
    )
    assert collect_multiset(read_log(spark, report_dir)) == make_multiset(
        *[entry[2] for entry in entries]
    )


def test_load_keeps_latest_valid_row_and_logs_each_failure_once(
    spark, deliver, make_table
):
    rng = random.Random(7)
    keys = [None, 1, 1, 1, *range(20)]
    values = [None, "ok", "too long"]
    rows = [(rng.choice(keys), seq_no, rng.choice(values)) for seq_no in range(120)]
    rng.shuffle(rows)
    ddl = "k BIGINT NOT NULL, n BIGINT, v VARCHAR(2), changes BIGINT"
    target = make_table(TableSpec("loaded", ddl, ("k",)))
    load_args = "n", "changes", target.database, "loaded", target.failure_log
    deliver(
        "k BIGINT, n BIGINT, v STRING",
        rows,
        lambda stream_df, config: load_validated(stream_df, *load_args, config),
    )

    valid_rows = sorted(
        row for row in rows if row[0] is not None and row[2] != "too long"
    )
    counts = Counter(row[0] for row in valid_rows)
    latest_by_key = {row[0]: row for row in valid_rows}
    assert collect_multiset(target.read()) == make_multiset(
        *[(*row, counts[key]) for key, row in latest_by_key.items()]
    )
    failures = collect_multiset(read_log(spark, target.failure_log))
    assert len(failures) == failures.total() == len(rows) - len(valid_rows)


def test_purge_receipt_retains_deleted_flag_across_batches(
    deliver, database, make_table
):
    spec = TableSpec("entries", "owner BIGINT NOT NULL, book STRING", ("owner", "book"))
    entries = make_table(spec, [(1, None), (1, "main"), (1, ""), (2, "main")])
    requests = [(1, None, END), (1, None, START), (1, None, None), (None, "main", None)]
    requests += [(2, "main", END), (1, "Main", START)]
    deliver(
        "holder BIGINT, ledger STRING, asked TIMESTAMP",
        requests,
        lambda stream_df, config: purge(
            stream_df, "asked", database, "entries", config
        ),
    )
    assert collect_multiset(entries.read()) == make_multiset((1, "main"), (1, ""))
    assert collect_multiset(database.read("entries_receipts")) == make_multiset(
        (1, None, 3, START, True),
        (None, "main", 1, None, False),
        (2, "main", 1, END, True),
        (1, "Main", 1, START, False),
    )


def test_purge_rejects_key_mismatch_before_starting_stream(
    spark, database, make_table, tmp_path
):
    make_table(TableSpec("entries", "owner BIGINT, book STRING", ("owner", "book")))
    stream_df = spark.readStream.schema("holder BIGINT, asked TIMESTAMP").parquet(
        str(tmp_path)
    )
    with pytest.raises(JobError, match="KEY_MISMATCH"):
        purge(
            stream_df,
            "asked",
            database,
            "entries",
            StreamConfig(str(tmp_path / "checkpoint")),
        )


def test_replicate_writes_only_changed_keys_per_batch(
    spark, make_table, tmp_path, monkeypatch
):
    items = make_table(ITEMS, [(key, 1, None, START) for key in range(50)])
    apply_calls = []
    monkeypatch.setattr(
        items.database, "apply", lambda _, steps, *args: apply_calls.append(steps)
    )
    stale_update = Version(1, 2, None, START)
    unmatched_delete = Version(99, None, None, END, is_deleted=True)
    input_dir = str(tmp_path / "inbox")
    config = StreamConfig(str(tmp_path / "checkpoint"))
    for batch in (
        [stale_update, unmatched_delete],
        [Version(2, 2, None, END), unmatched_delete._replace(k=3)],
    ):
        frame(spark, VERSION_DDL, batch).write.parquet(input_dir, mode="append")
        feed = ChangeFeed.of(
            FileStreamSource(input_dir).read(spark, VERSION_DDL), ITEMS
        )
        replicate(feed, items.database, "items", config).awaitTermination()
    (steps,) = apply_calls
    assert [collect_multiset(step.rows.select("k")) for step in steps] == [
        make_multiset(3),
        make_multiset(2),
    ]
