"""Tests for state timelines, write bursts, load forecasts and commit anomaly scoring."""

from __future__ import annotations

import random
from datetime import timedelta
from decimal import Decimal

import pytest

from rowferry.functions.times import DAY, HOUR, MICROSECOND, MINUTE, TimeGrid
from rowferry.operators.activity import (
    estimate_distinct_since,
    forecast_load,
    compute_state_timeline,
    detect_write_bursts,
)
from rowferry.operators.anomalies import score_commits
from tests.feeds import (
    END,
    START,
    Version,
    make_change_feed,
    generate_versions,
    state_at,
)
from tests.support import make_multiset, collect_dicts, collect_multiset

VERSIONS = generate_versions(seed=2)


def test_timeline_matches_point_in_time_reads(spark):
    grid = TimeGrid.spanning(START - 3 * HOUR, END + 3 * HOUR, HOUR)
    expected = []
    for ts in map(grid.at, range(grid.count)):
        state = state_at(VERSIONS, ts)
        expected.append((ts, len(state), sum(row[2] or 0 for row in state)))
    assert collect_multiset(
        compute_state_timeline(make_change_feed(spark, VERSIONS), grid, "amount")
    ) == make_multiset(*expected)


def test_timeline_recovers_after_decimal_overflow(spark):
    large_amount = Decimal(9 * 10**28)
    versions = [
        Version(1, None, large_amount, START - DAY),
        Version(2, None, large_amount, START + HOUR),
        Version(1, None, None, START + 2 * HOUR, is_deleted=True),
    ]
    timeline_df = compute_state_timeline(
        make_change_feed(spark, versions), TimeGrid(START, HOUR, 3), "amount"
    )
    assert collect_multiset(timeline_df) == make_multiset(
        (START, 1, large_amount),
        (START + HOUR, 2, None),
        (START + 2 * HOUR, 1, large_amount),
    )


def test_bursts_are_consecutive_minutes_strictly_above_threshold(spark):
    # 100 versions in 100 minutes give a threshold of 10, which minute 50 meets but does not exceed.
    writes_per_minute = {0: 11, 1: 30, 3: 20, 50: 10, 99: 29}
    versions = [
        Version(
            key,
            None,
            None,
            START + minute * MINUTE + 5 * MICROSECOND,
            is_deleted=key < minute,
        )
        for minute, write_count in writes_per_minute.items()
        for key in range(write_count)
    ]
    out_of_range = [
        Version(key, None, None, START + 100 * MINUTE) for key in range(500)
    ]
    bursts_df = detect_write_bursts(
        make_change_feed(spark, versions * 2 + out_of_range),
        TimeGrid(START, MINUTE, 100),
    )

    def make_burst(start_minute: int, end_minute: int, *counts: int) -> tuple:
        start_ts = START + start_minute * MINUTE
        return (
            start_ts,
            START + end_minute * MINUTE,
            *counts,
            start_ts + 4 * MICROSECOND,
        )

    assert collect_multiset(bursts_df) == make_multiset(
        make_burst(0, 2, 41, 1, 30),
        make_burst(3, 4, 20, 3, 20),
        make_burst(99, 100, 29, 29, 29),
    )


def test_distinct_estimates_are_exact_at_low_cardinality(spark):
    grid = TimeGrid(START, 4 * HOUR, 6)
    expected = []
    for ts in map(grid.at, range(grid.count)):
        later_versions = [version for version in VERSIONS if version.commit_ts > ts]
        keys = {v.k for v in later_versions} - {None}
        owners = {v.owner for v in later_versions} - {None}
        expected.append((ts, len(keys), len(owners)))
    estimates_df = estimate_distinct_since(
        make_change_feed(spark, VERSIONS), grid, keys="k", owners="owner"
    )
    assert collect_multiset(estimates_df) == make_multiset(*expected)


def test_forecast_follows_seasonality_and_ignores_outliers_and_future_data(spark):
    def get_hourly_load(day: int, hour: int) -> int:
        return 50 if (day, hour) == (1, 7) else hour % 4 + 3 * (day == 3)

    versions = [
        Version(key, None, None, START + day * DAY + hour * HOUR)
        for day in range(4)
        for hour in range(24)
        for key in range(get_hourly_load(day, hour))
    ]
    forecast_df = forecast_load(
        make_change_feed(spark, versions * 2), START + 3 * DAY, training_days=3
    )
    assert collect_multiset(forecast_df) == make_multiset(
        *[
            (START + 3 * DAY + hour * HOUR, get_hourly_load(3, hour), float(hour % 4))
            for hour in range(24)
        ]
    )


def test_scoring_detects_burst_and_slow_corruption_with_common_tags(spark):
    rng = random.Random(4)

    def generate_amount() -> Decimal:
        return Decimal(rng.randint(100, 1_000_000)) / 100

    amounts = {key: generate_amount() for key in range(500)}
    versions = [Version(key, 1, amount, START) for key, amount in amounts.items()]
    corrupt_timestamps = set()
    for step in range(1, 12_000):
        key, commit_ts = rng.randrange(500), START + timedelta(seconds=30 * step)
        tag, amount = rng.choice(["web", "mobile", "billing"]), generate_amount()
        if 6000 <= step < 6100 and amounts[key]:
            tag, amount = "web", None
            corrupt_timestamps.add(commit_ts)
        elif step % 120 == 0 and amounts[key]:
            tag, amount = "billing", round(amounts[key] * Decimal("0.99"), 9)
            corrupt_timestamps.add(commit_ts)
        elif rng.random() < 0.01:
            amount = None
        amounts[key] = amount
        versions.append(Version(key, 1, amount, commit_ts, tag=tag))

    ranked_commits = collect_dicts(
        score_commits(make_change_feed(spark, versions), "tag")
    )
    top_commits = ranked_commits[: len(corrupt_timestamps)]
    assert sum(commit["changes"] for commit in ranked_commits) == 11_999
    assert sum(
        commit["commit_ts"] in corrupt_timestamps for commit in top_commits
    ) >= 0.95 * len(corrupt_timestamps)
    assert "amount x9.900e-01" in {commit["pattern"] for commit in top_commits}
    assert all(
        commit["read_ts"] == commit["commit_ts"] - MICROSECOND
        for commit in ranked_commits
    )


@pytest.mark.parametrize("tags", [["web", "mobile", "billing"], [None]])
def test_slow_corruption_ranks_first_without_distinguishing_tag(spark, tags):
    rng = random.Random(5)
    amounts = dict.fromkeys(range(500), Decimal(100))
    versions = [Version(key, 1, Decimal(100), START) for key in amounts]
    corrupt_timestamps = set()
    for step in range(1, 4000):
        key, commit_ts = rng.randrange(500), START + timedelta(minutes=2 * step)
        factor = Decimal(rng.randint(9000, 11_000)) / 10_000
        if step % 100 == 0:
            factor = Decimal(100)
            corrupt_timestamps.add(commit_ts)
        amounts[key] = round(amounts[key] * factor, 2)
        versions.append(Version(key, 1, amounts[key], commit_ts, tag=rng.choice(tags)))
    ranked_commits = collect_dicts(
        score_commits(make_change_feed(spark, versions), "tag")
    )
    assert {
        commit["commit_ts"] for commit in ranked_commits[: len(corrupt_timestamps)]
    } == corrupt_timestamps
