"""A small random change feed with a hot key, and naive reference code for point-in-time reads."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import SparkSession

from rowferry import ChangeFeed, History, TableSpec
from tests.support import frame, parse_utc

START = parse_utc("2022-01-01T00:00:00")
END = parse_utc("2022-01-01T12:00:00")
ITEMS = TableSpec(
    "items",
    "k BIGINT, owner BIGINT, amount DECIMAL(38,9), commit_ts TIMESTAMP",
    key=("k",),
    history=History(
        "versions", retained_from=START.isoformat(), retained_until=END.isoformat()
    ),
)
VERSION_DDL = f"{ITEMS.ddl}, is_deleted BOOLEAN, tag STRING"


class Version(NamedTuple):
    k: int | None
    owner: int | None
    amount: Decimal | None
    commit_ts: datetime
    is_deleted: bool = False
    tag: str | None = None

    @property
    def row(self) -> tuple:
        return self[:4]


def generate_versions(seed: int) -> list[Version]:
    """Generate shuffled versions with duplicates: about a third for key 0, many near the hour."""
    rng = random.Random(seed)
    versions = {}
    for _ in range(330):
        key = 0 if rng.random() < 0.4 else rng.choice([None, *range(1, 50)])
        offset = timedelta(
            minutes=10 * rng.randint(-6, 78), microseconds=rng.randint(-1, 1)
        )
        is_deleted = rng.random() < 0.25
        tag = rng.choice([None, "app", "bad"])
        values = rng.choice([None, 1, 2, 3]), rng.choice(
            [None, Decimal("-1E-9"), Decimal(5)]
        )
        values = (None, None) if is_deleted else values
        versions[key, offset] = Version(key, *values, START + offset, is_deleted, tag)
    rows = [*versions.values(), *rng.sample(list(versions.values()), 60)]
    rng.shuffle(rows)
    return rows


def make_change_feed(spark: SparkSession, versions: list[Version]) -> ChangeFeed:
    return ChangeFeed.of(frame(spark, VERSION_DDL, versions), ITEMS)


def group_versions_by_key(versions: list[Version]) -> dict[int | None, list[Version]]:
    """Return the deduplicated versions of each key, oldest first."""
    versions_by_key: dict[int | None, list[Version]] = {}
    for version in sorted(set(versions), key=lambda version: version.commit_ts):
        versions_by_key.setdefault(version.k, []).append(version)
    return versions_by_key


def get_latest_versions_as_of(
    versions: list[Version], as_of: datetime
) -> dict[int | None, Version]:
    committed = [version for version in versions if version.commit_ts <= as_of]
    return {
        key: history[-1] for key, history in group_versions_by_key(committed).items()
    }


def state_at(versions: list[Version], as_of: datetime) -> list[tuple]:
    return [
        latest.row
        for latest in get_latest_versions_as_of(versions, as_of).values()
        if not latest.is_deleted
    ]
