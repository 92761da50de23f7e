"""Tests for key ranges and sharding."""

from __future__ import annotations
from pathlib import Path

import pytest

from rowferry import TableSpec
from rowferry.jobs.family import TableGroup
from rowferry.jobs.split import ShardedDatabase
from tests.support import make_multiset, frame, collect_multiset

KEY = ("owner", "book", "n")


def test_arbitrary_shard_keys_produce_independently_readable_shards(
    database, make_table, tmp_path
):
    zones = ["north", "North", "a/b", "", "..", "NULL", "z" * 500, None]
    make_table(
        TableSpec("owners", "id BIGINT NOT NULL, zone STRING", ("id",)),
        [*enumerate(zones)],
    )
    item_owner_ids = [0, 0, 3, 7, 99, None]
    make_table(
        TableSpec("items", "n BIGINT, id BIGINT", ("n",)), [*enumerate(item_owner_ids)]
    )
    shards = ShardedDatabase(
        database,
        TableGroup("owners", "id", ("items",)),
        "zone",
        str(tmp_path / "shards"),
    )
    shards.write()

    owner_counts = [(zone, "owners", 1, 1) for zone in zones]
    item_counts = [("north", "items", 2, 1), ("", "items", 1, 1), (None, "items", 3, 2)]
    assert collect_multiset(shards.counts()) == make_multiset(
        *owner_counts, *item_counts
    )
    for owner_id, zone in enumerate(zones):
        assert collect_multiset(shards.read(zone, "owners")) == make_multiset(
            (owner_id, zone)
        )
    assert collect_multiset(shards.read(None, "items")) == make_multiset(
        (3, 7), (4, 99), (5, None)
    )
    shard_dirs = {
        file.parent for file in Path(shards.root, "owners").rglob("*.parquet")
    }
    assert len(shard_dirs) == len(zones)
