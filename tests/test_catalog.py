"""Tests for Spark catalog tables.

Spark has no built-in table format that supports MERGE INTO, so merges are only tested up to the
point where Spark has resolved the statement and delegates execution to the format.
"""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from rowferry import CatalogDatabase, CopyJob, TableSpec, WriteMode
from tests.support import make_multiset, frame, collect_multiset

ITEMS = TableSpec(
    "items", "k BIGINT NOT NULL, part STRING, v STRING, n BIGINT", ("k", "part")
)


@pytest.fixture(scope="module")
def catalog(spark) -> CatalogDatabase:
    spark.sql("CREATE NAMESPACE shop")
    frame(spark, ITEMS.schema, [(1, None, "a", 1)]).write.saveAsTable("shop.items")
    frame(spark, "k BIGINT, v STRING", [(1, "label")]).write.saveAsTable("shop.labels")
    return CatalogDatabase(spark, "shop", [ITEMS])


def test_any_table_in_namespace_can_be_queried(catalog, make_table):
    destination = make_table(ITEMS)
    sql = "SELECT k, part, labels.v, n FROM items JOIN labels USING (k)"
    CopyJob(catalog, sql, destination.database, "items", "INSERT").run()
    assert collect_multiset(destination.read()) == make_multiset((1, None, "label", 1))


@pytest.mark.parametrize("mode", WriteMode)
def test_unsupported_merge_raises_and_leaves_table_unchanged(catalog, mode):
    columns = "k + 1 AS k, part" + ("" if mode is WriteMode.DELETE else ", v")
    with pytest.raises(PySparkException, match="MERGE INTO TABLE"):
        CopyJob(catalog, f"SELECT {columns} FROM items", catalog, "items", mode).run()
    assert collect_multiset(catalog.read("items")) == make_multiset((1, None, "a", 1))


def test_unsupported_time_travel_raises(catalog):
    with pytest.raises(PySparkException, match="TIME_TRAVEL"):
        catalog.read("items", "2022-01-01T00:00:00Z")
