"""Maintenance plans for orders, with one job per write mode and per basic query type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowferry.model import TableSpec
from rowferry.plans.tables import ORDERS
from rowferry.plans.workspace import Workspace, open_source
from rowferry.sources.query import SourceQuery


def source_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open orders joined to their customers, using a read-only SQL query on the source."""
    sql = """
        SELECT o_orderkey, o_totalprice, c_name, c_mktsegment
        FROM orders LEFT JOIN customer ON o_custkey = c_custkey
        WHERE o_orderstatus = 'O'
    """
    return SourceQuery(open_source(spark, data_dir), sql).rows


def project_transform(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Copy orders into a tickets table with a derived string key and renamed columns."""
    sql = """
        SELECT 'order-' || o_orderkey AS ticket, o_custkey AS customer,
               replace(o_orderpriority, '-', ': ') AS priority, 'import' AS origin
        FROM orders
    """
    ddl = "ticket STRING NOT NULL, customer BIGINT, priority STRING, origin STRING"
    workspace = Workspace(spark, data_dir, folder)
    return workspace.store(
        sql, "INSERT", workspace.empty(TableSpec("tickets", ddl, ("ticket",)))
    )


def filter_rows(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Copy only open, urgent orders. The predicate is pushed down to the file scan."""
    sql = "SELECT * FROM orders WHERE o_orderstatus = 'O' AND o_orderpriority = '1-URGENT'"
    workspace = Workspace(spark, data_dir, folder)
    return workspace.store(
        sql, "INSERT", workspace.empty(ORDERS.renamed("urgent_orders"))
    )


def write_insert(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Insert order lines, many with duplicate keys, into a table that enforces key uniqueness."""
    spec = TableSpec(
        "order_lines",
        """l_orderkey BIGINT NOT NULL, l_linenumber BIGINT NOT NULL, l_partkey BIGINT,
        l_quantity DOUBLE""",
        key=("l_orderkey", "l_linenumber"),
    )
    sql = "SELECT l_orderkey, l_linenumber, l_partkey, l_quantity FROM lineitem"
    workspace = Workspace(spark, data_dir, folder)
    return workspace.store(sql, "INSERT", workspace.empty(spec))


def write_update(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Set the priority of every pending order to urgent."""
    sql = "SELECT o_orderkey, '1-URGENT' AS o_orderpriority FROM orders WHERE o_orderstatus = 'P'"
    return _write_in_place(Workspace(spark, data_dir, folder), sql, "UPDATE")


def write_upsert(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Upsert the prices of open orders in cents, preserving the other destination columns.

    Missing orders are inserted. Prices are read from the source, so the job is idempotent.
    """
    sql = """
        SELECT o_orderkey, o_totalprice * 100 AS o_totalprice FROM orders WHERE o_orderstatus = 'O'
    """
    workspace = Workspace(spark, data_dir, folder)
    return workspace.store(sql, "INSERT_OR_UPDATE", workspace.clone(ORDERS))


def write_replace(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Replace finished orders with only their key, status and price, nulling all other columns.

    Orders missing from the destination are inserted with the same three columns.
    """
    sql = "SELECT o_orderkey, o_orderstatus, o_totalprice FROM orders WHERE o_orderstatus = 'F'"
    workspace = Workspace(spark, data_dir, folder)
    return workspace.store(sql, "REPLACE", workspace.clone(ORDERS))


def write_delete(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Delete finished orders."""
    sql = "SELECT o_orderkey FROM orders WHERE o_orderstatus = 'F'"
    return _write_in_place(Workspace(spark, data_dir, folder), sql, "DELETE")


def _write_in_place(workspace: Workspace, sql: str, mode: str) -> DataFrame:
    target = workspace.clone(ORDERS)
    return workspace.store(sql, mode, target, source=target.database)
