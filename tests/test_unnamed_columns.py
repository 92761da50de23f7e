"""Tests that unaliased literals in a query result are rejected at any nesting depth."""

from __future__ import annotations

import pytest

from rowferry import CopyJob, UnwritableResult


@pytest.mark.parametrize(
    "sql",
    [
        "SELECT * FROM (SELECT 1 AS k, 'v')",
        "SELECT b.* FROM (SELECT * FROM (SELECT 1 AS k, 'v') LIMIT 1) b",
        "WITH a AS (SELECT 1 AS k, NULL), b AS (SELECT * FROM a) SELECT * FROM b",
        "SELECT * FROM (SELECT 1 AS k) JOIN (SELECT DATE '2020-01-01')",
    ],
)
def test_rejects_unaliased_literal_in_star_expansion(database, sql):
    with pytest.raises(UnwritableResult, match="Anonymous column at position: 1"):
        CopyJob(database, sql, database, "t", "INSERT").changes()


@pytest.mark.parametrize(
    "sql",
    [
        "SELECT * FROM (SELECT 1, 'v') AS t(k, v)",
        "SELECT * FROM (SELECT 1 AS k, 'x' AS v UNION ALL SELECT 2, 'v')",
        "SELECT a.* FROM (SELECT 1 AS k, 'x' AS v) a JOIN (SELECT 'v') b",
        "SELECT * FROM (SELECT 1 AS k, 'x' AS v) WHERE EXISTS (SELECT 'v')",
    ],
)
def test_allows_unaliased_literals_when_output_columns_are_named(database, sql):
    assert CopyJob(database, sql, database, "t", "INSERT").changes().rows.columns == [
        "k",
        "v",
    ]
