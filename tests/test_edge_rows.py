"""Edge case tests for the built-in jobs, using handwritten inputs and expected results."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime
from decimal import Decimal
from hashlib import sha256

import pytest

from rowferry import read_log
from rowferry.plans import backfills, orders
from rowferry.plans.tables import KEYED_TABLES, SOURCE_ROWS
from tests.support import make_multiset, frame, collect_multiset, parse_utc

NOON = parse_utc("2022-01-01T12:00:00")
LATER = parse_utc("2022-01-02T12:00:00")
ORDER_DATE = datetime(1998, 5, 1)
SCHEMAS = {spec.name: spec.ddl for spec in KEYED_TABLES} | {
    "lineitem": "l_orderkey BIGINT, l_linenumber INT, l_partkey BIGINT, l_quantity DOUBLE"
}


@pytest.fixture
def source(spark, tmp_path_factory) -> Callable[..., str]:
    """Return a function that writes rows, keyed by table name, as Parquet to a new folder."""

    def write_tables(**tables: list[tuple]) -> str:
        folder = tmp_path_factory.mktemp("source")
        for name, rows in tables.items():
            frame(spark, SCHEMAS[name], rows).write.parquet(
                str(folder / f"{name}.parquet")
            )
        return str(folder)

    return write_tables


def row(key, value=None, owner=None, amount=None, state=None, at=NOON) -> tuple:
    return key, value, owner, None if amount is None else Decimal(amount), state, at


def test_join_backfill_keeps_unmatched_rows_with_null_zone(spark, source):
    owners = [
        (1, None, "north", *[None] * 4),
        (2, *[None] * 6),
        (3, None, "", *[None] * 4),
    ]
    zone_by_owner = {1: "north", 2: None, 3: "", 99: None, None: None}
    rows = [row(key, owner=owner) for key, owner in enumerate([1, *zone_by_owner])]
    backfilled_df = backfills.query_join_backfill(
        spark, source(source_rows=rows, owners=owners)
    )
    assert collect_multiset(backfilled_df) == make_multiset(
        *[(*input_row, zone_by_owner[input_row[2]]) for input_row in rows]
    )


def test_summary_refresh_keeps_owners_without_source_rows(spark, make_table):
    stale_rows = [(1, 9, 9, Decimal(9), LATER), (2, 1, 1, Decimal(1), NOON)]
    summary = make_table(backfills.OWNER_SUMMARY, stale_rows)
    rows = [
        row(1, owner=1),
        row(2, amount="0.000000001", state="open"),
        row(3, amount="-2", state="Open", at=LATER),
        row(4, state="open"),
        *[row(key, owner=3, amount=9 * 10**28) for key in (5, 6)],
    ]
    backfills.refresh_owner_summary(frame(spark, SOURCE_ROWS.schema, rows), summary)
    assert collect_multiset(summary.read()) == make_multiset(
        (1, 1, 0, None, NOON),
        stale_rows[1],
        (None, 3, 2, Decimal("-1.999999999"), LATER),
        (3, 2, 0, None, NOON),
    )


def test_top_k_breaks_ties_by_lowest_key(spark, source):
    tied_rows = [row(key, amount=-5) for key in range(-50, 60)]
    largest_row = row(100, amount=0)
    null_amount_row = row(-100)
    folder = source(source_rows=[null_amount_row, *reversed(tied_rows), largest_row])
    assert collect_multiset(backfills.query_top_k_copy(spark, folder)) == make_multiset(
        largest_row, *tied_rows[:99]
    )


def test_set_ops_match_entries_only_when_all_columns_are_equal(spark, source):
    shared_entry = (1, None, None, None, None, None)
    source_only = [(1, "main", 1, 5, "\u00e9", None), (2, "main", 1, 5, None, None)]
    dest_only = [(1, "main", 1, 5, "e\u0301", None), (2, "main", 1, 5, "", None)]
    folder = source(
        source_entries=[shared_entry, *source_only],
        dest_entries=[shared_entry, *dest_only],
    )
    assert collect_multiset(
        backfills.query_set_ops_copy(spark, folder)
    ) == make_multiset(
        ("both", *shared_entry),
        *[("source_only", *entry) for entry in source_only],
        *[("dest_only", *entry) for entry in dest_only],
    )


def test_scalar_backfill_uses_utc_dates_code_points_and_half_up_rounding(spark, source):
    rows = [
        row(
            1,
            "\U0001f600" * 21,
            None,
            "2.345",
            " \topen\t",
            parse_utc("2022-03-01T00:00:00"),
        ),
        row(2, "", None, "-0.005", " \t ", parse_utc("1969-12-31T23:59:59.999999")),
        row(3, None, None, None, "straße\n", parse_utc("2023-12-01T01:00:00")),
    ]
    assert collect_multiset(
        backfills.query_scalar_backfill(spark, source(source_rows=rows))
    ) == make_multiset(
        (
            1,
            "OPEN",
            "\U0001f600" * 20,
            date(2022, 3, 1),
            date(2022, 5, 30),
            Decimal("2.35"),
        ),
        (2, "UNKNOWN", "", date(1969, 12, 1), date(1970, 3, 31), Decimal("-0.01")),
        (3, "STRAßE\n", None, date(2023, 12, 1), date(2024, 2, 29), None),
    )


def test_second_insert_adds_new_rows_and_preserves_existing_rows(
    spark, source, tmp_path
):
    orders.write_insert(spark, source(lineitem=[(1, 1, 70, 7.0)]), str(tmp_path))
    second_batch = [
        (1, 1, 10, 1.0),
        (1, 2, 30, 3.0),
        (1, 2, 20, 2.0),
        (1, None, 40, 4.0),
    ]
    result_df = orders.write_insert(spark, source(lineitem=second_batch), str(tmp_path))
    assert collect_multiset(result_df) == make_multiset(
        (1, 1, 70, 7.0), (1, 2, 20, 2.0)
    )
    assert read_log(spark, f"{tmp_path}/failures/order_lines").count() == 3


@pytest.mark.parametrize(
    ("job", "status", "present", "absent"),
    [
        (
            orders.write_upsert,
            "O",
            (7, "O", 250.0, ORDER_DATE, "5"),
            (None, None, 400.0, None, None),
        ),
        (
            orders.write_replace,
            "F",
            (None, "F", 2.5, None, None),
            (None, "F", 4.0, None, None),
        ),
    ],
)
def test_second_run_writes_existing_and_new_orders(
    spark, source, tmp_path, job, status, present, absent
):
    def make_order(key: int, price: float, order_status: str | None = status) -> tuple:
        return key, 7, order_status, price, ORDER_DATE, "5"

    unchanged_order = make_order(3, 9.0, None)
    job(spark, source(orders=[make_order(1, 1.5), unchanged_order]), str(tmp_path))
    result_df = job(
        spark, source(orders=[make_order(1, 2.5), make_order(2, 4.0)]), str(tmp_path)
    )
    assert collect_multiset(result_df) == make_multiset(
        (1, *present), (2, *absent), unchanged_order
    )
