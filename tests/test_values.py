"""Tests for data types, type conversion, exact decimal sums and value serialization."""

from __future__ import annotations

import random
from datetime import date, datetime
from decimal import Decimal, localcontext

import pytest
from pyspark.sql import functions as F

from rowferry import ChangeSet, Screening, TableSpec, write_changes
from rowferry.functions.decimals import exact_sum
from rowferry.functions.lines import parse_integer_key, is_complete_line
from rowferry.functions.times import to_utc_datetime
from tests.support import (
    make_multiset,
    frame,
    collect_multiset,
    override_conf,
    parse_utc,
)

REJECTED = object()
MAX_DECIMAL = Decimal("99999999999999999999999999999.999999999")

SCALAR_VALUES_BY_TYPE = {
    "BOOLEAN": [True, False],
    "BIGINT": [-(2**63), 2**63 - 1],
    "DECIMAL(38,9)": [MAX_DECIMAL, Decimal("-0.000000001")],
    "DOUBLE": [float("nan"), float("-inf")],
    "STRING": ["", "é é\t😀\\" * 20_000],
    "BINARY": [b"", bytes(range(256))],
    "TIMESTAMP": [
        parse_utc("1904-02-29T23:59:59.999999"),
        parse_utc("2199-12-31T00:00:00.000001"),
    ],
    "DATE": [date(1904, 1, 1), date(2199, 12, 31)],
}


@pytest.mark.parametrize("mode", ["INSERT", "UPDATE", "INSERT_OR_UPDATE", "REPLACE"])
def test_write_round_trips_all_types(spark, make_table, mode):
    ddl = ", ".join(
        f"s{i} {data_type}, a{i} ARRAY<{data_type}>"
        for i, data_type in enumerate(SCALAR_VALUES_BY_TYPE)
    )
    spec = TableSpec("typed", f"k BIGINT, zero DOUBLE, {ddl}", ("k",))
    nulls = (None,) * (len(spec.columns) - 1)
    rows = [
        (
            0,
            -0.0,
            *[
                value
                for a, b in SCALAR_VALUES_BY_TYPE.values()
                for value in (a, [b, None, a, b])
            ],
        ),
        (
            1,
            0.0,
            *[value for _, b in SCALAR_VALUES_BY_TYPE.values() for value in (b, [])],
        ),
        (2, *nulls),
    ]
    table = make_table(
        spec, [] if mode == "INSERT" else [(key, *nulls) for key in range(3)]
    )
    write_changes(table, ChangeSet(frame(spark, spec.schema, rows * 2), mode))
    assert collect_multiset(table.read()) == make_multiset(*rows)


def test_composite_key_supports_all_scalar_types(spark, make_table):
    key_columns = [f"k{i}" for i in range(len(SCALAR_VALUES_BY_TYPE) + 1)]
    ddl = ", ".join(
        map(
            " ".join, zip(key_columns, [*SCALAR_VALUES_BY_TYPE, "BOOLEAN"], strict=True)
        )
    )
    key_to_delete = (*[first for first, _ in SCALAR_VALUES_BY_TYPE.values()], None)
    other_keys = [
        (*key_to_delete[:position], other_value, *key_to_delete[position + 1 :])
        for position, (_, other_value) in enumerate(
            [*SCALAR_VALUES_BY_TYPE.values(), (None, False)]
        )
    ]
    table = make_table(
        TableSpec("keyed", ddl, tuple(key_columns)), [key_to_delete, *other_keys]
    )
    write_changes(table, ChangeSet(frame(spark, ddl, [key_to_delete]), "DELETE"))
    assert collect_multiset(table.read()) == make_multiset(*other_keys)


@pytest.mark.parametrize(
    ("source", "target", "cases"),
    [
        (
            "BIGINT",
            "INT",
            {2**31 - 1: 2**31 - 1, 2**31: REJECTED, -(2**31) - 1: REJECTED},
        ),
        ("BIGINT", "DOUBLE", {3: 3.0}),
        ("BIGINT", "STRING", {3: REJECTED}),
        ("DOUBLE", "BIGINT", {1.0: REJECTED}),
        ("FLOAT", "DOUBLE", {0.5: 0.5}),
        ("DECIMAL(20,0)", "BIGINT", {Decimal(5): 5, Decimal(2**63): REJECTED}),
        ("DECIMAL(5,1)", "BIGINT", {Decimal("1.9"): REJECTED}),
        (
            "DECIMAL(38,9)",
            "DECIMAL(4,2)",
            {
                Decimal("-0.005"): Decimal("-0.01"),
                Decimal("99.994999999"): Decimal("99.99"),
                Decimal("99.995"): REJECTED,
            },
        ),
        ("STRING", "VARCHAR(2)", {"😀😀": "😀😀", "ab ": REJECTED, "": ""}),
        ("STRING", "BIGINT", {"1": REJECTED}),
        (
            "STRING",
            "DECIMAL(38,9)",
            {"+17.5": Decimal("17.5"), "-0": Decimal(0), str(MAX_DECIMAL): MAX_DECIMAL}
            | dict.fromkeys(
                ["", " 1", "1\n", "1.", ".5", "1e3", "١", "0.1234567891", "0" * 30],
                REJECTED,
            ),
        ),
        (
            "STRING",
            "DATE",
            {"2020-02-29": date(2020, 2, 29)}
            | dict.fromkeys(
                ["2021-02-29", "2021-2-1", "2021", "2021-01-01T00:00:00Z"], REJECTED
            ),
        ),
        (
            "STRING",
            "TIMESTAMP",
            {
                "2022-01-01T13:00:00+01:00": parse_utc("2022-01-01T12:00:00"),
                "1969-12-31T23:59:59.999999999Z": parse_utc(
                    "1969-12-31T23:59:59.999999"
                ),
                "2022-01-01T00:00:00.5-18:00": parse_utc("2022-01-01T18:00:00.5"),
            }
            | dict.fromkeys(
                [
                    "2022-01-01T12:00:00",
                    "2022-01-01 12:00:00Z",
                    "2022-01-01t12:00:00z",
                    "2022-01-01T12:00:00Z\n",
                    "2022-02-30T12:00:00Z",
                    "2022-01-01T24:00:00Z",
                    "2022-01-01T23:59:60Z",
                    "2022-01-01T12:00:00+18:01",
                    "2022-01-01T12:00:00+0100",
                    "2022-01-01T12:00:00.1234567891Z",
                ],
                REJECTED,
            ),
        ),
        (
            "TIMESTAMP_NTZ",
            "TIMESTAMP",
            {
                datetime(2021, 3, 14, 2, 30, 1, 5): parse_utc(
                    "2021-03-14T02:30:01.000005"
                ),
                datetime(1960, 1, 1, 23, 59, 59): parse_utc("1960-01-01T23:59:59"),
            },
        ),
        (
            "TIMESTAMP",
            "TIMESTAMP_NTZ",
            {parse_utc("2021-03-14T02:30:00"): datetime(2021, 3, 14, 2, 30)},
        ),
        (
            "ARRAY<BIGINT>",
            "ARRAY<INT>",
            {(): [], (2, None, 1): [2, None, 1], (1, 2**31): REJECTED},
        ),
        (
            "ARRAY<STRING>",
            "ARRAY<VARCHAR(1)>",
            {("a", None): ["a", None], ("a", "bc"): REJECTED},
        ),
        ("ARRAY<BIGINT>", "BIGINT", {(1,): REJECTED}),
    ],
)
def test_casts_valid_values_and_rejects_invalid_values(spark, source, target, cases):
    cases = {**cases, None: None}
    spec = TableSpec("converted", f"k INT, v {target}", ("k",))
    source_df = frame(spark, f"k INT, v {source}", enumerate(cases))
    changes = ChangeSet(source_df, "INSERT", unique_by=("k",))
    screening = Screening(frame(spark, spec.schema, []), changes, spec)
    expected = list(enumerate(cases.values()))
    assert collect_multiset(screening.table) == make_multiset(
        *[row for row in expected if row[1] is not REJECTED]
    )
    expected_rejected = [
        (key, "INVALID_VALUE", "v") for key, value in expected if value is REJECTED
    ]
    assert collect_multiset(screening.rejected.drop("v")) == make_multiset(
        *expected_rejected
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("kind", "value", "text"),
    [
        ("BOOLEAN", True, "true"),
        ("DECIMAL(38,9)", Decimal(0), "0.000000000"),
        ("DECIMAL(38,9)", Decimal("-1E-9"), "-0.000000001"),
        ("DOUBLE", 123.45, "123.45"),
        ("STRING", ' "a",\r\n\\{}\t', ' "a",\\r\\n\\{}\t'),
        ("BINARY", bytes(100), "A" * 134 + "=="),
        ("TIMESTAMP", parse_utc("2021-03-14T02:30:09"), "2021-03-14T02:30:09.000000Z"),
        (
            "TIMESTAMP",
            parse_utc("1904-12-31T23:59:59.99999"),
            "1904-12-31T23:59:59.999990Z",
        ),
        ("TIMESTAMP_NTZ", datetime(2021, 11, 7, 1, 30), "2021-11-07T01:30:00.000000Z"),
        ("DATE", date(1969, 5, 6), "1969-05-06"),
        ("ARRAY<STRING>", ["a\n", None, ""], "[a\\n,NULL,]"),
        ("ARRAY<BINARY>", [b"a"], "[YQ==]"),
        ("ARRAY<BIGINT>", [], "[]"),
        ("ARRAY<BIGINT>", None, "NULL"),
    ],
)
def test_report_serializes_values(spark, ansi, kind, value, text):
    with override_conf(spark, {"spark.sql.ansi.enabled": ansi}):
        changes = ChangeSet(
            frame(spark, f"k INT, V {kind}", [(1, value)]), "INSERT_OR_UPDATE"
        )
        assert collect_multiset(changes.report("t")) == make_multiset(
            f"insert_or_update(t{{k=1,V={text}}})"
        )


def test_parses_keys_from_log_lines(spark):
    # Synthetic log lines, most of them intentionally truncated or malformed.
    cases = [
        ("insert(t{k=5,v=x})", True, 5),
        ("insert_or_update(t{k=-007,v=to", False, -7),
        ("delete(t{[9]})", True, 9),
        ("delete(t{[9", False, None),
        ("update(t{k=12", False, None),
        (f"replace(t{{k={2**63},v=x}})", True, None),
        ("insert(t{kk=5,v=x})", True, None),
        (" insert(t{k=5,v=x})", False, None),
        ("INSERT(t{k=5,v=x})", False, None),
        ("insert(t{k=5,v=x})\n", False, 5),
    ]
    lines_df = frame(spark, "line STRING", [case[:1] for case in cases])
    line_col = F.col("line")
    parsed_df = lines_df.select(
        line_col, is_complete_line(line_col), parse_integer_key(line_col, "t", "k")
    )
    assert collect_multiset(parsed_df) == make_multiset(*cases)


def test_exact_sum_preserves_precision_and_returns_null_if_total_overflows(spark):
    rng, epsilon = random.Random(1), Decimal("1E-9")
    with localcontext(prec=60):
        groups = [
            [MAX_DECIMAL] * 5 + [-MAX_DECIMAL] * 4,
            [MAX_DECIMAL, epsilon],
            [-MAX_DECIMAL],
            [-MAX_DECIMAL, -epsilon],
        ]
        groups += [
            [MAX_DECIMAL, Decimal(10**14), -MAX_DECIMAL, epsilon],
            [Decimal(10**14), -epsilon],
        ]
        groups += [[Decimal(5 * 10**28)] * 2 + [-epsilon], [epsilon, -epsilon]]
        for _ in range(200):
            limit = 10 ** rng.choice([3, 23, 24, 38]) - 1
            groups.append([rng.randint(-limit, limit) * epsilon for _ in range(4)])
        expected_totals = [
            total if abs(total) <= MAX_DECIMAL else None for total in map(sum, groups)
        ]
    rows = [
        (group_id, amount)
        for group_id, group in enumerate(groups)
        for amount in (*group, None)
    ]
    amounts_df = frame(spark, "g INT, amount DECIMAL(38,9)", [*rows, (-1, None)])
    totals_df = amounts_df.groupBy("g").agg(exact_sum(F.col("amount")))
    assert collect_multiset(totals_df) == make_multiset(
        (-1, None), *enumerate(expected_totals)
    )


def test_to_utc_datetime_normalizes_timestamp_formats():
    timestamps = ["2022-01-01T13:00:00+01:00", "2022-01-01t12:00:00.0000009z"]
    assert set(map(to_utc_datetime, timestamps)) == {parse_utc("2022-01-01T12:00:00")}
