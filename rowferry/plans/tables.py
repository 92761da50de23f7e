"""Table specs for the built-in jobs."""

from __future__ import annotations

from dataclasses import replace

from rowferry.model import History, TableSpec

RETAINED_FROM = "2021-12-28T00:00:00Z"
RETAINED_UNTIL = "2022-01-04T00:00:00Z"

SOURCE_ROWS = TableSpec(
    "source_rows",
    """row_key BIGINT NOT NULL, row_value STRING, owner_id BIGINT, amount DECIMAL(38,9),
    row_state STRING, commit_ts TIMESTAMP NOT NULL""",
    key=("row_key",),
    history=History(
        "source_versions", retained_from=RETAINED_FROM, retained_until=RETAINED_UNTIL
    ),
)

SOURCE_VERSIONS_DDL = (
    f"{SOURCE_ROWS.ddl}, is_deleted BOOLEAN, txn_tag STRING, arrived_at TIMESTAMP"
)

# Running balances. The data directory contains only the change feed for this table.
BALANCES = replace(
    SOURCE_ROWS,
    name="balances",
    history=History(
        "balance_versions", retained_from=RETAINED_FROM, retained_until=RETAINED_UNTIL
    ),
)

DEST_ROWS = TableSpec(
    "dest_rows",
    """row_key BIGINT NOT NULL, row_value STRING, owner_id BIGINT, amount DECIMAL(38,9),
    row_state STRING, commit_ts TIMESTAMP, dest_note STRING""",
    key=("row_key",),
)

# Destination spec for loads of unvalidated input: row_value is limited to 200 code points.
CONSTRAINED_DEST_ROWS = replace(
    DEST_ROWS, ddl=DEST_ROWS.ddl.replace("row_value STRING", "row_value VARCHAR(200)")
)

OWNERS = TableSpec(
    "owners",
    """owner_id BIGINT NOT NULL, owner_name STRING, home_zone STRING, contact STRING,
    closed_on DATE, parent_id BIGINT, merged_into BIGINT""",
    key=("owner_id",),
    history=History(
        "owner_versions", retained_from=RETAINED_FROM, retained_until=RETAINED_UNTIL
    ),
)

SOURCE_ENTRIES = TableSpec(
    "source_entries",
    """owner_id BIGINT NOT NULL, book STRING, entry_no BIGINT, quantity BIGINT, memo STRING,
    posted_on DATE""",
    key=("owner_id", "book", "entry_no"),
)

DEST_ENTRIES = SOURCE_ENTRIES.renamed("dest_entries")

TYPED_ROWS = TableSpec(
    "typed_rows",
    """typed_id BIGINT NOT NULL, boolean_col BOOLEAN, int64_col BIGINT, numeric_col DECIMAL(38,9),
    float64_col DOUBLE, string_col STRING, json_col STRING, bytes_col BINARY,
    timestamp_col TIMESTAMP, date_col DATE, null_col BOOLEAN, boolean_array ARRAY<BOOLEAN>,
    int64_array ARRAY<BIGINT>, numeric_array ARRAY<DECIMAL(38,9)>, float64_array ARRAY<DOUBLE>,
    string_array ARRAY<STRING>, json_array ARRAY<STRING>, bytes_array ARRAY<BINARY>,
    timestamp_array ARRAY<TIMESTAMP>, date_array ARRAY<DATE>""",
    key=("typed_id",),
    json=("json_col", "json_array"),
)

# A table whose composite key has one column of each supported key type.
TYPED_KEYS = TableSpec(
    "typed_keys",
    """boolean_col BOOLEAN, int64_col BIGINT, numeric_col DECIMAL(38,9), float64_col DOUBLE,
    string_col STRING, bytes_col BINARY, timestamp_col TIMESTAMP, date_col DATE, null_col BOOLEAN,
    typed_id BIGINT""",
    key=(
        "boolean_col",
        "int64_col",
        "numeric_col",
        "float64_col",
        "string_col",
        "bytes_col",
        "timestamp_col",
        "date_col",
        "null_col",
    ),
)

STAGED_ROWS = TableSpec(
    "staged_rows",
    """stage_id BIGINT NOT NULL, row_key BIGINT, row_value STRING, amount_text STRING,
    time_text STRING, json_text STRING, write_mode STRING""",
    key=("stage_id",),
)

PURGE_REQUESTS = TableSpec(
    "purge_requests",
    """request_id BIGINT NOT NULL, holder_id BIGINT, ledger STRING, seq_no BIGINT,
    requested_at TIMESTAMP""",
    key=("request_id",),
)

RESTORE_REQUESTS = TableSpec(
    "restore_requests",
    "request_id BIGINT NOT NULL, row_key BIGINT, read_timestamp STRING",
    key=("request_id",),
)

ORDERS = TableSpec(
    "orders",
    """o_orderkey BIGINT NOT NULL, o_custkey BIGINT, o_orderstatus STRING, o_totalprice DOUBLE,
    o_orderdate TIMESTAMP_NTZ, o_orderpriority STRING""",
    key=("o_orderkey",),
)

# Tables without a primary key, such as the change feeds and log_lines, are read without a spec.
KEYED_TABLES = (
    SOURCE_ROWS,
    DEST_ROWS,
    OWNERS,
    SOURCE_ENTRIES,
    DEST_ENTRIES,
    TYPED_ROWS,
    STAGED_ROWS,
    PURGE_REQUESTS,
    RESTORE_REQUESTS,
    ORDERS,
)
