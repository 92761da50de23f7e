"""Test helpers for exact, order-independent comparison of query results."""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def get_data_folder(name: str) -> str:
    """Return the path of the named dataset directory under ``TEST_DATA_DIR``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def parse_utc(text: str) -> datetime:
    """Parse an ISO 8601 timestamp without an offset as UTC."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def frame(
    spark: SparkSession, schema: str | StructType, rows: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame from rows, using Arrow to avoid starting a Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_multiset(df: DataFrame) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return _arrow_to_multiset(df.toDF(*map(str, range(len(df.columns)))).toArrow())


def collect_dicts(df: DataFrame) -> list[dict[str, Any]]:
    """Collect the rows as dictionaries, in the order Spark returns them."""
    return df.toArrow().to_pylist()


def make_multiset(*rows: Any) -> Counter:
    """Build a multiset from tuples or scalars for comparison with `collect_multiset`."""
    return Counter(
        _to_comparable(row if isinstance(row, tuple) else (row,)) for row in rows
    )


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        source_path = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{source_path}'")
    return connection


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same columns, types and rows as a DuckDB query result."""
    with connect_duckdb(data_dir) as connection:
        expected = pa.table(connection.sql(sql))
    actual = df.toArrow()
    assert _columns(actual) == _columns(expected)
    actual_rows = _arrow_to_multiset(actual)
    expected_rows = _arrow_to_multiset(expected)
    assert (
        not actual_rows - expected_rows
    ), f"unexpected rows, such as {list(actual_rows - expected_rows)[:3]}"
    assert (
        not expected_rows - actual_rows
    ), f"missing rows, such as {list(expected_rows - actual_rows)[:3]}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the query's initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def override_conf(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, _get_type_name(field.type)) for field in table.schema]


def _get_type_name(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list<{_get_type_name(data_type.value_type)}>"
    if pa.types.is_timestamp(data_type):
        return "instant" if data_type.tz else "wall clock"
    return str(data_type)


def _arrow_to_multiset(table: pa.Table) -> Counter:
    return Counter(
        map(
            _to_comparable,
            zip(*[column.to_pylist() for column in table.columns], strict=True),
        )
    )


def _to_comparable(value: Any) -> Any:
    """Convert a value to a hashable form in which NaN equals itself and -0.0 differs from 0.0."""
    if isinstance(value, list | tuple):
        return tuple(map(_to_comparable, value))
    return repr(value) if isinstance(value, float) else value
