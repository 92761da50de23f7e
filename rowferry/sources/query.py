"""Run SQL queries against a consistent snapshot of a database."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from rowferry.plan_facts import is_provably_distinct, parse_query_metadata
from rowferry.sources.database import Database


def iter_referenced_tables(source: Database, sql: str) -> Iterator[str]:
    """Yield the source tables that a query reads. Parsing is deferred until iteration starts."""
    yield from map(
        source.resolve,
        parse_query_metadata(source.spark, normalize_subquery(sql)).tables,
    )


def normalize_subquery(sql: str) -> str:
    """Strip surrounding whitespace and a trailing semicolon so the query can be a subquery."""
    return sql.strip().removesuffix(";")


class SourceQuery:
    """A Spark SQL query that reads all its tables as of the same timestamp: now, or ``at``.

    The query can only access the source's tables, and the session's views are not modified.

    Attributes:
        rows: The lazily evaluated result. An unaliased constant gets an empty column name.
    """

    def __init__(
        self, source: Database, sql: str, at: str | datetime | None = None
    ) -> None:
        self._source = source
        self._sql = normalize_subquery(sql)
        metadata = parse_query_metadata(source.spark, self._sql)
        self._tables = source.read_together(
            map(source.resolve, sorted(metadata.tables)), at
        )
        self.rows = self._run_over(self._tables)
        if metadata.unnamed_constants or metadata.starred_constants:
            generated_names = metadata.starred_constants
            column_names = [
                "" if name.lower() in generated_names else name
                for name in self.rows.columns
            ]
            for position in metadata.unnamed_constants:
                column_names[position] = ""
            self.rows = self.rows.toDF(*column_names)

    def is_unique_by(self, columns: Sequence[str]) -> bool:
        """Return whether the source tables' keys prove that the result is unique on ``columns``.

        Each table is deduplicated by its key so that Spark can infer uniqueness through joins and
        aggregations. The resulting plan is only inspected, never executed.
        """
        requested_cols = sorted(name.lower() for name in columns)
        matched_cols = [
            name for name in self.rows.columns if name.lower() in requested_cols
        ]
        if sorted(name.lower() for name in matched_cols) != requested_cols:
            return False
        specs = {name: self._source.find_spec(name) for name in self._tables}
        deduplicated_tables = {
            name: df.dropDuplicates(list(specs[name].key)) if specs[name] else df
            for name, df in self._tables.items()
        }
        return is_provably_distinct(
            self._run_over(deduplicated_tables).select(*matched_cols)
        )

    def _run_over(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        if not tables:
            return self._source.spark.sql(self._sql)
        table_args = {f"table_{index}": df for index, df in enumerate(tables.values())}
        ctes = [
            f"`{name}` AS (TABLE {{table_{index}}})"
            for index, name in enumerate(tables)
        ]
        escaped_sql = self._sql.replace("{", "{{").replace("}", "}}")
        return self._source.spark.sql(
            f"WITH {', '.join(ctes)} (\n{escaped_sql}\n)", **table_args
        )
