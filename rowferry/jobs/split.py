"""Split data into independently readable partitions, by key range or by shard."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowferry.errors import JobError
from rowferry.jobs.family import TableGroup
from rowferry.operators.joins import skew_aware_join
from rowferry.operators.ranges import KeyRanges
from rowferry.session import run_concurrently
from rowferry.sources.database import Database
from rowferry.sources.files import OutputFolder, generate_label

_SHARD_COLUMN = "_shard"


def extract_ranges(df: DataFrame, ranges: KeyRanges, output_dir: str) -> DataFrame:
    """Write each key range to its own ``_range_no=N`` partition in one scan, and read them back."""
    labelled_df = df.withColumn("_range_no", ranges.number())
    writer = labelled_df.write.partitionBy("_range_no")
    output = OutputFolder(df.sparkSession, output_dir).write_once(
        generate_label(), writer.parquet
    )
    return df.sparkSession.read.schema(labelled_df.schema).parquet(output.path)


def extract_range(
    df: DataFrame, ranges: KeyRanges, range_no: int, output_dir: str
) -> DataFrame:
    """Write a single key range, unless it has already been written, and read it back."""
    writer = df.where(ranges.contains(range_no)).write
    output = OutputFolder(df.sparkSession, output_dir).write_once(
        f"range-{range_no}", writer.parquet
    )
    return df.sparkSession.read.schema(df.schema).parquet(output.path)


@dataclass(frozen=True)
class ShardedDatabase:
    """A group of related tables, sharded by a string column of the parent table.

    Child rows are co-located with their parent. Orphan rows and parents with a null shard key go
    to the ``None`` shard. Each shard has its own partition directory in each table, named by a
    hash of the shard key so that any value is safe on any file system.

    Attributes:
        source: the database to shard.
        family: the parent and child tables to shard.
        column: the shard key column of the parent table.
        root: the output directory.
    """

    source: Database
    family: TableGroup
    column: str
    root: str

    def write(self) -> None:
        """Write all shards, reading each table once, and verify the written row counts."""
        tables = self.source.read_together(self.family.tables)
        parent_df = tables[self.family.parent].withColumn(
            _SHARD_COLUMN, _shard_dir_name(F.col(self.column))
        )
        join_key = self.family.id_column

        def write_table(table: str) -> None:
            df = tables[table]
            is_parent = table == self.family.parent
            sharded_df = (
                parent_df
                if is_parent
                else skew_aware_join(
                    df, parent_df.select(join_key, _SHARD_COLUMN), [join_key]
                )
            )
            # Don't repartition by shard, so that a large shard is written by many tasks.
            writer = sharded_df.write.partitionBy(_SHARD_COLUMN)
            self._folder(table).write_once(generate_label(), writer.parquet)
            expected, actual = run_concurrently(
                df.sparkSession, df.count, self._all(table).count
            )
            if actual != expected:
                raise RuntimeError(
                    f"Table {table} has {expected} rows, but its shards {actual}"
                )

        run_concurrently(
            self.source.spark, *[partial(write_table, table) for table in tables]
        )

    def read(self, shard: str | None, table: str) -> DataFrame:
        """Read one table of one shard. Partition pruning skips the files of all other shards."""
        shard_dir = _shard_dir_name(F.lit(shard).cast("string"))
        return (
            self._all(table)
            .where(F.col(_SHARD_COLUMN).eqNullSafe(shard_dir))
            .drop(_SHARD_COLUMN)
        )

    def counts(self) -> DataFrame:
        """Return the ``row_count`` and distinct ``parent_count`` per shard and ``table_name``."""
        join_key = self.family.id_column
        key_dfs = [
            self._all(table).select(
                _SHARD_COLUMN, F.lit(table).alias("table_name"), join_key
            )
            for table in self.family.tables
        ]
        counts_df = (
            reduce(DataFrame.union, key_dfs)
            .groupBy(_SHARD_COLUMN, "table_name")
            .agg(
                F.count("*").alias("row_count"),
                F.count_distinct(join_key).alias("parent_count"),
            )
        )
        shard_names = (
            self._all(self.family.parent).select(_SHARD_COLUMN, self.column).distinct()
        )
        joined_df = counts_df.join(shard_names, _SHARD_COLUMN, "left")
        return joined_df.select(self.column, "table_name", "row_count", "parent_count")

    def _folder(self, table: str) -> OutputFolder:
        return OutputFolder(self.source.spark, f"{self.root}/{table}")

    def _all(self, table: str) -> DataFrame:
        if (output := self._folder(table).newest()) is None:
            raise JobError(f"Table {table} has not been split into {self.root}")
        schema = StructType(list(self.source.spec(table).schema)).add(
            _SHARD_COLUMN, "string"
        )
        return self.source.spark.read.schema(schema).parquet(output.path)


def _shard_dir_name(shard: Column) -> Column:
    return F.sha2(shard, 256)
