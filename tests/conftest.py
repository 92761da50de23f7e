"""Shared fixtures: one Spark session for all tests, and small temporary databases."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from rowferry import ParquetDatabase, TableSpec, Target, build_session
from tests.support import frame, override_conf


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a session in a non-UTC time zone with DST, to expose any time zone dependence."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.leafNodeDefaultParallelism": "3",
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    """Run a test twice: with automatic broadcast joins enabled and disabled."""
    threshold = "10MB" if request.param == "broadcast" else "-1"
    with override_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        yield


@pytest.fixture
def database(spark: SparkSession, tmp_path: Path) -> ParquetDatabase:
    return ParquetDatabase(spark, str(tmp_path / "tables"))


@pytest.fixture
def make_table(
    spark: SparkSession, database: ParquetDatabase, tmp_path: Path
) -> Callable:
    """Return a factory that creates a table from rows, as a target with report and failure logs."""

    def _make_table(spec: TableSpec, rows: Sequence[tuple] = ()) -> Target:
        database.create_table(spec)
        if rows:
            database.write_snapshot(spec.name, frame(spark, spec.schema, rows))
        log_dir = tmp_path / "logs" / spec.name
        return Target(
            database, spec.name, str(log_dir / "report"), str(log_dir / "failures")
        )

    return _make_table
