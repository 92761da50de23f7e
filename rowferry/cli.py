"""Bulk changes to keyed tables.

A DATABASE is a folder of Parquet tables, or a local .json file that describes one of:

  {"root": FOLDER, "tables": [TABLE, ...]}
  {"namespace": CATALOG_NAMESPACE, "tables": [TABLE, ...]}
  {"jdbc": {"url": URL, "properties": {...}}, "tables": [TABLE, ...], "as_of": CLAUSE}

A TABLE is {"name": NAME, "ddl": COLUMNS, "key": [COLUMN, ...]}, with any further rules.
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys
from collections.abc import Sequence
from dataclasses import asdict
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from rowferry.errors import JobError
from rowferry.jobs.copy import CopyJob
from rowferry.model import TableSpec, WriteMode
from rowferry.plans import discover_jobs
from rowferry.session import build_session
from rowferry.sources.catalog import CatalogDatabase
from rowferry.sources.database import Database
from rowferry.sources.jdbc import JdbcDatabase
from rowferry.sources.jdbc_link import JdbcLink
from rowferry.sources.parquet import ParquetDatabase


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code. Rejected rows do not fail the job."""
    options = _build_parser().parse_args(argv)
    try:
        options.command(options)
    except (JobError, AnalysisException, json.JSONDecodeError) as error:
        print(f"rowferry: {error}", file=sys.stderr)
        return 1
    return 0


def open_database(spark: SparkSession, location: str) -> Database:
    """Open a database from a Parquet folder or a JSON config file."""
    if not location.endswith(".json"):
        return ParquetDatabase(spark, location)
    config = json.loads(Path(location).read_text(encoding="utf-8"))
    tables = [TableSpec.from_dict(table) for table in config.pop("tables", [])]
    if "jdbc" in config:
        return JdbcDatabase(spark, JdbcLink(**config.pop("jdbc")), tables, **config)
    database_cls = CatalogDatabase if "namespace" in config else ParquetDatabase
    return database_cls(spark, tables=tables, **config)


def _copy(options: argparse.Namespace) -> None:
    spark = _get_spark_session()
    write_run = CopyJob(
        source=open_database(spark, options.source),
        sql=options.sql,
        destination=open_database(spark, options.destination),
        table=options.table,
        mode=options.mode,
        read_timestamp=options.read_timestamp,
        report=options.report,
        failure_log=options.failure_log,
        dry_run=options.dry_run,
        order_by=tuple(options.order_by),
        job_id=options.job_id,
    ).run()
    if write_run and options.counts:
        print(json.dumps(asdict(write_run.counts())))


def _create_table(options: argparse.Namespace) -> None:
    spec = TableSpec.from_dict(json.loads(options.table))
    ParquetDatabase(_get_spark_session(), options.folder).create_table(
        spec, options.initial_rows
    )


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in sorted(discover_jobs().items()):
        print(f"{name}: {job.__doc__.splitlines()[0]}")


def _run_job(options: argparse.Namespace) -> None:
    if (job := discover_jobs().get(options.job)) is None:
        raise JobError(f"No ready-made job named {options.job}")
    job_kwargs = {"folder": options.destination} if options.destination else {}
    if job_kwargs and "folder" not in inspect.signature(job).parameters:
        raise JobError(f"The job {options.job} only reads, and has no destination")
    result_df = job(_get_spark_session(), options.data, **job_kwargs)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show()


def _get_spark_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "rowferry",
        description=__doc__,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    subparsers = parser.add_subparsers(required=True)

    copy_parser = subparsers.add_parser(
        "copy", help="apply a query's rows to a table by key"
    )
    copy_parser.set_defaults(command=_copy)
    copy_parser.add_argument("--source", required=True, metavar="DATABASE")
    copy_parser.add_argument(
        "--sql", required=True, help="for a delete, select exactly the key, in order"
    )
    copy_parser.add_argument("--destination", required=True, metavar="DATABASE")
    copy_parser.add_argument(
        "--table", required=True, help="an existing table of the destination"
    )
    copy_parser.add_argument(
        "--mode", required=True, choices=[mode.value for mode in WriteMode]
    )
    copy_parser.add_argument(
        "--read-timestamp", help="read the source as of this RFC 3339 time"
    )
    copy_parser.add_argument(
        "--report", metavar="FOLDER", help="gets one line per attempted change"
    )
    copy_parser.add_argument(
        "--failure-log", metavar="FOLDER", help="gets one line per failed change"
    )
    copy_parser.add_argument(
        "--dry-run", action="store_true", help="only write the report"
    )
    copy_parser.add_argument(
        "--order-by", nargs="+", default=[], help="columns that rank repeats"
    )
    copy_parser.add_argument(
        "--job-id", help="makes the job safe to run again after a stop"
    )
    copy_parser.add_argument(
        "--counts", action="store_true", help="print how the changes ended, as JSON"
    )

    create_parser = subparsers.add_parser(
        "create-table", help="add a keyed table to a Parquet database"
    )
    create_parser.set_defaults(command=_create_table)
    create_parser.add_argument("folder")
    create_parser.add_argument(
        "table", metavar="TABLE", help="its definition, as JSON text"
    )
    create_parser.add_argument(
        "--initial-rows", metavar="PATH", help="Parquet data to start from"
    )

    subparsers.add_parser("jobs", help="list the ready-made jobs").set_defaults(
        command=_list_jobs
    )

    run_parser = subparsers.add_parser("run", help="run a ready-made job")
    run_parser.set_defaults(command=_run_job)
    run_parser.add_argument("job")
    run_parser.add_argument(
        "--data", required=True, metavar="FOLDER", help="the job's Parquet tables"
    )
    run_parser.add_argument(
        "--destination", metavar="FOLDER", help="keeps the tables and logs it writes"
    )
    run_parser.add_argument(
        "--output", metavar="PATH", help="a new path for the result"
    )
    return parser
