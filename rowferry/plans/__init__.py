"""Built-in jobs for an accounts database and its drifted copy.

Every job takes a Spark session and a directory of Parquet tables, laid out as in
`rowferry.plans.tables`, and returns a DataFrame. The input directory is read-only: jobs write to
the `Workspace` at their ``folder`` argument, which retains the output of earlier jobs, or to a new
workspace if none is given. Where a result can be specified exactly, ``sql/<job>.sql`` provides an
independent DuckDB reference query that the tests compare the job against.
"""

import inspect
from collections.abc import Callable
from importlib import import_module
from importlib.resources import files
from pkgutil import iter_modules

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return every job in this package, keyed by name."""
    modules = [
        import_module(f"{__name__}.{module_info.name}")
        for module_info in iter_modules(__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, _is_job)
        if not name.startswith("_")
    }


def get_expected_sql(job_name: str) -> str | None:
    """Return the DuckDB reference query for a job, or None if it has none."""
    sql_file = files(__name__) / "sql" / f"{job_name}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member):
        return False
    signature = inspect.signature(member, eval_str=True)
    has_job_parameters = list(signature.parameters)[:2] == ["spark", "data_dir"]
    return has_job_parameters and signature.return_annotation is DataFrame
