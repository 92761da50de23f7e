"""Tests for distributing the package to Spark executors."""

from __future__ import annotations

from functools import partial

from rowferry.llm import workers
from rowferry.session import run_concurrently


def test_concurrent_jobs_distribute_package_once(spark, monkeypatch):
    archive_name = "not-sent-before.zip"
    monkeypatch.setattr(workers, "_ARCHIVE", archive_name)
    run_concurrently(spark, *[partial(workers.distribute_package, spark)] * 6)
    assert (
        sum(file.endswith(archive_name) for file in spark.sparkContext.listFiles) == 1
    )
