"""Make the package importable in the executors' Python workers."""

from __future__ import annotations

import io
import zipfile
from pathlib import Path
from threading import Lock

from pyspark.sql import SparkSession

import rowferry
from rowferry.scratch import new_scratch_path
from rowferry.sources.files import HadoopPath

_ARCHIVE = "rowferry-workers.zip"
# Spark rejects a second file with the same name, so concurrent jobs must not both upload it.
_DISTRIBUTION_LOCK = Lock()


def distribute_package(spark: SparkSession) -> None:
    """Ship the package to the executors, once per application."""
    with _DISTRIBUTION_LOCK:
        if not any(file.endswith(_ARCHIVE) for file in spark.sparkContext.listFiles):
            _upload_archive(spark)


def _upload_archive(spark: SparkSession) -> None:
    package_dir = Path(rowferry.__file__).parent
    if not package_dir.is_dir():
        # The package was imported from an archive that spark-submit has already distributed.
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.write(module_path, module_path.relative_to(package_dir.parent))
    archive_path = HadoopPath(spark, f"{new_scratch_path(spark)}/{_ARCHIVE}")
    archive_path.create_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(archive_path.absolute())
