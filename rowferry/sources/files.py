"""Append-only output directories on any Hadoop-compatible file system.

Nothing is ever overwritten. Each write attempt gets a new directory, and readers only see the
directories that contain Spark's ``_SUCCESS`` marker.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from rowferry.errors import JobError, IncompleteWriteError
from rowferry.functions.times import MICROSECOND

_LABEL_PATTERN = r"[A-Za-z0-9_.-]+"
_OUTPUT_NAME_PATTERN = re.compile(
    rf"(?P<at>[0-9]{{8}}T[0-9.]{{13}}Z)_(?P<label>{_LABEL_PATTERN})_[0-9a-f]{{8}}"
)


class HadoopPath:
    """A file or directory, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self) -> str:
        """Returns the fully qualified path, which resolves the same in any process or catalog."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Returns whether the path exists."""
        return self._system.exists(self._path)

    def names(self) -> list[str]:
        """Returns the directory's entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._system.listStatus(self._path)
        ]

    def read_text(self) -> str:
        """Reads a small file as text."""
        with closing(self._system.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, text: str) -> None:
        """Writes a small text file, failing if it already exists."""
        self.create_bytes(text.encode())

    def create_bytes(self, content: bytes) -> None:
        """Writes a small binary file, failing if it already exists."""
        with closing(self._system.create(self._path, False)) as stream:
            stream.write(content)


@dataclass(frozen=True, order=True)
class WriteAttempt:
    """A single write attempt: its logical timestamp, writer label and output path."""

    at: datetime
    label: str
    path: str


class OutputFolder:
    """A directory of write attempts for one table, log or staging area."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path.rstrip("/")

    def finished(
        self, predicate: Callable[[WriteAttempt], bool] | None = None
    ) -> Iterator[WriteAttempt]:
        """Yields the committed writes, newest first, optionally filtered by ``predicate``."""
        matches = map(
            _OUTPUT_NAME_PATTERN.fullmatch, HadoopPath(self._spark, self._path).names()
        )
        attempts = [
            WriteAttempt(
                datetime.fromisoformat(match["at"]),
                match["label"],
                f"{self._path}/{match[0]}",
            )
            for match in matches
            if match
        ]
        for attempt in sorted(filter(predicate, attempts), reverse=True):
            if self._is_finished(attempt):
                yield attempt

    def newest(self, until: datetime | None = None) -> WriteAttempt | None:
        """Returns the latest committed write, at or before ``until`` if given."""
        return next(
            self.finished(lambda attempt: until is None or attempt.at <= until), None
        )

    def find(self, label: str) -> WriteAttempt | None:
        """Returns the committed write with the given label, if any."""
        return next(self.finished(lambda attempt: attempt.label == label), None)

    def write_once(
        self, label: str, write_fn: Callable[[str], None], at: datetime | None = None
    ) -> WriteAttempt:
        """Calls ``write_fn`` with a new path, unless a write with this label is already committed.

        The write's timestamp defaults to now. If given, ``at`` must be after all committed writes.
        """
        if existing := self.find(validate_label(label)):
            return existing
        latest = self.newest()
        min_timestamp = (
            latest.at + MICROSECOND if latest else datetime.min.replace(tzinfo=UTC)
        )
        at = at.astimezone(UTC) if at else max(datetime.now(UTC), min_timestamp)
        if at < min_timestamp:
            raise JobError(
                f"{self._path} already has a write at or after {at.isoformat()}"
            )
        dir_name = f"{at:%Y%m%dT%H%M%S.%f}Z_{label}_{uuid.uuid4().hex[:8]}"
        attempt = WriteAttempt(at, label, f"{self._path}/{dir_name}")
        write_fn(attempt.path)
        if not self._is_finished(attempt):
            raise IncompleteWriteError(
                f"The output committer left no _SUCCESS mark in {attempt.path}"
            )
        return attempt

    def _is_finished(self, attempt: WriteAttempt) -> bool:
        return HadoopPath(self._spark, f"{attempt.path}/_SUCCESS").exists()


def generate_label() -> str:
    """Generates a random label for a write that will not be restarted."""
    return uuid.uuid4().hex


def validate_label(label: str) -> str:
    """Validates that a job ID or other label is safe to use in a directory name, and returns it."""
    if not re.fullmatch(_LABEL_PATTERN, label) or not label[0].isalnum():
        raise JobError(
            f"A job id is a letter or digit, then more of those or '_.-': {label!r}"
        )
    return label
