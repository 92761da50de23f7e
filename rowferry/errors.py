"""Exceptions that abort a job.

A row that the destination cannot accept does not raise: it is rejected and the job continues.
"""


class JobError(ValueError):
    """The job cannot run as configured. Nothing has been written."""


class UnwritableResult(JobError):
    """The query result has a column that no table can store."""


class UnreadableTimestamp(JobError):
    """The read timestamp is malformed, in the future or outside the retention period."""


class UnknownTable(JobError):
    """The table does not exist in the database."""


class IncompleteWriteError(RuntimeError):
    """A write finished without a success marker, so it will never be visible to readers."""


class ConcurrentWriteError(RuntimeError):
    """Two jobs wrote to a table concurrently, so its latest state is missing one job's changes."""
