"""RFC 3339 parsing and formatting, and UTC arithmetic, all independent of the session time zone."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.errors import JobError, UnreadableTimestamp

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# RFC 3339 timestamp components. Offsets are limited to 18 hours, the maximum Spark supports.
_DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,9})?"
_OFFSET = r"(?:Z|[+-](?:(?:0[0-9]|1[0-7]):[0-5][0-9]|18:00))"
_TIMESTAMP = f"{_DATE}T{_TIME}{_OFFSET}"


def to_utc_datetime(moment: str | datetime) -> datetime:
    """Convert a job option, given as an RFC 3339 string or a timezone-aware datetime, to UTC."""
    if isinstance(moment, datetime):
        if moment.tzinfo is None:
            raise UnreadableTimestamp(f"Timestamp has no time zone: {moment}")
        return moment.astimezone(UTC)
    if not re.fullmatch(_TIMESTAMP, moment.upper()):
        raise UnreadableTimestamp(f"Not an RFC 3339 timestamp: {moment!r}")
    try:
        return datetime.fromisoformat(moment.upper()).astimezone(UTC)
    except (ValueError, OverflowError) as error:
        raise UnreadableTimestamp(f"No such date: {moment!r}") from error


def instant(moment: str | datetime) -> Column:
    """Return a timestamp literal."""
    return F.timestamp_micros(F.lit((to_utc_datetime(moment) - EPOCH) // MICROSECOND))


def parse_timestamp(text: Column) -> Column:
    """Parse a strict RFC 3339 timestamp, truncated to microseconds; null for any other string."""
    return F.when(text.rlike(rf"\A{_TIMESTAMP}\z"), text.try_cast("timestamp"))


def parse_date(text: Column) -> Column:
    """Parse a ``YYYY-MM-DD`` date; null for any other string."""
    return F.when(text.rlike(rf"\A{_DATE}\z"), text.try_cast("date"))


def ntz_to_utc_timestamp(timestamp_ntz: Column) -> Column:
    """Convert a ``TIMESTAMP_NTZ`` to a timestamp, interpreting it as UTC."""
    days = F.unix_date(timestamp_ntz.cast("date")).cast("bigint")
    minutes = (days * 24 + F.hour(timestamp_ntz)) * 60 + F.minute(timestamp_ntz)
    micros = (F.date_part(F.lit("second"), timestamp_ntz) * 1_000_000).cast("bigint")
    return F.timestamp_micros(minutes * (MINUTE // MICROSECOND) + micros)


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timestamp to a ``TIMESTAMP_NTZ`` holding its UTC wall-clock time."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01'")
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), epoch)


def format_timestamp(timestamp: Column) -> Column:
    """Format a timestamp in UTC with microsecond precision, e.g. ``2021-05-06T07:08:09.000000Z``."""
    micros = F.unix_micros(timestamp)
    parts = [
        F.date_from_unix_date(period_index(timestamp, DAY).cast("int")).cast("string")
    ]
    unit_pairs = pairwise(
        unit // MICROSECOND for unit in (DAY, HOUR, MINUTE, SECOND, MICROSECOND)
    )
    for separator, (parent_unit, unit) in zip("T::.", unit_pairs, strict=True):
        digits = F.call_function("div", F.pmod(micros, parent_unit), F.lit(unit)).cast(
            "string"
        )
        parts += [F.lit(separator), F.lpad(digits, 6 if unit == 1 else 2, "0")]
    return F.concat(*parts, F.lit("Z"))


def period_index(
    timestamp: Column, period: timedelta, origin: datetime = EPOCH
) -> Column:
    """Return the index of the period containing the timestamp; negative before the origin."""
    elapsed_micros = F.unix_micros(timestamp) - (origin - EPOCH) // MICROSECOND
    period_micros = F.lit(period // MICROSECOND)
    return F.call_function(
        "div", elapsed_micros - F.pmod(elapsed_micros, period_micros), period_micros
    )


def period_start(index: Column, period: timedelta, origin: datetime = EPOCH) -> Column:
    """Return the start timestamp of the period with the given index."""
    offset_micros = index.cast("bigint") * (period // MICROSECOND)
    return F.timestamp_micros(offset_micros + (origin - EPOCH) // MICROSECOND)


def previous_instant(timestamp: Column) -> Column:
    """Subtract one microsecond, giving the last instant before a commit at this time is visible."""
    return F.timestamp_micros(F.unix_micros(timestamp) - 1)


@dataclass(frozen=True)
class TimeGrid:
    """Evenly spaced timestamps (ticks), indexed from 0."""

    first: datetime
    step: timedelta
    count: int

    def __post_init__(self) -> None:
        if self.count < 1:
            raise JobError(f"A time series has at least one step, not {self.count}")

    @classmethod
    def spanning(
        cls, first: str | datetime, last: str | datetime, step: timedelta
    ) -> TimeGrid:
        """Create a grid from ``first`` to ``last``, inclusive."""
        start = to_utc_datetime(first)
        return cls(start, step, (to_utc_datetime(last) - start) // step + 1)

    @classmethod
    def periods_in(
        cls, start: str | datetime, end: str | datetime, step: timedelta
    ) -> TimeGrid:
        """Create a grid of the start times of all complete periods between ``start`` and ``end``."""
        return cls.spanning(start, to_utc_datetime(end) - step, step)

    def at(self, tick: int) -> datetime:
        """Return the datetime of a single tick."""
        return self.first + tick * self.step

    def time_of(self, tick: Column) -> Column:
        """Convert a column of tick indexes to timestamps."""
        return period_start(tick, self.step, self.first)

    def floor(self, timestamp: Column) -> Column:
        """Return the last tick at or before the timestamp, without clamping to the grid's bounds."""
        return period_index(timestamp, self.step, self.first)

    def first_to_see(self, commit_timestamp: Column) -> Column:
        """Return the first tick at which a commit is visible; 0 if it predates the grid."""
        return F.greatest(self.floor(previous_instant(commit_timestamp)) + 1, F.lit(0))

    def frame(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per tick, in the ``_tick`` column."""
        return spark.range(self.count).toDF("_tick")
