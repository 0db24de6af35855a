"""Ranges of UTC hours, the unit in which batch jobs are scheduled, retried and backfilled."""

import re
from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta
from typing import Self

from pyspark.sql import Column

from siftwell.functions.times import timestamp_literal

ONE_HOUR = timedelta(hours=1)
ONE_DAY = timedelta(days=1)


def try_parse_day(text: str) -> date | None:
    """Parse a YYYYMMDD date, or return None if the text is invalid."""
    if not re.fullmatch(r"[0-9]{8}", text):
        return None
    try:
        return date.fromisoformat(text)
    except ValueError:
        return None


def format_day(day: date) -> str:
    """Format a date as YYYYMMDD, the name of its archive partition."""
    return day.isoformat().replace("-", "")


def _validate_utc_hour(timestamp: datetime) -> datetime:
    timestamp = (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )
    if timestamp.minute or timestamp.second or timestamp.microsecond:
        raise ValueError(f"{timestamp.isoformat()} is not on the hour")
    return timestamp


@dataclass(frozen=True)
class HourRange:
    """A range of hours from ``start`` (inclusive) to ``end`` (exclusive). Naive datetimes are treated as UTC."""

    start: datetime
    end: datetime

    def __post_init__(self) -> None:
        object.__setattr__(self, "start", _validate_utc_hour(self.start))
        object.__setattr__(self, "end", _validate_utc_hour(self.end))
        if self.start >= self.end:
            raise ValueError(f"the range {self} holds no hour")

    def __str__(self) -> str:
        return f"{self.start:%Y-%m-%dT%H}--{self.end:%Y-%m-%dT%H}"

    @classmethod
    def one_hour(cls, day: str, hour_of_day: int) -> Self:
        """Create a one-hour range from a YYYYMMDD date and an hour from 0 to 23."""
        parsed_day = try_parse_day(day)
        if parsed_day is None:
            raise ValueError(f"{day!r} is not a date of the form YYYYMMDD")
        if not 0 <= hour_of_day <= 23:
            raise ValueError(f"the hour of day must be from 0 to 23, not {hour_of_day}")
        start = datetime.combine(parsed_day, time(hour_of_day))
        return cls(start, start + ONE_HOUR)

    @classmethod
    def hour_before(cls, run_hour: datetime) -> Self:
        """Create the one-hour range that ends when an hourly run starts."""
        end = _validate_utc_hour(run_hour)
        return cls(end - ONE_HOUR, end)

    @classmethod
    def whole_days(cls, first_day: date, last_day: date) -> Self:
        """Create a range from the start of ``first_day`` to the end of ``last_day``."""
        return cls(
            datetime.combine(first_day, time()),
            datetime.combine(last_day, time()) + ONE_DAY,
        )

    @property
    def first_day(self) -> date:
        return self.start.date()

    @property
    def last_day(self) -> date:
        return (self.end - ONE_HOUR).date()

    def days(self) -> list[date]:
        """Return the days that overlap the range."""
        return [
            self.first_day + ONE_DAY * n
            for n in range((self.last_day - self.first_day).days + 1)
        ]

    def hours(self) -> list[datetime]:
        """Return the start time of each hour in the range."""
        return [
            self.start + ONE_HOUR * n
            for n in range((self.end - self.start) // ONE_HOUR)
        ]

    def touches(self, day: date) -> bool:
        """Check whether the day overlaps the range."""
        return self.first_day <= day <= self.last_day

    def within(self, first_day: date, last_day: date) -> Self:
        """Clip the range to the days from ``first_day`` to ``last_day``, inclusive."""
        bounds = self.whole_days(first_day, last_day)
        return type(self)(max(self.start, bounds.start), min(self.end, bounds.end))

    def holds(self, timestamp: Column) -> Column:
        """Check whether a timestamp column falls within the range."""
        return (timestamp >= timestamp_literal(self.start)) & (
            timestamp < timestamp_literal(self.end)
        )
