"""UTC time arithmetic. It operates on epoch values, so results are independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Durations in seconds.
MINUTE = 60
HOUR = 3600
DAY = 86400

MICROS_PER_SECOND = 1_000_000

# Inclusive epoch millisecond bounds for the years 1 to 9999.
MIN_EPOCH_MILLIS = -62_135_596_800_000
MAX_EPOCH_MILLIS = 253_402_300_799_999

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

_RFC_3339 = r"\A(?!0000)\d{4}-\d\d-\d\d[Tt]\d\d:\d\d:\d\d(?:\.\d+)?(?:[Zz]|[+-](?:[01]\d|2[0-3]):[0-5]\d)\z"


def epoch_millis(moment: datetime) -> int:
    """Convert a timezone-aware datetime to epoch milliseconds."""
    return (moment - _EPOCH) // timedelta(milliseconds=1)


def timestamp_literal(moment: datetime) -> Column:
    """Build a timestamp literal from a timezone-aware datetime."""
    return F.timestamp_micros(F.lit((moment - _EPOCH) // timedelta(microseconds=1)))


def is_epoch_millis(number: Column) -> Column:
    """Check whether an epoch millisecond value falls within the years 1 to 9999."""
    return number.between(MIN_EPOCH_MILLIS, MAX_EPOCH_MILLIS)


def _floor_divide(number: Column, divisor: int) -> Column:
    return F.call_function(
        "div", number - F.pmod(number, F.lit(divisor)), F.lit(divisor)
    )


def period_number(moment: Column | str, seconds: int) -> Column:
    """Return the index, counted from the epoch, of the period of the given length that contains the timestamp."""
    return _floor_divide(F.unix_micros(moment), seconds * MICROS_PER_SECOND)


def period_start(moment: Column | str, seconds: int) -> Column:
    """Floor a timestamp to the start of its epoch-aligned period of the given length."""
    micros = F.unix_micros(moment)
    return F.timestamp_micros(
        micros - F.pmod(micros, F.lit(seconds * MICROS_PER_SECOND))
    )


def add_seconds(moment: Column | str, seconds: Column | int) -> Column:
    """Add elapsed seconds to a timestamp. Negative values subtract."""
    return F.timestamp_micros(
        F.unix_micros(moment) + F.lit(seconds).cast("bigint") * MICROS_PER_SECOND
    )


def utc_date(moment: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_number(moment, DAY).cast("int"))


def hour_of_day(moment: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return F.pmod(period_number(moment, HOUR), F.lit(24))


def _pad_two_digits(number: Column) -> Column:
    return F.lpad(number.cast("string"), 2, "0")


def day_label(moment: Column | str) -> Column:
    """Format a timestamp as YYYYMMDD."""
    return F.replace(utc_date(moment).cast("string"), F.lit("-"), F.lit(""))


def hour_label(moment: Column | str) -> Column:
    """Format a timestamp as YYYY-MM-DD-HH, which sorts chronologically."""
    return F.concat(
        utc_date(moment).cast("string"),
        F.lit("-"),
        _pad_two_digits(hour_of_day(moment)),
    )


def clock_label(moment: Column | str, with_seconds: bool = False) -> Column:
    """Format a timestamp as HHMM, or HHMMSS if ``with_seconds`` is set."""
    units = (MINUTE, 1) if with_seconds else (MINUTE,)
    parts = [
        hour_of_day(moment),
        *(F.pmod(period_number(moment, unit), F.lit(60)) for unit in units),
    ]
    return F.concat(*map(_pad_two_digits, parts))


def _parse_utc(text: Column) -> Column:
    # Spark accepts year 0, which is invalid elsewhere. Strip that year so the value fails to parse.
    return F.replace(F.concat(text, F.lit("Z")), F.lit("0000-")).try_cast("timestamp")


def parse_day_and_clock(day: Column | str, time_of_day: Column | str) -> Column:
    """Parse ``day_label`` and ``clock_label`` values into a timestamp; null if invalid."""
    labels = F.concat(day, F.lit("/"), F.rpad(time_of_day, 6, "0"))
    return _parse_utc(
        F.regexp_replace(
            labels, r"\A(\d{4})(\d\d)(\d\d)/(\d\d)(\d\d)(\d\d)\z", "$1-$2-$3T$4:$5:$6"
        )
    )


def parse_hour_label(label: Column | str) -> Column:
    """Parse YYYY-MM-DD-HH or YYYY/MM/DD/HH into a timestamp; null if invalid."""
    day_and_hour = F.overlay(F.replace(label, F.lit("/"), F.lit("-")), F.lit("T"), 11)
    return _parse_utc(F.concat(day_and_hour, F.lit(":00:00")))


def parse_rfc3339(text: Column) -> Column:
    """Parse an RFC 3339 timestamp, truncated to microseconds; null for any other input.

    A plain cast would also accept bare dates and times without a time zone, and reject offsets beyond 18 hours.
    """
    upper = F.upper(text)
    local_time = F.concat(F.left(upper, F.length(text) - 6), F.lit("Z")).try_cast(
        "timestamp"
    )
    offset = (
        F.substring(text, -5, 2).try_cast("int") * HOUR
        + F.substring(text, -2, 2).try_cast("int") * MINUTE
    )
    return F.when(
        text.rlike(_RFC_3339),
        F.when(
            text.endswith("Z") | text.endswith("z"), upper.try_cast("timestamp")
        ).otherwise(
            add_seconds(
                local_time,
                F.when(F.substring(text, -6, 1) == "-", offset).otherwise(-offset),
            )
        ),
    )
