"""Parsing and date arithmetic for UTC timestamps stored as ``timestamp_ntz``."""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickwire.functions.evaluation import let
from tickwire.schemas import TIMESTAMP

EPOCH = datetime(1970, 1, 1)
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Inclusive range of epoch milliseconds for the years 1 to 9999.
_MILLIS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)

_ISO_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_ISO_TIME_OF_DAY_PATTERN = r"\d{2}:\d{2}(?::\d{2}(?:[.,]\d+)?)?"
_ISO_OFFSET_PATTERN = r"Z|[+-](?:[01]\d|2[0-3])(?::?[0-5]\d)?"
_ISO_TIMESTAMP_PATTERN = rf"^({_ISO_DATE_PATTERN}(?:[T ]{_ISO_TIME_OF_DAY_PATTERN})?)(?:{_ISO_OFFSET_PATTERN})?\z"
_ISO_TIMESTAMP_WITH_OFFSET_PATTERN = (
    rf"^({_ISO_DATE_PATTERN}[T ]{_ISO_TIME_OF_DAY_PATTERN})({_ISO_OFFSET_PATTERN})\z"
)

# ISO 8601 basic format (no hyphens or colons), and the positions at which to insert the separators.
_BASIC_ISO_TIMESTAMP_PATTERN = (
    rf"^((?!0000)\d{{8}}[T ]\d{{6}}(?:[.,]\d+)?)(?:{_ISO_OFFSET_PATTERN})?\z"
)
_ISO_SEPARATORS = {5: "-", 8: "-", 14: ":", 17: ":"}

# Capture groups: day, month name, year, time of day, offset (empty for GMT). Allows a trailing comment.
_RFC_2822_TIMESTAMP_PATTERN = (
    r"(?i)^(?:[a-z]{3},?\s*)?(\d{1,2})\s+([a-z]{3})\s+(\d{4}|\d{2})"
    r"\s+(\d{2}:\d{2}(?::\d{2})?)\s+(?:GMT|([+-]\d{4}))(?:\s*\(.*\))?\z"
)


def to_naive_utc(time: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive input is assumed to be in UTC already."""
    return time.astimezone(UTC).replace(tzinfo=None) if time.tzinfo else time


def literal(value: object) -> Column:
    """Create a literal like ``lit``, with dates and datetimes unaffected by the process time zone."""
    if isinstance(value, datetime):
        return F.expr(f"TIMESTAMP_NTZ '{to_naive_utc(value).isoformat()}'")
    return (
        F.expr(f"DATE '{value.isoformat()}'")
        if isinstance(value, date)
        else F.lit(value)
    )


def epoch_micros(time: Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return ((time - literal(EPOCH)).cast("decimal(18,6)") * 1_000_000).cast("long")


def from_epoch_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a timestamp."""
    return F.timestamp_add("MICROSECOND", micros, literal(EPOCH))


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, or null if outside the years 1 to 9999."""
    return F.when(millis.between(*_MILLIS_RANGE), from_epoch_micros(millis * 1000))


def epoch_day(time: Column) -> Column:
    """Return the number of days since 1970-01-01."""
    return F.unix_date(time.cast("date"))


def add_days(time: Column, days: Column) -> Column:
    """Add days to a timestamp, preserving the time of day."""
    return time + F.make_dt_interval(days)


def day_of_week(time: Column) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return F.dayofweek(time.cast("date")) - 1


def parse_iso_time(text: Column) -> Column:
    """Parse ISO 8601 with a ``T`` or space separator, ignoring any offset; null if invalid."""
    basic_timestamp = F.regexp_extract(text, _BASIC_ISO_TIMESTAMP_PATTERN, 1)
    for position, separator in _ISO_SEPARATORS.items():
        basic_timestamp = F.overlay(basic_timestamp, F.lit(separator), position, 0)
    return F.coalesce(
        _parse_local_time(F.regexp_extract(text, _ISO_TIMESTAMP_PATTERN, 1)),
        _parse_local_time(basic_timestamp),
    )


def parse_feed_time(text: Column) -> Column:
    """Parse RFC 2822, or ISO 8601 with an offset, into a UTC timestamp; null if invalid."""
    day, month, year, time_of_day, offset = (
        F.regexp_extract(text, _RFC_2822_TIMESTAMP_PATTERN, group)
        for group in range(1, 6)
    )
    year = F.lpad(year, 4, F.when(year < "50", "20").otherwise("19"))
    month_number = F.month(F.try_to_date(month, "MMM"))
    rfc_time = F.concat_ws(" ", F.concat_ws("-", year, month_number, day), time_of_day)
    iso_time, iso_offset = (
        F.regexp_extract(text, _ISO_TIMESTAMP_WITH_OFFSET_PATTERN, group)
        for group in (1, 2)
    )
    return let(
        F.coalesce(_to_utc(rfc_time, offset), _to_utc(iso_time, iso_offset)),
        lambda time: F.when(
            time.between(literal(datetime.min), literal(datetime.max)), time
        ),
    )


def _to_utc(local_time: Column, offset: Column) -> Column:
    """Convert to UTC using an offset such as ``+0530``, ``-05:00`` or ``Z``; empty means UTC."""
    local_epoch = F.concat(
        F.lit(EPOCH.isoformat()), F.when(offset == "", "Z").otherwise(offset)
    )
    shift_micros = F.unix_micros(local_epoch.try_cast("timestamp_ltz"))
    return F.timestamp_add("MICROSECOND", shift_micros, _parse_local_time(local_time))


def _parse_local_time(text: Column) -> Column:
    return F.replace(text, F.lit(","), F.lit(".")).try_cast(TIMESTAMP)
