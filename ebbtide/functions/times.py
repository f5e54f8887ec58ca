"""Date and time expressions on ``timestamp_ntz`` columns.

None of them converts to a time-zone-aware timestamp, as ``date_trunc`` and ``date_format`` would, so results
do not depend on the session time zone or on its daylight-saving gaps.
"""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_LOCAL_DATETIME = r"(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?"
_OFFSET = r"[+-](?:[01]\d|2[0-3])(?::?[0-5]\d)?"
_ISO_TIME = rf"\A({_LOCAL_DATETIME})(?:Z|{_OFFSET})?\z"
_WHOLE_SECONDS_LENGTH = len("2000-01-01T00:00:00")
_MICROSECONDS_LENGTH = len("2000-01-01T00:00:00.000000")


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, to match the event timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_literal(value: date | datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. A date is interpreted as midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def parse_event_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, converting it to UTC if it has an offset. Return null for any other input."""
    local_time = F.regexp_extract(text, _ISO_TIME, 1)
    offset = F.rpad(
        F.replace(F.substr(text, F.length(local_time) + 1), F.lit(":")), 5, "0"
    )
    abs_offset_minutes = offset.substr(2, 2).try_cast("int") * 60 + offset.substr(
        4, 2
    ).try_cast("int")
    offset_minutes = (
        F.when(offset.startswith("-"), -1).otherwise(1) * abs_offset_minutes
    )
    return local_time.try_cast("timestamp_ntz") - F.make_dt_interval(
        mins=offset_minutes
    )


def format_event_time(timestamp: Column) -> Column:
    """Format a timestamp as ISO 8601 without an offset. Fractional seconds have six digits, or are omitted if zero."""
    text = F.replace(timestamp.cast("string"), F.lit(" "), F.lit("T"))
    has_fraction = F.length(text) > _WHOLE_SECONDS_LENGTH
    return F.when(has_fraction, F.rpad(text, _MICROSECONDS_LENGTH, "0")).otherwise(text)


def calendar_parts(timestamp: Column) -> dict[str, Column]:
    """Return the date, hour and day of week (Sunday is 1), keyed by column name."""
    return {
        "event_date": timestamp.cast("date"),
        "hour": F.hour(timestamp),
        "day_of_week": F.dayofweek(timestamp),
    }


def truncate_to_hour(timestamp: Column) -> Column:
    return timestamp.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def full_days_between(start: Column, end: Column) -> Column:
    """Count 24-hour periods from ``start`` to ``end``, rounding down: a difference of minus two hours gives -1."""
    calendar_days = F.datediff(end, start)
    is_last_day_partial = start + F.make_dt_interval(days=calendar_days) > end
    return (calendar_days - is_last_day_partial.cast("int")).cast("bigint")
