"""Parsing, formatting and bucketing of timestamps without a time zone (``TIMESTAMP_NTZ``).

``date_trunc`` and ``date_format`` convert these timestamps through the session time zone, which shifts times
that fall in a daylight-saving gap. These helpers do not depend on the session or system time zone.
"""

from __future__ import annotations

import re
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_ONE_MICROSECOND = "INTERVAL '0.000001' SECOND"
_OFFSET = re.compile(r"([+-])([01]\d):([0-5]\d)")
_ISO_INSTANT = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)\z"
)


def _to_utc_sql(instant: str) -> str:
    return f"{_EPOCH} + {_ONE_MICROSECOND} * unix_micros({instant})"


def event_time(text: str = "recorded_at") -> Column:
    """Parse an ISO-8601 timestamp with an offset into UTC, returning null for any other input."""
    # Nearly all timestamps are already in UTC, and parsing them without the offset is several times faster.
    utc_fast_path = f"try_cast(substring_index({text}, '+', 1) AS TIMESTAMP_NTZ)"
    converted = _to_utc_sql(f"try_cast({text} AS TIMESTAMP)")
    timestamp = f"if(endswith({text}, '+00:00'), {utc_fast_path}, {converted})"
    return F.expr(f"CASE WHEN {text} RLIKE r'{_ISO_INSTANT}' THEN {timestamp} END")


def utc_time(instant: str) -> Column:
    """Convert a time-zone-aware timestamp to a ``TIMESTAMP_NTZ`` in UTC."""
    return F.expr(_to_utc_sql(instant))


def utc_now() -> Column:
    """Return the query start time in UTC. In streaming, this is the batch timestamp, which is reused on replay."""
    return utc_time("current_timestamp()")


def to_local_time(timestamp: Column, zone: str) -> Column:
    """Convert a UTC timestamp to local time in ``zone``, either a region such as ``Asia/Kolkata`` or an offset."""
    if offset := _OFFSET.fullmatch(zone):
        # Add fixed offsets directly, because Spark's conversion looks up both time zones for every row.
        sign, hours, minutes = offset.groups()
        return timestamp + timedelta(
            hours=int(sign + hours), minutes=int(sign + minutes)
        )
    return (
        timestamp
        if zone == "UTC"
        else F.convert_timezone(F.lit("UTC"), F.lit(zone), timestamp)
    )


def format_timestamp_seconds(timestamp: str) -> Column:
    """Format a timestamp like ``2025-01-28 19:05:00``, dropping fractional seconds."""
    return F.expr(f"substring_index(CAST({timestamp} AS STRING), '.', 1)")


def format_iso_timestamp(timestamp: str) -> Column:
    """Format a UTC timestamp like ``2025-02-04T09:05:00.000000+00:00``, always with six fractional digits."""
    text = f"replace(CAST({timestamp} AS STRING), ' ', 'T')"
    return F.expr(
        f"concat(split_part({text}, '.', 1), '.', rpad(split_part({text}, '.', 2), 6, '0'), '+00:00')"
    )


def micros_between(start: str, end: str) -> Column:
    """Return ``end`` minus ``start`` in microseconds."""
    return F.expr(f"({end} - {start}) DIV {_ONE_MICROSECOND}")


def epoch_micros(timestamp: str) -> Column:
    """Return the number of microseconds since the Unix epoch."""
    return micros_between(_EPOCH, timestamp)


def hour_sequence(start: str, end: str) -> Column:
    """Return an array of hourly timestamps from ``start`` to ``end`` (exclusive), or ``[start]`` if ``end`` is null."""
    return F.expr(
        f"sequence({start}, coalesce({end} - INTERVAL 1 HOUR, {start}), INTERVAL 1 HOUR)"
    )


def bucket_start(timestamp: str, width: timedelta) -> Column:
    """Return the start of the timestamp's bucket, preserving nulls. Spark allows only one width per projection."""
    # F.window drops rows with a null timestamp, so substitute the epoch and restore the null afterwards.
    window = F.window(
        F.expr(f"coalesce({timestamp}, {_EPOCH})"),
        f"{width // MICROSECOND} microseconds",
    )
    return F.when(F.expr(f"{timestamp} IS NOT NULL"), window["start"])
