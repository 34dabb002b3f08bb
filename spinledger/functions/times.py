"""Helpers for timezone-naive UTC timestamps.

`date_trunc`, `date_format` and `timestampdiff` convert a `timestamp_ntz` through the session time
zone, which shifts values that fall in a daylight-saving gap. These functions avoid that conversion.
"""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from spinledger.schema import TIMESTAMP_NTZ

SECOND = 1
MINUTE = 60
HOUR = 3600
DAY = 86400

# Count seconds from year 1 so that they are never negative and casting always rounds down.
_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"

# The only timestamp format allowed in messages: yyyy-MM-dd HH:mm:ss.
_WIRE_TIME_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
)


def parse_round_time(text: Column) -> Column:
    """Parse a wire-format timestamp, returning null for other formats and invalid dates."""
    return F.when(text.rlike(_WIRE_TIME_PATTERN), text.try_cast(TIMESTAMP_NTZ))


def format_round_time(time: Column) -> Column:
    """Format a timestamp as a wire-format string, dropping fractional seconds."""
    return truncate_time(time, SECOND).cast("string")


def utc_now() -> datetime:
    """Return the current UTC time as a naive `datetime`."""
    return datetime.now(UTC).replace(tzinfo=None)


def time_literal(time: datetime) -> Column:
    """Convert a naive `datetime` to a `timestamp_ntz` literal."""
    return F.lit(time.isoformat(sep=" ")).cast(TIMESTAMP_NTZ)


def interval_literal(duration: timedelta) -> Column:
    """Convert a `timedelta` to an interval literal."""
    return F.expr(f"INTERVAL '{duration.total_seconds():.6f}' SECOND")


def second_index(time: Column) -> Column:
    """Return the number of whole seconds from 0001-01-01 to `time`."""
    return (time - F.expr(_ORIGIN)).cast("bigint")


def day_index(time: Column) -> Column:
    """Return the number of whole days from 0001-01-01 to `time`."""
    return F.floor(second_index(time) / DAY)


def truncate_time(time: Column, period_seconds: int) -> Column:
    """Truncate `time` to the start of its `period_seconds` bucket."""
    seconds = second_index(time)
    return F.expr(_ORIGIN) + (seconds - seconds % period_seconds).cast(
        "interval second"
    )


def micros_between(start: Column, end: Column) -> Column:
    """Return `end - start` in microseconds."""
    return ((end - start).cast("decimal(18,6)") * 1_000_000).cast("bigint")


def round_day() -> Column:
    """Return the date on which a round was played."""
    return F.col("round_time").cast("date").alias("round_day")
