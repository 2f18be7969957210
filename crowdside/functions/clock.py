"""Date and time expressions for markets, independent of the system clock and session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Markets use a fixed UTC+8 offset and start publishing at 15:05.
MARKET_ZONE = "+08:00"
MARKET_OFFSET_SECONDS = 8 * 3600
PUBLICATION_SECOND_OF_DAY = 15 * 3600 + 5 * 60

_MICROS_PER_SECOND = 1_000_000
_SECONDS_PER_DAY = 86_400
_SATURDAY = 5


def time_bucket_index(instant: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the time bucket containing ``instant``, counted from the epoch."""
    micros = F.unix_micros(instant)
    bucket_micros = F.lit(bucket_seconds * _MICROS_PER_SECOND)
    return F.call_function("div", micros - F.pmod(micros, bucket_micros), bucket_micros)


def time_bucket_start(instant: Column | str, bucket_seconds: int) -> Column:
    """Round ``instant`` down to a multiple of ``bucket_seconds``."""
    return F.timestamp_seconds(
        time_bucket_index(instant, bucket_seconds) * bucket_seconds
    )


def local_day(instant: Column | str, zone: str = MARKET_ZONE) -> Column:
    """Return the calendar date of ``instant`` in ``zone``."""
    epoch_days = time_bucket_index(
        F.from_utc_timestamp(instant, zone), _SECONDS_PER_DAY
    )
    return F.date_from_unix_date(epoch_days.cast("int"))


def is_weekend(instant: Column | str, zone: str = MARKET_ZONE) -> Column:
    """Return whether ``instant`` falls on a Saturday or Sunday in ``zone``."""
    return F.weekday(local_day(instant, zone)) >= _SATURDAY


def second_of_day(instant: Column | str, zone: str = MARKET_ZONE) -> Column:
    """Return the number of whole seconds since midnight in ``zone``."""
    return F.pmod(
        time_bucket_index(F.from_utc_timestamp(instant, zone), 1),
        F.lit(_SECONDS_PER_DAY),
    )


def time_of_day(instant: Column | str, zone: str = MARKET_ZONE) -> Column:
    """Format ``instant`` as ``HH:mm:ss`` in ``zone``."""
    seconds = second_of_day(instant, zone)
    hour = F.floor(seconds / 3600)
    minute = F.floor(seconds / 60) % 60
    return F.format_string("%02d:%02d:%02d", hour, minute, seconds % 60)


def timestamp_literal(dt: datetime) -> Column:
    """Convert ``dt`` to a timestamp literal, treating a naive value as UTC, not local time."""
    return F.lit(dt.replace(tzinfo=dt.tzinfo or timezone.utc).isoformat()).cast(
        "timestamp"
    )


def parse_date(text: Column) -> Column:
    """Parse a ``yyyy/M/d`` date in years 1 to 9999, zero-padded or not; return null if invalid."""
    matches_format = text.rlike(r"\A(?!0000)[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}\z")
    return F.when(
        matches_format, F.replace(text, F.lit("/"), F.lit("-")).try_cast("date")
    )
