"""Helpers for epoch seconds and UTC ``TIMESTAMP_NTZ`` values, all independent of the session time zone."""

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import integer_divide

MINUTE = 60
HOUR = 3_600
DAY = 86_400
NANOS_PER_SECOND = 1_000_000_000

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def parse_time(text: str) -> int:
    """Parse an ISO 8601 date or datetime into epoch seconds, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return int(
        (parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)).timestamp()
    )


def utc_date(clock: int) -> date:
    return datetime.fromtimestamp(clock, timezone.utc).date()


def day_start(day: date) -> int:
    """Return the start of ``day`` (midnight UTC) in epoch seconds."""
    return (day - date(1970, 1, 1)).days * DAY


def floor_to(clock: Column, step: int) -> Column:
    """Round ``clock`` down to a multiple of ``step``."""
    return clock - F.pmod(clock, F.lit(step))


def ceil_to(clock: Column, step: int) -> Column:
    """Round ``clock`` up to a multiple of ``step``."""
    return clock + F.pmod(-clock, F.lit(step))


def utc_timestamp(clock: Column | int) -> Column:
    """Convert epoch seconds to a timestamp."""
    return F.timestamp_add("SECOND", F.lit(clock), F.expr(_EPOCH))


def utc_text(clock: Column) -> Column:
    """Format epoch seconds as ``yyyy-MM-dd HH:mm:ss``. Avoids ``date_format``, which uses the session time zone."""
    return utc_timestamp(clock).cast("string")


def format_local_time(clock: Column, time_zone: str) -> Column:
    """Format epoch seconds like ``utc_text``, but in the given time zone."""
    return F.convert_timezone(
        F.lit("UTC"), F.lit(time_zone), utc_timestamp(clock)
    ).cast("string")


def epoch_seconds(timestamp: Column) -> Column:
    """Convert a timestamp to whole epoch seconds. Avoids ``timestamp_diff``, which uses the session time zone."""
    return F.floor((timestamp - F.expr(_EPOCH)).cast("decimal(20, 6)")).cast("bigint")


def to_epoch_day(value: Column | date) -> Column:
    """Convert a date or timestamp to whole days since 1970-01-01, for integer date arithmetic."""
    return F.unix_date(F.lit(value).cast("date"))


def epoch_seconds_to_day(clock: Column) -> Column:
    """Convert epoch seconds to an epoch day (see ``to_epoch_day``)."""
    return integer_divide(floor_to(clock, DAY), DAY).cast("int")


def epoch_day_to_timestamp(epoch_day: Column) -> Column:
    """Convert an epoch day (see ``to_epoch_day``) to the timestamp at the start of that day."""
    return F.date_from_unix_date(epoch_day).cast("timestamp_ntz")
