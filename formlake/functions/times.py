"""Column expressions for ``timestamp_ntz`` values, all independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)
MINUTES_PER_DAY = 24 * 60

# ISO 8601 calendar date and time with at least hour precision, with or without separators.
_ISO_TIME = (
    r"\A(?!0000)(\d{4})-?(\d\d)-?(\d\d)[T ](\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?)?"
    r"(?:Z|[+-](?:[01]\d|2[0-3])(?::?[0-5]\d)?)?\z"
)


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def time_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal, avoiding the time zone conversion applied to a plain literal."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def wall_clock_time(text: Column) -> Column:
    """Parse ISO 8601 text as wall-clock time, dropping any offset without converting. Invalid input returns null."""
    normalized = F.rtrim(
        F.regexp_replace(text, _ISO_TIME, "$1-$2-$3T$4:$5:$6.$7"), F.lit(":.")
    )
    return F.when(text.rlike(_ISO_TIME), normalized.try_cast("timestamp_ntz"))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return (end - start).cast("bigint")


def completion_seconds() -> Column:
    """Return the seconds from a response's landing to its submission, or null if either timestamp is missing."""
    return seconds_between(F.col("landed"), F.col("submitted"))


def time_slot(timestamp: Column, minutes: int) -> Column:
    """Return the index of the ``minutes``-long time bucket containing ``timestamp``, counted from the epoch."""
    epoch_day = F.unix_date(timestamp.cast("date")).cast("bigint")
    return F.floor(
        (epoch_day * MINUTES_PER_DAY + F.hour(timestamp) * 60 + F.minute(timestamp))
        / minutes
    )


def closing_monday(day: Column) -> Column:
    """Return the week-ending Monday of the Tuesday-to-Monday week containing ``day``."""
    return F.next_day(F.date_sub(day, 1), "MON")
