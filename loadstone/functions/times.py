"""Arithmetic on UTC timestamps stored as ``timestamp_ntz``.

Spark's ``date_trunc``, ``date_format`` and ``timestampdiff`` convert such values through the session
time zone, which shifts them around daylight saving transitions. These helpers don't depend on that zone.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MILLI = 1_000
MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 3_600
DAY = 86_400
CALENDAR_UNITS = ("hour", "day", "week", "month", "year")

_UNIT_SECONDS = {"s": 1, "m": MINUTE, "h": HOUR, "d": DAY}
_ISO_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,3})?Z\z"


def duration_seconds(duration: str) -> int:
    """Parse a duration such as ``5s``, ``15m``, ``6h`` or ``30d`` into seconds."""
    amount, unit = duration[:-1], duration[-1:]
    if not amount.isdecimal() or unit not in _UNIT_SECONDS:
        raise ValueError(f"not a duration: {duration!r}")
    return int(amount) * _UNIT_SECONDS[unit]


def to_naive_utc(dt: datetime) -> datetime:
    """Convert ``dt`` to a naive UTC datetime; naive input is assumed to be UTC already."""
    return dt.astimezone(UTC).replace(tzinfo=None) if dt.tzinfo else dt


def timestamp_literal(dt: datetime | None) -> Column:
    """Return ``dt`` as a ``timestamp_ntz`` literal."""
    return F.lit(dt and to_naive_utc(dt).isoformat()).cast("timestamp_ntz")


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def _interval(micros: Column) -> Column:
    return F.expr("INTERVAL '0.000001' SECOND") * micros


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    return ((end - start).cast("decimal(18, 6)") * MICROS_PER_SECOND).cast("bigint")


def epoch_micros(time: Column) -> Column:
    """Return the microseconds since the Unix epoch."""
    return micros_between(_epoch(), time)


def from_epoch_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return _epoch() + _interval(micros)


def add_seconds(time: Column, seconds: Column | int) -> Column:
    """Add an integer number of seconds to ``time``."""
    return time + _interval(F.lit(seconds).cast("bigint") * MICROS_PER_SECOND)


def bucket_start(time: Column, seconds: Column | int) -> Column:
    """Return the start of the bucket containing ``time``; buckets are aligned to the Unix epoch."""
    width_micros = F.lit(seconds).cast("bigint") * MICROS_PER_SECOND
    return time - _interval(F.pmod(epoch_micros(time), width_micros))


def truncate_timestamp(time: Column, unit: str) -> Column:
    """Truncate ``time`` to the start of its hour, day, week (Monday), month or year."""
    if unit not in CALENDAR_UNITS:
        raise ValueError(f"unit must be one of {CALENDAR_UNITS}, not {unit!r}")
    if unit == "hour":
        return bucket_start(time, HOUR)
    day = time.cast("date")
    return (day if unit == "day" else F.trunc(day, unit)).cast("timestamp_ntz")


def rate_per_second(count: Column, micros: Column) -> Column:
    """Return ``count`` per second over a duration of ``micros``, or 0 unless the duration is positive."""
    return F.when(micros > 0, count / (micros / MICROS_PER_SECOND)).otherwise(0.0)


def iso_text(time: Column, millis: bool = True) -> Column:
    """Format as ``yyyy-MM-ddTHH:mm:ss.SSSZ``, truncated to milliseconds, or to seconds if ``millis`` is false."""
    text = time.cast("string")
    fraction = [F.lit("."), F.rpad(F.substring(text, 21, 3), 3, "0")] if millis else []
    return F.concat(
        F.substring(text, 1, 10),
        F.lit("T"),
        F.substring(text, 12, 8),
        *fraction,
        F.lit("Z"),
    )


def parse_iso_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss[.SSS]Z``; return null for any other format or an invalid date or time."""
    return F.when(
        text.rlike(_ISO_TIMESTAMP_PATTERN),
        F.rtrim(text, F.lit("Z")).try_cast("timestamp_ntz"),
    )
