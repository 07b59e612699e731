"""Parsing, formatting and bucketing of UTC timestamps."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from gaugeline.functions.numbers import integer_divide

MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_UTC_OFFSET_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
_ISO_8601 = (
    rf"^\d{{4}}-\d\d-\d\d(?:[T ]\d\d:\d\d:\d\d(?:\.\d+)?{_UTC_OFFSET_PATTERN}?)?\z"
)
# Less common formats: no separators, no seconds, or a decimal comma.
_LENIENT_ISO_8601 = rf"^(\d{{4}})-?(\d\d)-?(\d\d)[T ](\d\d):?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?({_UTC_OFFSET_PATTERN}?)\z"


def to_utc(dt: datetime | None = None) -> datetime:
    """Convert ``dt`` to UTC, defaulting to now. Naive datetimes are assumed to be UTC."""
    if dt is None:
        return datetime.now(UTC)
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def floor_datetime(dt: datetime, interval: timedelta) -> datetime:
    """Round ``dt`` down to the start of its epoch-aligned interval."""
    return to_utc(dt) - (to_utc(dt) - _EPOCH) % interval


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds, the resolution of Spark timestamps."""
    return duration // timedelta(microseconds=1)


def from_micros(epoch_micros: int) -> datetime:
    """Convert microseconds since the epoch to a UTC datetime."""
    return _EPOCH + timedelta(microseconds=epoch_micros)


def parse_iso(text: Column) -> Column:
    """Parse an ISO 8601 calendar date and time, basic or extended; return null for anything else.

    The separator is ``T`` or a space; seconds and the offset are optional. Week dates and ordinal
    dates are not supported. The format is validated first because Spark's cast would also accept
    a bare year, or a bare time of day with today's date filled in.
    """
    extended = F.regexp_replace(text, _LENIENT_ISO_8601, r"$1-$2-$3T$4:$5:$6.$7\0$8")
    normalized = F.when(text.rlike(_ISO_8601), text).when(
        text.rlike(_LENIENT_ISO_8601), F.replace(extended, F.lit(":."), F.lit(":00."))
    )
    return normalized.try_cast("timestamp")


def format_iso(timestamp: Column | str) -> Column:
    """An instant in the form ``2026-01-03T14:37:00.000000+00:00``."""
    return F.date_format(timestamp, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx")


def floor_time(timestamp: Column | str, interval: timedelta | Column) -> Column:
    """Floor a timestamp to its epoch-aligned interval. A Column ``interval`` is in seconds."""
    interval_micros = (
        to_micros(interval)
        if isinstance(interval, timedelta)
        else interval.cast("long") * to_micros(SECOND)
    )
    epoch_micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(interval_micros))
    )


def elapsed(start: Column | str, end: Column | str, unit: timedelta = SECOND) -> Column:
    """Return the signed difference ``end - start`` in whole units, truncated toward zero."""
    return integer_divide(F.unix_micros(end) - F.unix_micros(start), to_micros(unit))


def time_sequence(
    start: datetime | Column, end: datetime | Column, step: timedelta
) -> Column:
    """Build a timestamp array from ``start`` to ``end`` inclusive, or null for an empty range."""
    start, end = F.lit(start), F.lit(end)
    return F.when(start <= end, F.sequence(start, end, F.lit(step)))
