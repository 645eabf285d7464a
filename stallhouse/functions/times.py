"""Timestamp helpers. All use ``timestamp_ntz`` as UTC, independent of the session time zone."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)

# Supported timestamp range: the minimum year, and the epoch second at the start of year 10000
# (exclusive). Timestamp strings are truncated to millisecond precision (23 characters).
MIN_YEAR = 1753
END_OF_EPOCH_SECONDS = 253_402_300_800
_MAX_TIMESTAMP_LENGTH = 23

_ISO_TIME_PATTERN = r"\A\d{4}-\d\d-\d\d(?: \d\d:\d\d(?::\d\d(?:\.\d{1,3})?)?Z?)?\z"


def instant(moment: datetime) -> Column:
    """Return a timestamp literal. A naive ``moment`` is treated as UTC."""
    if moment.tzinfo is not None:
        moment = moment.astimezone(timezone.utc).replace(tzinfo=None)
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def parse_time(text: Column) -> Column:
    """Parse an ISO timestamp to milliseconds; null if invalid. Zones are dropped, not converted."""
    truncated = F.trim(
        F.replace(F.substring(text, 1, _MAX_TIMESTAMP_LENGTH), F.lit("T"), F.lit(" "))
    )
    is_valid = truncated.rlike(_ISO_TIME_PATTERN) & (truncated >= str(MIN_YEAR))
    return F.when(is_valid, F.btrim(truncated, F.lit("Z")).try_cast("timestamp_ntz"))


def parse_epoch(number: Column) -> Column:
    """Parse epoch seconds (JSON number text) as a whole-second timestamp; null if out of range."""
    # Strip the fraction before casting, because a double would round .9999999 up to the next second.
    seconds = F.regexp_replace(number, r"\A(\d+)\.\d+\z", "$1").try_cast("double")
    in_range = (seconds >= 0) & (seconds < END_OF_EPOCH_SECONDS)
    return F.when(
        in_range, instant(EPOCH) + F.lit(timedelta(seconds=1)) * F.floor(seconds)
    )


def bronze_time_text(time: Column) -> Column:
    """Format a whole-second timestamp for bronze, e.g. ``2025-07-01T08:30:05.0000000Z``."""
    return F.concat(
        F.replace(time.cast("string"), F.lit(" "), F.lit("T")), F.lit(".0000000Z")
    )


def time_of_day(time: Column) -> Column:
    """Format the time of day as ``HH:mm:ss.SSS``.

    Avoids ``date_format``, which shifts timestamps that fall in a DST gap of the session time zone.
    """
    text = time.cast("string")
    return F.concat(
        F.substring(text, 12, 8), F.lit("."), F.rpad(F.substring(text, 21, 3), 3, "0")
    )


def floor_time(time: Column, interval: timedelta) -> Column:
    """Round a timestamp down to a multiple of ``interval``, which must be in whole seconds."""
    origin = instant(datetime.min)
    seconds = (time - origin).cast("bigint")
    return origin + F.lit(interval) * F.floor(seconds / int(interval.total_seconds()))


def ceil_time(time: Column, interval: timedelta) -> Column:
    """Round a timestamp up to a multiple of ``interval``."""
    return floor_time(time + F.lit(interval - timedelta.resolution), interval)


def millis_between(start: Column, end: Column) -> Column:
    """Return the milliseconds from ``start`` to ``end``, rounded towards negative infinity."""
    return F.floor((end - start).cast("decimal(20,6)") * 1000).cast("bigint")


def months_before(moment: datetime, months: int) -> Column:
    """Subtract calendar months from ``moment``, preserving the time of day."""
    return instant(moment) - F.make_ym_interval(months=F.lit(months))


def date_of(column: str) -> Column:
    """Return the calendar date of a timestamp column."""
    return F.col(column).cast("date")


def month_of(column: str) -> Column:
    """Truncate a timestamp column to the first day of its month."""
    return F.trunc(date_of(column), "month")


def end_of_day(column: str) -> Column:
    """Return the exclusive end of a timestamp column's day, i.e. the following midnight."""
    return F.date_add(date_of(column), 1).cast("timestamp_ntz")


def descending_time_key(column: str) -> Column:
    """Return an ascending sort key that puts the latest timestamp first, for use in a struct."""
    return instant(EPOCH) - F.col(column)
