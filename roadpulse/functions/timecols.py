"""Time arithmetic that does not depend on the session time zone.

Every helper works on microseconds since the Unix epoch, so a job gives the
same answer whatever ``spark.sql.session.timeZone`` the caller runs with.
Instants passed in from Python may be aware datetimes, naive datetimes (read
as UTC) or ISO-8601 text.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = dt.timezone.utc
MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

# Default reporting period: from the start of 2000 to midnight of 2024-03-04.
DEFAULT_START = dt.datetime(2000, 1, 1, tzinfo=UTC)
DEFAULT_END = dt.datetime(2024, 3, 4, tzinfo=UTC)
# Default replay anchor: simulation second 0 is 2024-01-01 00:00:00 UTC.
DEFAULT_ANCHOR = dt.datetime(2024, 1, 1, tzinfo=UTC)

# Time text accepted in messages and hand-supplied records: a date, 'T' or a
# space, a time of day, an optional fraction of 1 to 6 digits and an optional
# zone (Z or +hh:mm / -hh:mm).
TIME_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?\z"
ZONE_SUFFIX_PATTERN = r"(Z|[+-]\d{2}:\d{2})\z"


def as_utc(value) -> dt.datetime:
    """An aware UTC datetime from a datetime (naive means UTC) or ISO text."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=UTC)
    return value.astimezone(UTC)


def epoch_micros(value) -> int:
    """Exact microseconds since the epoch of an instant."""
    delta = as_utc(value) - dt.datetime(1970, 1, 1, tzinfo=UTC)
    return (delta.days * 86_400 + delta.seconds) * MICROS_PER_SECOND + delta.microseconds


def from_epoch_micros(us: int | None) -> dt.datetime | None:
    """The aware UTC datetime of microseconds since the epoch (None stays None)."""
    if us is None:
        return None
    return dt.datetime(1970, 1, 1, tzinfo=UTC) + dt.timedelta(microseconds=int(us))


def latest_instant(df, column: str = "time", smallest: bool = False) -> dt.datetime | None:
    """The largest (or smallest) instant of a timestamp column, as an aware UTC datetime.

    Taken through epoch microseconds, so the answer does not depend on the
    Python process's local time zone.
    """
    agg = F.min if smallest else F.max
    return from_epoch_micros(df.agg(agg(F.unix_micros(F.col(column)))).first()[0])


def timestamp_lit(value) -> Column:
    """A TIMESTAMP literal for an instant, independent of the session zone."""
    return F.timestamp_micros(F.lit(epoch_micros(value)))


def exact_div(numerator: Column, divisor: int) -> Column:
    """``numerator / divisor`` as a long, for a numerator that is a multiple."""
    return (numerator / F.lit(divisor)).cast("long")


def floor_div(numerator: Column, divisor: int) -> Column:
    """Floor division of a long column by a positive integer constant."""
    return exact_div(numerator - F.pmod(numerator, F.lit(divisor)), divisor)


def round_half_away(x: Column) -> Column:
    """``x`` rounded to a whole number, halves away from zero, as a long.

    Same result as ``round(x)`` on doubles, without the decimal arithmetic
    that ``round`` uses internally.
    """
    return F.when(x >= 0, F.floor(x + F.lit(0.5))).otherwise(-F.floor(-x + F.lit(0.5))).cast("long")


def seconds_after(anchor, seconds: Column) -> Column:
    """``anchor`` plus a (possibly fractional) number of seconds, to the microsecond."""
    offset = round_half_away(seconds * F.lit(float(MICROS_PER_SECOND)))
    return F.timestamp_micros(F.lit(epoch_micros(anchor)) + offset)


def tick_of(ts: Column, seconds: int) -> Column:
    """Number of the ``seconds``-wide tick since the epoch that holds ``ts``."""
    return floor_div(F.unix_micros(ts), seconds * MICROS_PER_SECOND)


def tick_start(ts: Column, seconds: int) -> Column:
    """Start of the ``seconds``-wide tick (aligned to the epoch) that holds ``ts``."""
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(seconds * MICROS_PER_SECOND)))


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(floor_div(F.unix_micros(ts), MICROS_PER_DAY).cast("int"))


def iso_text(ts: Column) -> Column:
    """UTC text ``yyyy-MM-ddTHH:mm:ss``, plus ``.ffffff`` when the microseconds are not zero."""
    return F.when(ts.isNotNull(), iso_text_micros(F.unix_micros(ts)))


def iso_text_micros(us: Column) -> Column:
    """:func:`iso_text` of microseconds since the epoch.

    ``us`` is used several times: pass a plain column (select the micros in
    an earlier projection) so it is computed once per row, not once per use.
    """
    day = floor_div(us, MICROS_PER_DAY)
    of_day = us - day * F.lit(MICROS_PER_DAY)
    seconds = floor_div(of_day, MICROS_PER_SECOND)
    fraction = F.pmod(of_day, F.lit(MICROS_PER_SECOND))

    def digits(x: Column, width: int) -> Column:
        return F.lpad(x.cast("string"), width, "0")

    text = F.concat(
        F.date_from_unix_date(day.cast("int")).cast("string"),
        F.lit("T"),
        digits(floor_div(seconds, 3600), 2),
        F.lit(":"),
        digits(F.pmod(floor_div(seconds, 60), F.lit(60)), 2),
        F.lit(":"),
        digits(F.pmod(seconds, F.lit(60)), 2),
        F.when(fraction != 0, F.concat(F.lit("."), digits(fraction, 6))).otherwise(F.lit("")),
    )
    return F.when(us.isNotNull(), text)


def parse_time_text(text: Column) -> Column:
    """Timestamp from time text in the accepted format (UTC when no zone), else null."""
    valid = text.rlike(TIME_TEXT_PATTERN)
    with_zone = F.when(text.rlike(ZONE_SUFFIX_PATTERN), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(valid, with_zone.try_cast("timestamp"))


def in_period(ts: Column, start, end) -> Column:
    """``start <= ts <= end``, both ends inclusive; a null time is in no period."""
    return ts.between(timestamp_lit(start), timestamp_lit(end))
