"""Parsing and bucketing of event times, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time accepted for event times: date, 'T' or a space, time with
# optional fraction, then an optional 'Z' or +hh:mm / -hh:mm offset.
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_instant(ts) -> Column:
    """The instant written in ``ts``, or NULL when it is not ISO-8601 or not a real time.

    Text without an offset is read as UTC. The shape is checked first so that
    only ISO forms reach the cast; ``try_cast`` then rejects impossible dates.
    """
    text = _col(ts)
    shaped = text.rlike(ISO_INSTANT_PATTERN)
    # A zone-less value is pinned to UTC so the session zone never matters.
    with_zone = F.when(text.rlike(r"(Z|[+-]\d{2}:\d{2})\z"), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(shaped, with_zone.try_cast("timestamp_ltz"))


def written_date(ts, instant: Column | None = None) -> Column:
    """The calendar date as written in ``ts`` (offset ignored); NULL when the instant is."""
    text = _col(ts)
    parsed = iso_instant(text) if instant is None else instant
    return F.when(parsed.isNotNull(), F.substring(text, 1, 10).try_cast("date"))


def utc_date(ts) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def week_start(d) -> Column:
    """Monday of the week containing date ``d``."""
    day = _col(d)
    return F.date_sub(day, F.pmod(F.dayofweek(day) + F.lit(5), F.lit(7)))


def month_start(d) -> Column:
    return F.trunc(_col(d), "month")


def minutes_between(start, end) -> Column:
    """Whole minutes from ``start`` to ``end``, truncated toward zero (-80 s gives -1)."""
    micros = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    whole = F.abs(micros) - F.pmod(F.abs(micros), F.lit(60_000_000))
    return (F.signum(micros) * (whole / F.lit(60_000_000))).cast("long")


def duration_minutes(start, end) -> Column:
    """Exact duration in minutes as a double."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(60_000_000.0)


def utc_hour(ts) -> Column:
    """Hour of day (0-23) of a timestamp in UTC, whatever the session time zone."""
    return F.pmod(F.floor(F.unix_micros(_col(ts)) / F.lit(3_600_000_000)), F.lit(24)).cast("int")


def utc_text(ts) -> Column:
    """ISO-8601 text of an instant in UTC with microseconds and a 'Z' suffix."""
    micros = F.unix_micros(_col(ts))
    day = F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))
    in_day = F.pmod(micros, F.lit(86_400_000_000))
    return F.format_string("%sT%02d:%02d:%02d.%06dZ", day.cast("string"),
                           (in_day / F.lit(3_600_000_000)).cast("int"),
                           (F.pmod(in_day, F.lit(3_600_000_000)) / F.lit(60_000_000)).cast("int"),
                           (F.pmod(in_day, F.lit(60_000_000)) / F.lit(1_000_000)).cast("int"),
                           F.pmod(in_day, F.lit(1_000_000)).cast("int"))
