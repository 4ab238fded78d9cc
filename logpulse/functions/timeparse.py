"""Column expressions for the time written inside a log line.

A line carries its local time and UTC offset as text, such as
``01/Mar/2026:20:58:44 -0330``.  ``log_time`` turns that into a UTC
timestamp with built-in functions only: one pattern test checks the exact
``dd/Mon/yyyy:HH:MM:SS`` shape, the fields are then cut out by position,
``try_make_timestamp`` yields null for impossible dates such as 31 February
or hour 24, and the offset is subtracted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month abbreviations, capitalised, in calendar order.
MONTHS = "JanFebMarAprMayJunJulAugSepOctNovDec"

# dd/Mon/yyyy:HH:MM:SS followed by the whitespace before the offset.
TIME_TEXT_PATTERN = r"^\d{2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/\d{4}:\d{2}:\d{2}:\d{2}\s"


def _num(text: Column, pos: int, length: int) -> Column:
    return F.substring(text, pos, length).cast("int")


def local_time(time_text: Column) -> Column:
    """Local wall-clock time of a ``time_text`` as a timestamp read in UTC, or null."""
    month = (F.instr(F.lit(MONTHS), F.substring(time_text, 4, 3)) + 2) / 3
    ts = F.try_make_timestamp(
        _num(time_text, 8, 4), month.cast("int"), _num(time_text, 1, 2),
        _num(time_text, 13, 2), _num(time_text, 16, 2), _num(time_text, 19, 2), F.lit("UTC"),
    )
    # make_timestamp rolls second 60 over into the next minute; it is refused here.
    return F.when(time_text.rlike(TIME_TEXT_PATTERN) & (_num(time_text, 19, 2) <= 59), ts)


def offset_seconds(tz: Column) -> Column:
    """Seconds east of UTC for an offset such as ``-0330``; null when its minutes exceed 59."""
    hours = _num(tz, 2, 2)
    minutes = _num(tz, 4, 2)
    sign = F.when(F.substring(tz, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    return F.when(minutes <= 59, sign * (hours * 3600 + minutes * 60))


def log_time(time_text: Column, tz: Column) -> Column:
    """UTC time of a request: its local time minus its UTC offset; null if either is malformed."""
    micros = F.unix_micros(local_time(time_text)) - offset_seconds(tz).cast("bigint") * 1_000_000
    return F.timestamp_micros(micros)


def lag_seconds(arrival: Column, logged: Column) -> Column:
    """Seconds from the logged time to the arrival time, as a double."""
    return (F.unix_micros(arrival) - F.unix_micros(logged)) / F.lit(1e6)


def local_hour(time_text: Column) -> Column:
    """Hour of day written in ``time_text``, or null if it is not ``dd/Mon/yyyy:HH:MM:SS`` or above 23."""
    h = _num(time_text, 13, 2)
    return F.when(time_text.rlike(TIME_TEXT_PATTERN) & (h <= 23), h)


# Truncations in UTC, independent of the session time zone.

def utc_minute(ts: Column) -> Column:
    """``ts`` cut down to the whole UTC minute."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 60) * 60)


def utc_hour(ts: Column) -> Column:
    """``ts`` cut down to the whole UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def utc_day(ts: Column) -> Column:
    """UTC calendar date of ``ts``."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def utc_hour_of_day(ts: Column) -> Column:
    """Hour of the UTC day of ``ts``, 0 to 23."""
    return (F.floor(F.unix_seconds(ts) / 3600) % 24).cast("int")
