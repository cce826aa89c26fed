"""Event-time parsing and hour arithmetic as Spark column expressions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Honeypot timestamps after cutting the fraction and dropping 'Z'; one- or
# two-digit fields are accepted, as with Python's strptime.
EVENT_TIME_PATTERN = "yyyy-M-d'T'H:m:s"


def event_time(raw: Column) -> Column:
    """Whole-second UTC time of a logged timestamp text, else NULL.

    The text is cut at its first '.', so fractions are truncated and any
    offset written after a fraction is ignored; every 'Z' is removed; the
    rest must be ``yyyy-MM-ddTHH:mm:ss``. A space instead of 'T', an offset
    without a fraction or junk gives NULL, and so does a year outside 0001 to 9999.
    """
    cut = F.replace(F.substring_index(raw, ".", 1), F.lit("Z"), F.lit(""))
    # As text, a sign or the year 0000 sorts before every year that counts.
    return F.when(cut > F.lit("0001"), F.try_to_timestamp(cut, F.lit(EVENT_TIME_PATTERN)))


def ts_literal(value) -> Column:
    """A TIMESTAMP literal from a datetime or 'yyyy-MM-dd HH:mm:ss' text (UTC)."""
    if isinstance(value, datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S")
    return F.to_timestamp(F.lit(str(value)))


def hours_after(ts: Column, hours: Column) -> Column:
    return F.timestamp_add("HOUR", hours, ts)


def minutes_before(ts: Column, minutes: int) -> Column:
    return ts - F.make_dt_interval(mins=F.lit(minutes))
