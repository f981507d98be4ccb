"""Durations, fixed UTC offsets, local hours and calendar fields.

Timestamps are zone-less (``TIMESTAMP_NTZ``); calendar fields use them as
stored. Local time applies a fixed offset with no daylight saving.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import ColumnOrName, _col

MICROS_PER_HOUR = 3_600_000_000.0


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Fractional hours from ``start`` to ``end``; negative when ``end`` is earlier, NULL if either is NULL.

    Spark differences zone-less timestamps through the session time zone, so
    the session should run in a zone without daylight saving (UTC).
    """
    micros = F.timestamp_diff("MICROSECOND", _col(start), _col(end))
    return micros.cast("double") / F.lit(MICROS_PER_HOUR)


OFFSET_PATTERN = r"^UTC([+-])([0-9]{2}):([0-9]{2})$"


def utc_offset_hours(tz: ColumnOrName) -> Column:
    """Parse ``UTC`` or ``UTC±HH:MM`` into signed hours; anything else gives NULL.

    The sign applies to hours and minutes together: ``UTC-03:30`` is -3.5.
    """
    t = _col(tz)
    sign = F.when(F.regexp_extract(t, OFFSET_PATTERN, 1) == "-", F.lit(-1.0)).otherwise(F.lit(1.0))
    hh = F.regexp_extract(t, OFFSET_PATTERN, 2).cast("double")
    mm = F.regexp_extract(t, OFFSET_PATTERN, 3).cast("double")
    return (F.when(t == "UTC", F.lit(0.0))
            .when(t.rlike(OFFSET_PATTERN), sign * (hh + mm / F.lit(60.0)))
            .otherwise(F.lit(None).cast("double")))


def local_hour(ts: ColumnOrName, offset_hours: ColumnOrName) -> Column:
    """Hour of day at a fixed offset, the offset rounded half away from zero to whole hours."""
    shift = F.round(_col(offset_hours)).cast("int")
    return F.pmod(F.hour(_col(ts)) + shift, F.lit(24))


def _micros(ts: ColumnOrName) -> Column:
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), _col(ts))


def business_hours_between(start: ColumnOrName, end: ColumnOrName, offset_hours: ColumnOrName,
                           opens: float = 9, closes: float = 18) -> Column:
    """Hours from ``start`` to ``end`` that lie between ``opens`` and ``closes`` local time, on every day.

    Local time is the stored time plus ``offset_hours``, fractions included.
    0 when ``end`` is not later than ``start``; NULL if anything is NULL.
    """
    day, first, length = 24 * MICROS_PER_HOUR, opens * MICROS_PER_HOUR, (closes - opens) * MICROS_PER_HOUR

    def open_before(ts: ColumnOrName) -> Column:
        # Business time since a fixed day: that of all whole days, and what has passed of the last one.
        local = _micros(ts) + F.round(_col(offset_hours) * MICROS_PER_HOUR)
        whole = F.floor(local / day)
        return whole * length + F.least(F.greatest(local - whole * day - first, F.lit(0.0)), F.lit(length))

    waited = (open_before(end) - open_before(start)) / MICROS_PER_HOUR
    return F.when(waited.isNotNull(), F.when(_col(end) > _col(start), waited).otherwise(0.0))


def day_name(ts: ColumnOrName, width: int = 9) -> Column:
    """English day name, right-padded with spaces to ``width`` characters."""
    return F.rpad(F.date_format(_col(ts), "EEEE"), width, " ")


def month_name(ts: ColumnOrName, width: int = 9) -> Column:
    return F.rpad(F.date_format(_col(ts), "MMMM"), width, " ")


def is_weekend(ts: ColumnOrName) -> Column:
    """Saturday or Sunday."""
    return F.dayofweek(_col(ts)).isin(1, 7)


def month_start(ts: ColumnOrName) -> Column:
    return F.trunc(F.to_date(_col(ts)), "month")


def week_start(ts: ColumnOrName) -> Column:
    """Monday of the week holding ``ts``."""
    return F.date_trunc("week", _col(ts)).cast("date")
