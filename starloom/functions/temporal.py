"""Time conversions and calendar parts, as built-in column expressions.

All of them run inside whole-stage code generation; none needs Python.
The calendar parts assume a UTC session (see :func:`starloom.session.prepare`).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day zero of SAS dates, which count days since this date.
SAS_EPOCH = "1960-01-01"


def epoch_millis(ms: Column | str) -> Column:
    """Epoch milliseconds to a timestamp, keeping the milliseconds."""
    return F.timestamp_millis(F.col(ms) if isinstance(ms, str) else ms)


def epoch_seconds(ms: Column | str) -> Column:
    """Epoch milliseconds to a timestamp cut to the whole second (floor)."""
    c = F.col(ms) if isinstance(ms, str) else ms
    return F.timestamp_seconds(F.floor(c / F.lit(1000)))


def calendar_parts(ts: Column | str, prefix: str = "") -> dict[str, Column]:
    """hour, day of month, ISO 8601 week, month and calendar year of a timestamp."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return {
        f"{prefix}hour": F.hour(c),
        f"{prefix}day": F.dayofmonth(c),
        f"{prefix}week": F.weekofyear(c),
        f"{prefix}month": F.month(c),
        f"{prefix}year": F.year(c),
    }


def weekday_monday0(ts: Column | str) -> Column:
    """Weekday numbered Monday 0 to Sunday 6."""
    return F.weekday(F.col(ts) if isinstance(ts, str) else ts)


def weekday_sunday1(ts: Column | str) -> Column:
    """Weekday numbered Sunday 1 to Saturday 7."""
    return F.dayofweek(F.col(ts) if isinstance(ts, str) else ts)


def sas_date(days: Column | str, zero_is_missing: bool = True) -> Column:
    """SAS day count (days since 1960-01-01) to a date: the epoch plus floor(days).

    NULL and NaN give NULL; so does exactly 0 unless ``zero_is_missing`` is False, since
    the arrival extracts use 0 for an unknown date.
    """
    c = F.col(days) if isinstance(days, str) else days
    c = F.when(~F.isnan(c), c)
    if zero_is_missing:
        c = F.when(c != F.lit(0.0), c)
    return F.date_add(F.lit(SAS_EPOCH).cast("date"), F.floor(c).cast("int"))
